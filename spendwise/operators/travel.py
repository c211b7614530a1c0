"""Cards used in person at places that are too far apart for the time between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.functions.calendar import epoch_micros
from spendwise.operators.refunds import ALL_PURCHASES_SQL

EARTH_RADIUS_KM = 6371.0
MICROS_PER_MINUTE = 60 * 1_000_000
BLOCK_MICROS = 60 * 24 * 60 * MICROS_PER_MINUTE
MIN_KM = 100.0
MAX_KM_PER_HOUR = 900.0
ONLINE = "Online Transaction"


def sphere_distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = (F.pow(F.sin(half_lat), F.lit(2.0))
             + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), F.lit(2.0)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def with_previous(rows: DataFrame, key: str, columns: list[str], block_micros: int = BLOCK_MICROS) -> DataFrame:
    """Add ``previous``: ``columns`` of the row before in the same ``key``, as a struct.

    ``columns`` start with the time in microseconds and give a total order. Each key's time is cut into
    blocks, so a hot key is shared by many tasks; a block's first row gets the last one of the block before.
    """
    row = F.struct(*columns)
    rows = rows.withColumn("_block", F.floor(F.col(columns[0]) / block_micros))
    lasts = rows.groupBy(key, "_block").agg(F.max(row).alias("_last"))
    carried = lasts.select(key, "_block", F.lag("_last").over(Window.partitionBy(key).orderBy("_block")).alias("_carried"))
    before = F.lag(row).over(Window.partitionBy(key, "_block").orderBy(*columns))
    return (rows.join(carried, [key, "_block"]).withColumn("previous", F.coalesce(before, "_carried"))
            .drop("_block", "_carried"))


def card_travel_alerts(latest: DataFrame, locations: DataFrame, min_km: float = MIN_KM,
                       max_km_per_hour: float = MAX_KM_PER_HOUR) -> DataFrame:
    """Purchases at least ``min_km`` from the card's one before and reached faster than possible.

    Online purchases and merchants without a known place are left out. Two purchases in the same minute
    always count as too fast.
    """
    places = locations.select("merchant_id", *(F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")))
    places = places.where(F.col("latitude").isNotNull() & ~F.isnan("latitude")
                          & F.col("longitude").isNotNull() & ~F.isnan("longitude"))
    in_person = latest.where(F.col("card_id").isNotNull() & F.col("date").isNotNull()
                             & ~F.col("use_chip").eqNullSafe(ONLINE))
    located = in_person.select("id", "card_id", "merchant_id", "date", epoch_micros("date").alias("at")).join(
        places, "merchant_id")
    rows = with_previous(located, "card_id", ["at", "id", "latitude", "longitude"]).where("previous IS NOT NULL")
    micros = F.col("at") - F.col("previous.at")
    moved = rows.select(
        "id", F.col("previous.id").alias("previous_id"), "card_id", F.col("date").alias("purchase_time"),
        F.floor(micros / MICROS_PER_MINUTE).cast("bigint").alias("minutes"),
        sphere_distance_km(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"),
                           F.col("longitude")).alias("distance_km"),
        (micros / (60.0 * MICROS_PER_MINUTE)).alias("_hours"))
    too_fast = (F.col("minutes") == 0) | (F.col("distance_km") > max_km_per_hour * F.col("_hours"))
    return moved.where((F.col("distance_km") >= min_km) & too_fast).drop("_hours")


CARD_TRAVEL_ALERTS_SQL = f"""{ALL_PURCHASES_SQL},
places AS (SELECT merchant_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
           FROM merchant_locations WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (SELECT id, card_id, date, lat, lon, lag(id) OVER w AS previous_id, lag(date) OVER w AS previous,
             lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
      FROM latest JOIN places USING (merchant_id)
      WHERE card_id IS NOT NULL AND date IS NOT NULL AND use_chip IS DISTINCT FROM 'Online Transaction'
      WINDOW w AS (PARTITION BY card_id ORDER BY date, id)),
d AS (SELECT *, epoch_us(date) - epoch_us(previous) AS micros,
             2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
               + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS distance_km
      FROM p WHERE previous_id IS NOT NULL)
SELECT id, previous_id, card_id, date AS purchase_time, micros // 60000000 AS minutes, distance_km
FROM d WHERE distance_km >= 100 AND (micros < 60000000 OR distance_km > 900 * (micros / 3600000000.0))
"""
