"""Structured Streaming jobs over landed purchase records.

Sources are folders of Parquet files with the raw purchase schema, read in
arrival order (``maxFilesPerTrigger`` bounds each micro-batch). Progress and
operator state live in a checkpoint folder, so a stopped query restarts
where it left off. ``trigger(availableNow=True)`` drains what has landed and
stops, which suits scheduled runs; pass another trigger for a long-running
query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendwise import schemas
from spendwise.functions.calendar import epoch_micros
from spendwise.operators import cleaning
from spendwise.operators.measures import TOTAL_TYPE
from spendwise.operators.quality import dedup_transactions
from spendwise.operators.sequences import (
    MICROS_PER_MINUTE, VELOCITY_MIN_PURCHASES, VELOCITY_WINDOW_MINUTES, card_velocity_alerts,
)
from spendwise.settings import ensure_checkpoint_dir, join_path
from spendwise.sources import storage

# Nearly all purchases arrive within two days of being made; most of the others take months.
VELOCITY_LATENESS = dt.timedelta(days=2)
# What alerts need to know of a purchase and its versions.
RECENT_PURCHASES = T.StructType([schemas.CARD_PURCHASES[name] for name in
                                 ("id", "date", "client_id", "card_id", "amount", "received_at")])


def read_landed(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw purchase records from Parquet files landing under ``source``."""
    reader = spark.readStream.schema(schemas.CARD_PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_once(lookup: DataFrame) -> DataFrame:
    """``lookup`` as it is now, stored in the shared folder, so no micro-batch has to build it again."""
    ensure_checkpoint_dir(lookup.sparkSession)
    return lookup.checkpoint(eager=True)


def start_clean_stream(spark: SparkSession, source: str, mcc_codes: DataFrame, table_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Clean landed records continuously and append them to the year/month clean table.

    The category lookup is read once, when the query starts, and joined to each micro-batch. The file
    sink records every committed batch in its metadata log, so a batch
    replayed after a failure is never written twice, and readers of the
    table see only committed files.
    """
    stream = read_landed(spark, source, max_files_per_trigger)
    cleaned = cleaning.clean_transactions(stream, _read_once(mcc_codes))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("year", "month").option("path", table_path))
    return _run(writer, available_now)


def stream_clean_transactions(spark: SparkSession, source: str, mcc_codes: DataFrame,
                              out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source`` into the clean table at ``out_dir/transactions`` and read it back."""
    table = join_path(out_dir, "transactions")
    query = start_clean_stream(spark, source, mcc_codes, table,
                               join_path(out_dir, "_checkpoints", "clean"), max_files_per_trigger)
    query.awaitTermination()
    return storage.read_partitioned_or_empty(spark, table, schemas.TRANSACTIONS)


# --- daily spend with late updates ----------------------------------------

def daily_spend_updates(cleaned: DataFrame) -> DataFrame:
    """Running daily purchases, net spend and latest receipt; no watermark, so late rows count."""
    return (cleaned.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("day"))
            .agg(F.count("id").alias("transactions"),
                 F.sum("amount").cast(TOTAL_TYPE).alias("total_spent"),
                 F.max("received_at").alias("last_received")))


def _upsert_epoch(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each epoch's updated days go to their own folder; rewriting it on a
        # replay of the same epoch gives the same content.
        batch.write.mode("overwrite").parquet(join_path(sink, f"epoch={epoch_id}"))
    return write


def start_daily_spend_stream(spark: SparkSession, source: str, mcc_codes: DataFrame, sink: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep daily totals current as records land; each micro-batch emits the days it changed.

    Aggregate state is kept in the checkpoint, so a restart continues the
    totals instead of recounting; each epoch's output is idempotent. The category
    lookup is read once, when the query starts.
    """
    stream = read_landed(spark, source, max_files_per_trigger)
    cleaned = cleaning.clean_transactions(stream, _read_once(mcc_codes), keep=["received_at"])
    writer = (daily_spend_updates(cleaned).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_epoch(sink)))
    return _run(writer, available_now)


def read_daily_spend(spark: SparkSession, sink: str) -> DataFrame:
    """The current daily table: for each day, its row from the latest epoch that updated it."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("day").agg(
        F.max_by(F.struct("transactions", "total_spent", "last_received"), "epoch").alias("_r"))
    return latest.select("day", "_r.transactions", "_r.total_spent", "_r.last_received")


def stream_daily_spend(spark: SparkSession, source: str, mcc_codes: DataFrame, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source`` into the daily spend sink at ``out_dir`` and read the current days."""
    sink = join_path(out_dir, "daily_spend")
    query = start_daily_spend_stream(spark, source, mcc_codes, sink,
                                     join_path(out_dir, "_checkpoints", "daily"),
                                     max_files_per_trigger)
    query.awaitTermination()
    return read_daily_spend(spark, sink)


# --- velocity alerts ------------------------------------------------------

ALERTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("card_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_count", T.LongType()),
    T.StructField("window_total", T.DecimalType(28, 2))])


def _before(spark: SparkSession, folder: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """What earlier micro-batches wrote to ``folder``."""
    try:
        rows = (spark.read.schema(T.StructType([*schema, T.StructField("epoch", T.LongType())]))
                .parquet(folder))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return rows.where(F.col("epoch") < epoch_id).drop("epoch")


def _near_in_time(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` and the earlier records that may share a window with one of them."""
    reach = dt.timedelta(minutes=VELOCITY_WINDOW_MINUTES)
    first, last = new.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return new
    return earlier.where(F.col("date").between(F.lit(first - reach), F.lit(last + reach))).unionByName(new)


def _crowded_purchases(records: DataFrame) -> DataFrame:
    """Ids of all purchases in windows that reach the limit if every record counts.

    A window lies in two time blocks of its length, so one of them holds half the limit.
    """
    block = F.floor(epoch_micros("date") / (VELOCITY_WINDOW_MINUTES * MICROS_PER_MINUTE))
    placed = (records.where(F.col("card_id").isNotNull() & F.col("date").isNotNull())
              .select("id", "card_id", block.alias("_b")))
    busy = (placed.groupBy("card_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= (VELOCITY_MIN_PURCHASES + 1) // 2)
            .select("card_id", F.explode(F.sequence(F.col("_b") - 1, F.col("_b") + 1)).alias("_b")))
    return placed.join(busy, ["card_id", "_b"], "left_semi").select("id").distinct()


def _versions_of(ids: DataFrame, records: DataFrame) -> DataFrame:
    """All records of the purchases in the stored table ``ids``.

    Such a table has a known size, so Spark brings a small one to the records instead of
    shuffling all of those.
    """
    between = F.col("id").between(*map(F.lit, ids.agg(F.min("id"), F.max("id")).first()))
    return records.where(between).join(ids, "id", "left_semi")


def _alert_on(out_dir: str, lateness: dt.timedelta):
    purchases, crowded, alerts = (join_path(out_dir, x) for x in ("recent_purchases", "crowded", "alerts"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = f"epoch={epoch_id}"
        earlier = _before(spark, purchases, RECENT_PURCHASES, epoch_id)
        late = F.col("received_at") > F.col("date") + F.lit(lateness)
        # A replay of the same micro-batch replaces what its first run wrote.
        (batch.where(~F.coalesce(late, F.lit(False))).select(*RECENT_PURCHASES.names)
         .write.mode("overwrite").parquet(join_path(purchases, epoch)))
        new = spark.read.schema(RECENT_PURCHASES).parquet(join_path(purchases, epoch))
        storage.write_table(_crowded_purchases(_near_in_time(earlier, new)), join_path(crowded, epoch))
        ids = storage.read_table(spark, join_path(crowded, epoch), "id bigint")
        versions = _versions_of(ids, earlier.unionByName(new))
        found = card_velocity_alerts(dedup_transactions(versions, ["id", "date", "card_id", "amount"]))
        raised = _before(spark, alerts, ALERTS, epoch_id).join(ids, "id", "left_semi")
        found.join(raised, "id", "left_anti").write.mode("overwrite").parquet(join_path(alerts, epoch))

    return handle


def start_velocity_alert_stream(spark: SparkSession, source: str, out_dir: str,
                                max_files_per_trigger: int | None = None,
                                lateness: dt.timedelta = VELOCITY_LATENESS,
                                available_now: bool = True) -> StreamingQuery:
    """Raise an alert as soon as a card's purchases within an hour reach the limit.

    Each micro-batch looks for purchases that are close together on a card, among its own
    and those near them in time, and applies the rule of ``card_velocity_alerts`` to these,
    with one version of each purchase. The purchase that opens a burst raises one alert,
    with the count at that time. Purchases received more than ``lateness`` after
    they were made are dropped: an alert about them would come too late to act on.
    Files may land in any order.
    """
    writer = (read_landed(spark, source, max_files_per_trigger).writeStream
              .option("checkpointLocation", join_path(out_dir, "_checkpoints", "velocity"))
              .foreachBatch(_alert_on(out_dir, lateness)))
    return _run(writer, available_now)


def read_velocity_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(join_path(out_dir, "alerts")).select(*ALERTS.names)


def stream_card_velocity_alerts(spark: SparkSession, source: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alert stream over what has landed in ``source`` and read the alerts back."""
    start_velocity_alert_stream(spark, source, out_dir, max_files_per_trigger).awaitTermination()
    return read_velocity_alerts(spark, out_dir)
