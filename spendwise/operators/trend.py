"""Trends and forecasts of monthly spend per industry.

A least-squares line per industry is an aggregate: Spark's ``regr_*``
functions keep running moments per group and merge them across tasks, so a
fit needs one pass over the monthly points and no per-industry collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.functions.calendar import month_index
from spendwise.operators.cleaning import with_clean
from spendwise.settings import ensure_checkpoint_dir

FORECAST_MONTHS = 12


def monthly_points(tx: DataFrame) -> DataFrame:
    """(merchant_industry, t, y): t = 12 * year + month - 1, y the month's net spend as a double."""
    rows = tx.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                    & F.col("amount").isNotNull())
    return (rows.groupBy("merchant_industry", month_index("year", "month").alias("t"))
            .agg(F.sum("amount").cast("double").alias("y")))


def _fit(points: DataFrame) -> DataFrame:
    """Least-squares fit y = intercept + slope * t per industry."""
    return (points.groupBy("merchant_industry")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.regr_slope("y", "t").alias("slope"),
                 F.regr_intercept("y", "t").alias("intercept"),
                 F.regr_r2("y", "t").alias("_r2"),
                 F.min("y").alias("_ymin"), F.max("y").alias("_ymax"),
                 F.max("t").alias("_tmax")))


def industry_spend_trend(tx: DataFrame) -> DataFrame:
    """Per industry: months with amounts, trend slope and intercept, and R squared.

    Fewer than two distinct months give NULL slope and intercept; R squared
    is NULL when every month has the same spend.
    """
    fit = _fit(monthly_points(tx))
    r2 = F.when(F.col("_ymin") != F.col("_ymax"), F.col("_r2"))
    return fit.select("merchant_industry", "months", "slope", "intercept", r2.alias("r2"))


def _seasonal_fit(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Least-squares trend with an offset for each calendar month, per industry.

    The slope is that of the points around the mean of their calendar month,
    which is the exact joint fit; offsets average zero over the history.
    Without two years of any month the slope is that of a plain line and
    there are no offsets.
    """
    months = points.groupBy("merchant_industry", "_moy").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("t").alias("_t"), F.avg("y").alias("_y"),
        (F.covar_pop("t", "y") * F.count(F.lit(1))).alias("_ty"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("_tt"))
    fit = (months.groupBy("merchant_industry")
           .agg(F.try_divide(F.sum("_ty"), F.sum("_tt")).alias("_within"),
                (F.sum(F.col("_n") * F.col("_t")) / F.sum("_n")).alias("_mt"),
                (F.sum(F.col("_n") * F.col("_y")) / F.sum("_n")).alias("_my"))
           .join(points.groupBy("merchant_industry").agg(F.regr_slope("y", "t").alias("_plain")),
                 "merchant_industry"))
    slope = F.coalesce("_within", "_plain", F.lit(0.0))
    fit = fit.select("merchant_industry", F.col("_within").isNotNull().alias("_seasonal"),
                     slope.alias("slope"), (F.col("_my") - slope * F.col("_mt")).alias("intercept"))
    offset = F.col("_y") - F.col("intercept") - F.col("slope") * F.col("_t")
    season = months.join(fit.where("_seasonal"), "merchant_industry").select(
        "merchant_industry", "_moy", offset.alias("_season"))
    return fit, season


def monthly_spend_forecast(tx: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast net spend per industry for the ``horizon`` months after the last month of data.

    The model per industry is a linear trend plus a calendar-month offset. The
    monthly points (one row per industry and month) are checkpointed, so the
    fit works on that small table. Industries with a single month of history
    carry that month forward.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    points = monthly_points(tx).withColumn("_moy", F.col("t") % 12).checkpoint(eager=True)
    fit, season = _seasonal_fit(points)
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    last = points.agg(F.max("t").alias("_last"))
    future = (fit.withColumn("_one", F.lit(1))
              .join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one")
              .select("merchant_industry", "slope", "intercept",
                      F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("t"))
              .withColumn("_moy", F.col("t") % 12))
    out = (future.join(season, ["merchant_industry", "_moy"], "left")
           .select("merchant_industry", "t",
                   (trend + F.coalesce(F.col("_season"), F.lit(0.0))).alias("forecast_spent"),
                   trend.alias("trend_spent"),
                   F.coalesce(F.col("_season"), F.lit(0.0)).alias("seasonal_offset")))
    return out.select("merchant_industry",
                      F.floor(F.col("t") / 12).cast("int").alias("year"),
                      (F.col("t") % 12 + 1).cast("int").alias("month"),
                      "forecast_spent", "trend_spent", "seasonal_offset")


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

INDUSTRY_SPEND_TREND_SQL = with_clean("""
SELECT merchant_industry, count(*) AS months, regr_slope(y, t) AS slope,
       regr_intercept(y, t) AS intercept,
       CASE WHEN min(y) <> max(y) THEN regr_r2(y, t) END AS r2
FROM p GROUP BY merchant_industry
""", p="""SELECT merchant_industry, year * 12 + month - 1 AS t, CAST(sum(amount) AS DOUBLE) AS y
  FROM tx WHERE year IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""")
