"""Table maintenance: compaction and restartable incremental loading.

Compaction merges the small files of partitions that have too many and publishes
the result through the table's version log (see ``sources.versions``). The
incremental load adds purchases day by day as they are received and can be
stopped at any point.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendwise import schemas
from spendwise.functions.calendar import calendar_date
from spendwise.operators import cleaning
from spendwise.settings import ensure_checkpoint_dir, join_path
from spendwise.sources import storage, versions
from spendwise.sources.commits import record, recorded
from spendwise.sources.versions import read_current_transactions

PROGRESS_LOG = "_progress"
PROGRESS = "first_day date, last_day date, batch string, open boolean"
#: Rows that a catch-up loads before it records its progress.
STEP_ROWS = 200_000_000
TARGET_FILE_BYTES = 128 * 1024 * 1024


# --- compaction -----------------------------------------------------------

def partition_file_stats(rows: DataFrame) -> DataFrame:
    """Per (year, month) partition: rows, data files and their bytes."""
    files = (rows.select("year", "month", "_metadata.file_path", "_metadata.file_size")
             .groupBy("year", "month", "file_path", "file_size").agg(F.count(F.lit(1)).alias("n")))
    return files.groupBy("year", "month").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def _stats(spark: SparkSession, parts: list[versions.Part]) -> dict:
    """File statistics by partition, one small row for each."""
    stats = reduce(DataFrame.unionByName, [partition_file_stats(versions.read_parts(spark, [part])) for part in parts])
    totals = stats.groupBy("year", "month").agg(*(F.sum(c).alias(c) for c in ("rows", "files", "bytes")))
    return {(r["year"], r["month"]): r for r in totals.collect()}


def compact_transactions(spark: SparkSession, clean_dir: str,
                         target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge the files of partitions that have more than their size needs.

    Other partitions keep their files. The rows of every partition are
    unchanged, and earlier files stay in place for readers that already listed
    them. Returns per partition: rows before and after, and files after.
    """
    _, parts = versions.current_version(spark, clean_dir)
    before = _stats(spark, parts)
    wanted = {key: -(-r["bytes"] // target_file_bytes) for key, r in before.items()}
    gaining = {key: n for key, n in wanted.items() if n < before[key]["files"]}
    if gaining:
        target = join_path(versions.versions_dir(clean_dir), f"v-{uuid.uuid4().hex}")
        rows = versions.read_parts(spark, parts).where(versions.in_partitions(list(gaining)))
        # Rows of one partition and file number meet in one task, which writes one file.
        several = {key: n for key, n in gaining.items() if n > 1}
        number = F.lit(0)
        for key, n in several.items():
            number = F.when(versions.in_partitions([key]),
                            F.pmod(F.xxhash64("id", "date"), F.lit(n))).otherwise(number)
        (rows.withColumn("_file", number).repartition("year", "month", "_file").drop("_file")
         .write.partitionBy(*storage.PARTITION_COLUMNS).parquet(target))
        kept = [versions.Part(p.path, [key for key in (p.partitions or before) if key not in gaining])
                for p in parts]
        parts = [*(p for p in kept if p.partitions), versions.Part(target, list(gaining))]
        versions.publish(spark, clean_dir, parts)
    after = _stats(spark, parts) if gaining else before
    return spark.createDataFrame(
        [(*key, r["rows"], after[key]["rows"], after[key]["files"]) for key, r in before.items()],
        "year int, month int, rows_before bigint, rows_after bigint, files_after bigint")


# --- retention ------------------------------------------------------------

def purge_inactive_clients(spark: SparkSession, clean_dir: str, cutoff: dt.date) -> DataFrame:
    """Delete clients without purchases since ``cutoff``, with their cards and purchases, from the clean tables.

    Clients are those of the client table. Purchases without a date don't keep a client, and rows
    of unknown clients stay. The purchases that are left become the table's new version first. Then
    every folder that held earlier ones is overwritten, so that no file keeps deleted data. A
    stopped run is completed by the next one. Returns the rows of each table before and after.
    """
    ensure_checkpoint_dir(spark)
    paths = {name: join_path(clean_dir, name) for name in ("users_data", "card_data")}
    transactions = read_current_transactions(spark, clean_dir)
    users = storage.read_table(spark, paths["users_data"], schemas.USERS_DATA)
    cards = storage.read_table(spark, paths["card_data"], schemas.CARD_DATA)
    active = transactions.where(F.col("date") >= F.lit(cutoff)).select(F.col("client_id").alias("id"))
    inactive = users.select("id").distinct().join(active, "id", "left_anti").checkpoint()

    before = {name: df.count() for name, df in
              (("transactions", transactions), ("users_data", users), ("card_data", cards))}
    of_client = inactive.withColumnRenamed("id", "client_id")
    old = {versions.base_path(clean_dir), *versions.published_paths(spark, clean_dir)}
    target = join_path(versions.versions_dir(clean_dir), f"v-{uuid.uuid4().hex}")
    storage.write_partitioned(transactions.join(of_client, "client_id", "left_anti"), target)
    versions.publish(spark, clean_dir, [versions.Part(target)])
    kept = {"users_data": users.join(inactive, "id", "left_anti").select(*users.columns).checkpoint(),
            "card_data": cards.join(of_client, "client_id", "left_anti").select(*cards.columns).checkpoint()}
    for name, rows in kept.items():
        storage.write_table(rows, paths[name])
    for path in old:
        storage.write_partitioned(spark.createDataFrame([], schemas.TRANSACTIONS), path)
    after = {"transactions": read_current_transactions(spark, clean_dir).count(),
             **{name: storage.read_table(spark, path).count() for name, path in paths.items()}}
    return spark.createDataFrame([(name, n, n - after[name], after[name]) for name, n in before.items()],
                                 "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


PURGE_INACTIVE_CLIENTS_SQL = cleaning.with_clean("""
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE inactive) AS rows_removed,
       count(*) FILTER (WHERE NOT inactive) AS rows_after
FROM (SELECT 'transactions' AS table_name, coalesce(client_id IN (FROM gone), false) AS inactive FROM tx
      UNION ALL SELECT 'users_data', id IN (FROM gone) FROM users
      UNION ALL SELECT 'card_data', coalesce(client_id IN (FROM gone), false) FROM cards)
GROUP BY table_name
""", gone="""SELECT id FROM users WHERE id NOT IN
  (SELECT client_id FROM tx WHERE date >= DATE '2019-01-01' AND client_id IS NOT NULL)""")


# --- incremental loading --------------------------------------------------

def first_open_day(log: list[Row]) -> dt.date | None:
    """The first day of receipt that may still have rows to load; None before any load."""
    return log and (log[-1]["last_day"] + dt.timedelta(days=0 if log[-1]["open"] else 1)) or None


def batch_days(purchases: DataFrame, since: dt.date | None) -> dict[dt.date, int]:
    """Rows by calendar day of ``received_at`` from ``since`` on, ascending (one small row per day)."""
    days = purchases.groupBy(calendar_date("received_at").alias("day")).count()
    if since is not None:
        days = days.where(F.col("day") >= F.lit(since))
    return {r["day"]: r["count"] for r in days.orderBy("day").collect()}


def load_steps(days: dict[dt.date, int], step_rows: int) -> list[list[dt.date]]:
    """Consecutive days in steps of up to ``step_rows`` rows; the latest day is a step of its own."""
    steps: list[list[dt.date]] = []
    rows = 0
    for day in list(days)[:-1]:
        rows += days[day]
        if not steps or rows > step_rows:
            steps.append([])
            rows = days[day]
        steps[-1].append(day)
    return steps + [[day] for day in list(days)[-1:]]


def load_days(purchases: DataFrame, mcc_codes: DataFrame, table_path: str, first: dt.date, last: dt.date) -> str:
    """Write the purchases received from ``first`` to ``last`` as a new batch and return its name.

    The table is laid out by purchase year and month, and below that by batch, so no
    folder of an earlier batch is touched. Readers see a batch once it is recorded.
    """
    batch = f"{first.isoformat()}-{uuid.uuid4().hex}"
    rows = purchases.where(calendar_date("received_at").between(F.lit(first), F.lit(last)))
    (cleaning.clean_transactions(rows, mcc_codes).withColumn("batch", F.lit(batch))
     .hint("rebalance", "year", "month").write.mode("append")
     .partitionBy("year", "month", "batch").parquet(table_path))
    return batch


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally loaded table: all recorded batches, the last one of each first day."""
    log = recorded(spark, join_path(table_path, PROGRESS_LOG), PROGRESS)
    batches = {r["first_day"]: r["batch"] for r in log}
    if not batches:
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    schema = T.StructType([*schemas.TRANSACTIONS, T.StructField("batch", T.StringType())])
    rows = spark.read.schema(schema).parquet(table_path)
    return rows.where(F.col("batch").isin(list(batches.values()))).select(*schemas.names(schemas.TRANSACTIONS))


def incremental_clean_load(spark: SparkSession, purchases: DataFrame, mcc_codes: DataFrame,
                           table_path: str, stop_after_days: int | None = None,
                           step_rows: int = STEP_ROWS) -> DataFrame:
    """Load newly received purchases into the year/month clean table.

    All days of receipt before the latest one are closed. Those that are due are loaded in
    steps of whole days, each recorded when it is complete, so a stop loses one step at most.
    The latest day may still receive rows: it is recorded as open, and every run loads it
    again until a later day has come. What a stopped run wrote without recording it is never
    read. ``stop_after_days`` ends a run early, as an operator's pause would.
    """
    log_path = join_path(table_path, PROGRESS_LOG)
    due = batch_days(purchases, first_open_day(recorded(spark, log_path, PROGRESS)))
    latest = max(due, default=None)
    wanted = set(list(due)[:stop_after_days])
    for step in load_steps(due, step_rows):
        days = [day for day in step if day in wanted]
        if days:
            batch = load_days(purchases, mcc_codes, table_path, days[0], days[-1])
            record(spark, log_path, PROGRESS, days[0], days[-1], batch, days[-1] == latest)
    return read_loaded(spark, table_path)


__all__ = ["compact_transactions", "incremental_clean_load", "purge_inactive_clients", "read_current_transactions", "read_loaded"]
