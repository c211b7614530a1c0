"""Landing files: load passing CSV records, quarantine failing lines with a reason.

``ingest_landing_files`` adds the records of new files to the stored clean transactions. Each run
writes the cleaned records, the failing lines and the list of its files to one new folder.
Publishing that folder as part of the table's current version is the only commit, so the records
count as loaded exactly when they can be read. After the table was rebuilt from its
sources, all files count as new again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.functions.money import parse_amount
from spendwise.functions.text import signed_integer
from spendwise.operators.cleaning import clean_transactions
from spendwise.settings import join_path
from spendwise.sources import landing, storage, versions

EXPECTED_FIELDS = len(landing.LANDING_FIELDS)


def failure_reason():
    """The first failed check of a record line, or NULL when it passes.

    Checked in order: field count, id, date, amount, category code.
    """
    fields = F.col("fields")
    rec = {name: F.get(fields, i) for i, name in enumerate(landing.LANDING_FIELDS)}
    typed = {name: landing.typed_field(name, rec[name]) for name in ("id", "date")}
    return (F.when(F.col("field_count") != EXPECTED_FIELDS, F.lit("field_count"))
            .when(typed["id"].isNull(), F.lit("id"))
            .when(typed["date"].isNull(), F.lit("date"))
            .when(rec["amount"].isNotNull() & parse_amount(rec["amount"]).isNull(), F.lit("amount"))
            .when(rec["mcc"].isNotNull() & signed_integer(rec["mcc"], "int").isNull(), F.lit("mcc")))


def classify_landing_lines(lines: DataFrame) -> DataFrame:
    """Record lines with their parsed fields and ``reason`` (NULL for passing lines)."""
    return landing.with_fields(landing.record_lines(lines)).withColumn("reason", failure_reason())


def quarantine_lines(classified: DataFrame) -> DataFrame:
    """Failing record lines with the first reason, line text unchanged."""
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def loaded_records(classified: DataFrame) -> DataFrame:
    """Passing record lines as typed records."""
    return (classified.where(F.col("reason").isNull())
            .select("file_name", "line_no", *landing.typed_record_columns()))


def quarantine_landing(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write passing records to ``out_dir/loaded`` and failing lines to ``out_dir/quarantine``.

    Every record line lands in exactly one of the two tables. Returns the
    quarantine table as read back.
    """
    classified = classify_landing_lines(lines)
    loaded_path = join_path(out_dir, "loaded")
    quarantine_path = join_path(out_dir, "quarantine")
    storage.write_table(loaded_records(classified), loaded_path)
    storage.write_table(quarantine_lines(classified), quarantine_path)
    return storage.read_table(spark, quarantine_path)


# --- into the stored table ------------------------------------------------

INGESTED = "landed-"
FILES = "file_name string, records bigint, loaded bigint, quarantined bigint, rows_added bigint, amount_total decimal(28,2)"
QUARANTINE = "file_name string, line_no bigint, line string, reason string"


def _read_runs(spark: SparkSession, clean_dir: str, table: str, schema: str) -> DataFrame:
    """``table`` of every run whose records were published."""
    runs = [path.rsplit("/", 1)[0] for path in versions.published_paths(spark, clean_dir) if INGESTED in path]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(join_path(run, table) for run in runs))


def loaded_files(spark: SparkSession, clean_dir: str) -> DataFrame:
    """What became of every landed file that was loaded into the table at ``clean_dir``."""
    return _read_runs(spark, clean_dir, "files", FILES)


def quarantined_lines(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Lines of loaded files that failed a check, with the reason."""
    return _read_runs(spark, clean_dir, "quarantine", QUARANTINE)


def ingest_landing_files(spark: SparkSession, lines: DataFrame, mcc_codes: DataFrame, clean_dir: str) -> DataFrame:
    """Add the records of files not loaded yet to the clean transactions at ``clean_dir``.

    Files cut short (``.partial``) are left for their whole copy. Returns one row per loaded
    file, earlier ones included: its records, those that passed and failed, the rows they gave
    in the table (several where a category code has several names) and their total amount.
    """
    new = (lines.where(~F.col("file_name").endswith(landing.PARTIAL_SUFFIX))
           .join(loaded_files(spark, clean_dir).select("file_name"), "file_name", "left_anti"))
    if new.isEmpty():
        return loaded_files(spark, clean_dir)
    run = join_path(versions.versions_dir(clean_dir), f"{INGESTED}{uuid.uuid4().hex}")
    classified = classify_landing_lines(new)
    rows = join_path(run, "transactions")
    storage.write_partitioned(clean_transactions(loaded_records(classified), mcc_codes, keep=["file_name"]), rows)
    storage.write_table(quarantine_lines(classified), join_path(run, "quarantine"))

    passed = F.col("reason").isNull()
    amount = parse_amount(F.get("fields", landing.LANDING_FIELDS.index("amount")))
    checked = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(passed).alias("loaded"), F.count_if(~passed).alias("quarantined"),
        F.sum(F.when(passed, amount)).cast("decimal(28,2)").alias("amount_total"))
    added = (spark.read.schema("file_name string, year int, month int").parquet(rows)
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_added")))
    files = new.select("file_name").distinct().join(checked, "file_name", "left").join(added, "file_name", "left")
    counts = ["records", "loaded", "quarantined", "rows_added"]
    storage.write_table(files.select(
        "file_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "amount_total"), join_path(run, "files"))
    _, parts = versions.current_version(spark, clean_dir)
    versions.publish(spark, clean_dir, [*parts, versions.Part(rows)])
    return loaded_files(spark, clean_dir)
