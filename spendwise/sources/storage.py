"""Parquet sinks and readers for the clean layer and the marts.

Every sink replaces its target completely (static overwrite), so reruns give
the same stored rows. Readers pass the declared schema, so an empty table or
one with only NULL partitions still reads back with the right types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from spendwise import schemas

PARTITION_COLUMNS = ["year", "month"]


def write_partitioned(df: DataFrame, path: str, by: list[str] | None = None,
                      rebalance: bool = True) -> None:
    """Replace the table at ``path`` with ``df``, laid out in ``by`` folders.

    Every earlier partition is removed, not just those that ``df`` touches.
    ``rebalance`` asks adaptive execution to cluster rows of one partition
    into few, evenly sized files instead of one file per task and month.
    """
    by = by or PARTITION_COLUMNS
    if rebalance:
        df = df.hint("rebalance", *by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table; with ``schema``, column types come from it, not the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a year/month laid-out table, recovering year and month as integers.

    Column order follows ``schema`` (partition columns last by default).
    """
    schema = schema or schemas.TRANSACTIONS
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schemas.names(schema))


def read_partitioned_or_empty(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """``read_partitioned``, or an empty table with the schema when nothing was written yet."""
    schema = schema or schemas.TRANSACTIONS
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_parquet_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Union by column name of the ``*.parquet`` files directly in ``folder``.

    Duplicate rows stay. Schemas are merged; select columns by name afterwards.
    """
    return (spark.read.option("mergeSchema", True)
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", False)
            .parquet(folder))


def count_and_total(df: DataFrame, total_col: str | None) -> DataFrame:
    """One row: the row count and the exact sum of ``total_col`` (NULL if none)."""
    total = (F.sum(total_col).cast("decimal(28,2)") if total_col
             else F.lit(None).cast("decimal(28,2)"))
    return df.agg(F.count(F.lit(1)).alias("rows"), total.alias("amount_total"))
