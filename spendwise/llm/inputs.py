"""Reading corpus tables and keeping intermediate tables on the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwise.settings import new_run_dir


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder, which holds one Parquet table per name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. Each call takes a folder of its own.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
