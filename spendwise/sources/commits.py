"""A job's record of what it has finished: a folder of JSON rows that only grows.

Appending a row is a single Spark job commit, so a row is there as a whole or not at all. A job
writes its output to a new folder first and then records that folder. Output that a stopped run
left behind is never recorded, and so never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

# Without a format, times would be cut to milliseconds.
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def recorded(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All rows recorded at ``path`` in the order of their ``number``; none before the first."""
    try:
        return spark.read.options(**TIMES).schema(f"number bigint, {schema}").json(path).orderBy("number").collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return []


def record(spark: SparkSession, path: str, schema: str, *values) -> None:
    """Append one row with the next ``number``. Only one run of a job may record at a time."""
    number = len(recorded(spark, path, schema)) + 1
    (spark.createDataFrame([(number, *values)], f"number bigint, {schema}").coalesce(1)
     .write.options(**TIMES).mode("append").json(path))
