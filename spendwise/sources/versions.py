"""Which files make up the clean transaction table at the moment.

The table's base folder is what the clean job writes. Compaction puts merged
partitions into folders of their own. A version names the folders to read and the
partitions to take from each, and becomes current when one row is appended to the
version log, a single Spark job commit. Readers therefore see all of a compaction
or nothing of it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.settings import join_path
from spendwise.sources import storage

VERSION_LOG = ("version bigint, parts array<struct<path: string, "
               "partitions: array<struct<year: int, month: int>>>>")


class Part(NamedTuple):
    """A folder and the (year, month) partitions taken from it; all of them if None."""

    path: str
    partitions: list[tuple[int | None, int | None]] | None = None


def base_path(clean_dir: str) -> str:
    """The folder that the clean job writes transactions to."""
    return join_path(clean_dir, "transactions")


def versions_dir(clean_dir: str) -> str:
    """The folder of the version log and of merged partitions."""
    return join_path(clean_dir, "transactions_versions")


def _log_path(clean_dir: str) -> str:
    return join_path(versions_dir(clean_dir), "_log")


def current_version(spark: SparkSession, clean_dir: str) -> tuple[int, list[Part]]:
    """Number and parts of the current version; number 0 and the base folder before any."""
    try:
        log = spark.read.schema(VERSION_LOG).json(_log_path(clean_dir))
        row = log.orderBy(F.col("version").desc()).first()
    except Exception as err:  # a missing log folder means that nothing was published yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        row = None
    if row is None:
        return 0, [Part(base_path(clean_dir))]
    return row["version"], [
        Part(p["path"], None if p["partitions"] is None
             else [(x["year"], x["month"]) for x in p["partitions"]]) for p in row["parts"]]


def published_paths(spark: SparkSession, clean_dir: str) -> set[str]:
    """Every folder but the base one that versions have named since the table was last rebuilt."""
    if not current_version(spark, clean_dir)[0]:
        return set()
    log = spark.read.schema(VERSION_LOG).json(_log_path(clean_dir)).orderBy(F.desc("version")).collect()
    found: set[str] = set()
    for row in log:
        if [tuple(p) for p in row["parts"]] == [tuple(Part(base_path(clean_dir)))]:
            break
        found |= {p["path"] for p in row["parts"]}
    return found - {base_path(clean_dir)}


def publish(spark: SparkSession, clean_dir: str, parts: list[Part]) -> None:
    """Make ``parts`` the current version. Numbers, not clocks, order the versions."""
    version = current_version(spark, clean_dir)[0] + 1
    (spark.createDataFrame([(version, [tuple(p) for p in parts])], VERSION_LOG).coalesce(1)
     .write.mode("append").json(_log_path(clean_dir)))


def publish_base(spark: SparkSession, clean_dir: str) -> None:
    """Make the base folder current again, after the clean job has replaced it."""
    base = [Part(base_path(clean_dir))]
    if current_version(spark, clean_dir)[1] != base:
        publish(spark, clean_dir, base)


def in_partitions(partitions: list[tuple[int | None, int | None]],
                  year: str = "year", month: str = "month") -> Column:
    """Whether a row lies in one of the partitions; Spark prunes folders by it."""
    one = [F.col(year).eqNullSafe(F.lit(y)) & F.col(month).eqNullSafe(F.lit(m))
           for y, m in partitions]
    return reduce(lambda a, b: a | b, one, F.lit(False))


def read_parts(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """The rows of all parts."""
    frames = []
    for part in parts:
        rows = storage.read_partitioned(spark, part.path)
        frames.append(rows if part.partitions is None else rows.where(in_partitions(part.partitions)))
    return reduce(DataFrame.unionByName, frames)


def read_current_transactions(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean transaction table as of its current version."""
    return read_parts(spark, current_version(spark, clean_dir)[1])
