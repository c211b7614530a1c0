"""The merchant-category document: one JSON object mapping code text to a name.

Each document row holds a whole JSON object (possibly over many lines). It is
parsed on the executors with ``from_json`` into a map, which keeps repeated
keys in document order, so ``posexplode`` yields every (position, key, name)
pair. A malformed document fails the job instead of producing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Read as a JSON list around the body, so text behind the object can't go unnoticed.
PAIRS_TYPE = "array<map<string,string>>"
STRICT_JSON = {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def document_pairs(documents: DataFrame) -> DataFrame:
    """All (file_name, pos, key, name) pairs of every document, repeats kept.

    ``pos`` is the 0-based position of the pair in its document. A body that
    is not exactly one JSON object raises when the plan runs; ``{}`` gives no
    pairs.
    """
    read = documents.select("file_name", F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), PAIRS_TYPE, STRICT_JSON).alias("objects"))
    one = (F.size("objects") == 1) & F.get("objects", F.lit(0)).isNotNull()
    parsed = read.select("file_name", F.when(one, F.get("objects", F.lit(0))).otherwise(
        F.raise_error(F.concat(F.lit("not one JSON object: "), "file_name"))).alias("pairs"))
    return parsed.select("file_name", F.posexplode("pairs").alias("pos", "key", "name"))


def latest_entries(documents: DataFrame) -> DataFrame:
    """One (file_name, key, name) row per distinct key of each document.

    A key given twice in a document counts once, with its later value.
    """
    pairs = document_pairs(documents)
    return (pairs.groupBy("file_name", "key")
            .agg(F.max_by("name", "pos").alias("name")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """JSON files at ``path`` (any Hadoop URI), each whole, as (file_name, body) rows.

    Spark passes over empty files, so a path with nothing else is an error here.
    """
    found = (spark.read.text(path, wholetext=True)
             .select(F.input_file_name().alias("file_name"), F.col("value").alias("body")))
    if found.isEmpty():
        raise ValueError(f"no category document in {path}")
    return found


def read_json_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON object files at ``path`` as (key, name) rows."""
    return latest_entries(read_documents(spark, path)).select(F.col("key").alias("id"), "name")
