"""Exact duplicates of documents, with the most frequent texts split off before the shuffle.

Texts are equal when they are the same after each run of ASCII white space became one
space. A text that fills a large share of the corpus would send all its copies to one task.
Such texts are found first and handled where their rows are:

1. Every task keeps a Misra-Gries summary of the digests it sees. Summed up, the summaries name
   every digest that more than ``2 / COUNTERS`` of all rows have.
2. Their exact counts and the rows that stay are worked out with partial aggregates: at most
   ``COUNTERS`` rows, which are broadcast. Copies of these texts never enter a shuffle.
3. The other digests, none of them frequent, are grouped by an ordinary shuffle.

Of equal texts the row with the smallest ``doc_id`` stays. NULL texts count as empty. A NULL
``doc_id`` comes after all others, and of rows that repeat an id one stays. Texts of any
length are read whole but only their digests are shuffled. Extra columns are ignored, or
kept where whole rows are returned. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table, stored

#: Digests that a task's summary counts at once, and the most that can be called frequent.
COUNTERS = 1000


def normalised_text(text: Column) -> Column:
    """The text that decides whether two documents are the same."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalised_text(text), 256))


def reduced(counts: dict[bytes, int], counters: int) -> dict[bytes, int]:
    """A Misra-Gries summary cut back to at most ``counters`` digests."""
    if len(counts) <= counters:
        return counts
    # The largest count that doesn't fit is taken off all of them.
    excess = int(np.partition(list(counts.values()), -counters - 1)[-counters - 1])
    return {digest: n - excess for digest, n in counts.items() if n > excess}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Every ``digest`` held by more than ``2 / counters`` of all rows, and maybe a few others.

    The result has at most ``counters`` rows.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            found = pc.value_counts(batch["digest"])
            for digest, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                counts[digest] = counts.get(digest, 0) + n
            counts = reduced(counts, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            ["digest", "n"])

    rows = digests.count()
    # A summed count is at most rows / (counters + 1) too small and never too large.
    return (digests.select("digest").mapInArrow(summary, "digest binary, n bigint")
            .groupBy("digest").agg(F.sum("n").alias("n"))
            .where(F.col("n") > rows / (counters + 1)).select("digest"))


def _place() -> Column:
    """Sorts the rows of one text: the smallest comes first and stays."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number")


def _groups(rows: DataFrame, counters: int) -> DataFrame:
    """digest, first (the place of the row that stays) and group_size of the frequent digests."""
    frequent = frequent_digests(rows, counters)
    return (rows.join(F.broadcast(frequent), "digest")
            .groupBy("digest").agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("group_size")))


def duplicate_groups(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document."""
    rows = stored(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(F.col("text")).alias("digest"),
        F.monotonically_increasing_id().alias("row_number")), "digests")
    winners = stored(_groups(rows, counters), "frequent_digests")
    same = Window.partitionBy("digest")
    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", "row_number", F.min(_place()).over(same).alias("first"),
        F.count(F.lit(1)).over(same).alias("group_size"))
    return frequent.unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_number") == F.col("first.row_number")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``documents`` that stay, one of each text, with all their columns.

    Of a frequent text only rows with the winning id are shuffled.
    """
    rows = documents.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"),
                            F.col("doc_id").cast("bigint").alias("doc_id"))
    winners = stored(_groups(rows.select("doc_id", "digest", F.lit(0).alias("row_number")), counters),
                     "frequent_digests")
    left = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("first").isNull() | F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
    order = Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn("_n", F.row_number().over(order)).where("_n = 1").select("row.*")


def corpus_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a corpus are copies, and of which one."""
    return duplicate_groups(read_corpus_table(spark, folder, "documents"))
