"""Dropping lines that many documents share, with an index that grows batch by batch.

The index keeps one entry per line key: how many documents hold it and the
largest id among them. Every batch of documents adds a run of entries, stored in
buckets and sorted by key hash. Once a level has ``fanout`` runs they are merged into
one run of the next level, so the number of runs grows with the logarithm of the number
of batches. Before a batch is added, its entries are anti-joined with one run after the
other: what a run already says about a line that is common enough isn't written again.
Runs are cut alike, so Spark merge-joins a batch with them bucket by bucket and never
shuffles a run for it.

The few lines that make up a large part of a corpus are looked up in every task, so that
no task gets all copies of one.

Keys are held as 128 bits of hash. A line's key is the line without ASCII white
space at both ends and with A-Z in lower case; shorter keys than
``min_chars`` never count. Texts of any length are read whole.

NULL and empty texts are one empty line. Rows with the same ``doc_id`` are one
document, and rows without an id are one document below all others. Extra
columns are kept where whole rows are returned and ignored elsewhere.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table, stored
from spendwise.settings import new_run_dir

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "h1 bigint, h2 bigint, n_docs bigint, last_doc bigint"
#: Lines with more than this share of all repeated ones are common; there are at most as many as
#: such shares fit into a whole.
COMMON_SHARE = 0.001
#: Batches that a whole corpus is indexed in, by descending document id.
BATCHES = 4


def line_key(line: Column) -> Column:
    """The text that decides whether two lines are the same."""
    key = F.btrim(line, F.lit(ASCII_SPACE))
    # lower() would also change letters beyond A-Z.
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(
        F.translate(key, UPPER, LOWER))


def _document(documents: DataFrame) -> DataFrame:
    """doc, text and its hash: together they tell rows apart even where ids repeat."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("doc"),
                            text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _keyed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """doc, text_hash, position and key hash of every line that is long enough."""
    lines = _document(documents).select(
        "doc", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = (lines.where(F.length("line") >= min_chars)
            .select("doc", "text_hash", "position", line_key(F.col("line")).alias("key"))
            .where(F.length("key") >= min_chars))
    return keys.select("doc", "text_hash", "position", F.xxhash64("key").alias("h1"),
                       F.xxhash64(F.lit(1), "key").alias("h2"))


@dataclass
class LineIndex:
    """Levelled runs of line entries below ``folder``; ``runs`` lists (level, path, entries) of live ones."""

    spark: SparkSession
    folder: str
    min_docs: int = 3
    min_chars: int = 20
    fanout: int = 3
    runs: list[tuple[int, str, DataFrame]] = field(default_factory=list)
    written: int = 0

    def _write(self, entries: DataFrame, level: int) -> None:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table, path = f"line_run_{uuid.uuid4().hex}", f"{self.folder}/level-{level}-run-{self.written}"
        (entries.repartition(buckets, "h1", "h2").write.format("parquet")
         .bucketBy(buckets, "h1", "h2").sortBy("h1", "h2")
         .option("path", path).saveAsTable(table))
        self.runs.append((level, path, self.spark.table(table)))
        # Only writing as a table keeps the buckets known. The name isn't needed any more; the files stay.
        self.spark.sql(f"DROP TABLE {table}")
        self.written += 1

    def _merged(self, paths: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 leaves equal keys apart in a union of bucketed tables.
        return (self.spark.read.schema(RUN).parquet(*paths).groupBy("h1", "h2")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def add(self, documents: DataFrame) -> None:
        """Index a batch of documents whose ids no earlier batch had."""
        entries = (_keyed_lines(documents, self.min_chars).select("h1", "h2", "doc").distinct()
                   .groupBy("h1", "h2")
                   .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("last_doc")))
        for _, _, run in self.runs:
            settled = run.where(F.col("n_docs") >= self.min_docs)
            entries = entries.join(
                settled, (entries.h1 == settled.h1) & (entries.h2 == settled.h2)
                & (entries.last_doc <= settled.last_doc), "left_anti")
        self._write(entries, level=0)
        level = 0
        while len(full := [path for at, path, _ in self.runs if at == level]) >= self.fanout:
            self.runs = [run for run in self.runs if run[0] != level]
            level += 1
            self._write(self._merged(full), level)

    def repeated(self) -> DataFrame:
        """h1, h2, n_docs and last_doc of every line found in at least ``min_docs`` documents."""
        if not self.runs:
            return self.spark.createDataFrame([], RUN)
        return self._merged([path for _, path, _ in self.runs]).where(F.col("n_docs") >= self.min_docs)

    def _last_documents(self, lines: DataFrame) -> DataFrame:
        """``lines`` that are repeated, with the ``last_doc`` that holds each."""
        repeated = stored(self.repeated(), "repeated_lines")
        total = repeated.agg(F.sum("n_docs")).first()[0] or 0
        is_common = F.col("n_docs") > COMMON_SHARE * total
        common = repeated.where(is_common).select("h1", "h2", F.col("last_doc").alias("common_doc"))
        rare = repeated.where(~is_common).select("h1", "h2", "last_doc")
        # Common lines need no second look-up. Other hashes spread them over all tasks of that join.
        found = lines.join(F.broadcast(common), ["h1", "h2"], "left").withColumn(
            "h1", F.when(F.col("common_doc").isNull(), F.col("h1")).otherwise(F.xxhash64("doc", "position")))
        last = F.coalesce("common_doc", "last_doc")
        return (found.join(rare, ["h1", "h2"], "left").where(last.isNotNull())
                .select("doc", "text_hash", "position", last.alias("last_doc")))

    def clean(self, documents: DataFrame) -> DataFrame:
        """``documents`` as ``row``, with the kept text, n_lines and n_dropped beside it.

        A repeated line stays only in the document with the largest id that holds it.
        """
        dropped = (self._last_documents(_keyed_lines(documents, self.min_chars))
                   .where(F.col("doc") != F.col("last_doc"))
                   .groupBy("doc", "text_hash")
                   .agg(F.collect_set("position").alias("dropped")))
        text = F.coalesce("row.text", F.lit(""))
        rows = documents.select(F.struct("*").alias("row")).select(
            "row", F.xxhash64(text).alias("text_hash"),
            F.coalesce(F.col("row.doc_id").cast("bigint"), F.lit(-2**63)).alias("doc"))
        lines = F.split(text, "\n", -1)
        joined = rows.join(dropped, ["doc", "text_hash"], "left").select(
            "row", "dropped", F.size(lines).cast("bigint").alias("n_lines"))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return joined.select(
            "row", "n_lines", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), text).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).alias("kept"))


def indexed(documents: DataFrame, batches: int = BATCHES) -> LineIndex:
    """An index of all ``documents``, added in batches of about equal size, largest ids first.

    With that order the runs soon know the last document of a common line, and
    later batches add nothing for it.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_run_dir(spark, "line_runs"))
    shares = [i / batches for i in range(1, batches)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    edges = sorted(set(bounds), reverse=True)
    for high, low in zip([None, *edges], [*edges, None]):
        inside = F.lit(True) if high is None else F.col("doc_id") <= high
        if low is not None:
            inside = inside & (F.col("doc_id") > low)
        elif edges:
            inside = inside | F.col("doc_id").isNull()
        index.add(documents.where(inside))
    return index


def corpus_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, and the SHA-256 of the text that is left."""
    documents = read_corpus_table(spark, folder, "documents")
    return indexed(documents).clean(documents).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
