"""A Merkle manifest of a corpus: one root hash for all documents and a proof for each.

Every document is a leaf. The leaves of a source, by ascending ``doc_id``, form a tree in which
each run of 16 nodes has one parent, and the sources' roots form one more tree above them. Whoever
knows the root can check a single document with its proof, without reading any other.

A tree is built in blocks of at most 4,096 neighbouring leaves. Inside a block the hexadecimal
digits of a leaf's place are grouped away one after the other, each time nesting the nodes of a run
inside their parent, so all groupings share one shuffle. The blocks' own hashes are the leaves of
the next tier, and so on until each tree has one node. Proofs come from the way back: the nested
nodes get their siblings' hashes with ``transform`` and leave their parent with ``explode``. Only
the path above a whole block is joined to it, one row for up to 4,096 documents.

NULL values have a mark of their own in the leaf. Rows without a ``doc_id`` come first in their
source, rows that repeat an id are separate leaves, ordered by hash, and documents without a source
are a source of their own, the first one. Texts of any length are hashed whole where they are read
and never shuffled. Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.inputs import stored
from spendwise.llm.numbering import numbered

#: Binary digits of a place that one level takes off (16 nodes in a run), and levels of a block.
RUN_BITS, BLOCK_LEVELS = 4, 3
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over all values, each with its length in front so that none runs into the next."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``. It's the manifest's root if nothing changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _alone(run: Column, below: Column) -> Column:
    """Whether a run holds the only node of its level, which is then the tree's root."""
    return (run == 0) & (F.size(below) == 1)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """tree, place, hash and the nested nodes of every block of ``nodes``."""
    level = (nodes.select("tree", F.shiftright("place", RUN_BITS * BLOCK_LEVELS).alias("block"), "place", "hash",
                          F.col("item").alias("below")).repartition("tree", "block"))
    for _ in range(BLOCK_LEVELS):
        runs = (level.groupBy("tree", "block", F.shiftright("place", RUN_BITS).alias("run"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "hash", "below"))).alias("below")))
        children = F.array_join(F.col("below.hash"), "")
        level = runs.select(
            "tree", "block", F.col("run").alias("place"),
            F.when(_alone(F.col("run"), F.col("below")), children).otherwise(F.sha2(children, 256)).alias("hash"),
            "below")
    return level.drop("block")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from those of ``nodes`` up to the one where each tree is a single block."""
    tiers = []
    while not tiers or not tiers[-1].where("place > 0").isEmpty():
        tiers.append(stored(_rolled_up(nodes), "merkle_blocks"))
        nodes = tiers[-1].select("tree", "place", "hash", F.lit(0).alias("item"))
    return tiers


def _with_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node that ``tiers`` were built from, with its path behind that of its tree in ``tops``.

    Columns: tree, hash, item, path and the extra columns of ``tops``, which has one row per tree.
    """
    extra = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("place", F.lit(0).cast("bigint"))
    for blocks in reversed(tiers):
        level = blocks.select("tree", "place", "below").join(above.select("tree", "place", "path", *extra),
                                                             ["tree", "place"])
        for _ in range(BLOCK_LEVELS):
            hashes, alone = F.col("below.hash"), _alone(F.col("place"), F.col("below"))
            steps = F.transform("below", lambda node, i: F.struct(
                node.alias("node"), F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"),
                F.array_join(F.slice(hashes, i + 2, F.lit(1 << RUN_BITS)), "").alias("right")))
            level = (level.select("tree", "path", *extra, alone.alias("alone"), F.explode(steps).alias("step"))
                     .select("tree", *extra, "step.node.*", F.when(F.col("alone"), F.col("path")).otherwise(
                         F.concat(F.array(F.struct("step.left", "step.right")), "path")).alias("path")))
        above = level
    return above.withColumnRenamed("below", "item")


def manifest(documents: DataFrame, received_text: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, path and folded_root of every document.

    ``path`` lists, from the leaf up, the joined hashes to the left and right of the way to the root.
    With ``received_text``, an expression over the columns of ``documents``, ``folded_root`` is
    what a document with that text leads to; it differs from ``root`` where the text was changed.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    received = text if received_text is None else received_text
    changed = F.when(~received.eqNullSafe(text), leaf_hash(*fields, received))
    leaves = documents.select(
        # "-" sorts before "=", so NULL is the first source.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"),
        F.col("doc_id").cast("bigint").alias("doc_id"), leaf_hash(*fields, text).alias("hash"),
        changed.alias("changed"))
    of_sources = _tiers(numbered(leaves, "tree", ["doc_id", "hash"]).select(
        "tree", "place", "hash", F.struct("doc_id", "changed").alias("item")))
    subroots = of_sources[-1].select(F.lit("").alias("all"), "tree", "hash")
    of_all = _tiers(numbered(subroots, "all", ["tree"]).select(
        F.col("all").alias("tree"), "place", "hash", F.col("tree").alias("item")))
    top = of_all[-1].select("tree", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    sources = _with_paths(of_all, top).select(
        F.col("item").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    return _with_paths(of_sources, sources).select(
        "item.doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path",
        folded(F.coalesce("item.changed", "hash"), F.col("path")).alias("folded_root"))


def path_digest(path: Column) -> Column:
    """SHA-256 over all hashes of a proof, in the order of the path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
