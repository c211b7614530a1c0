"""Mixing the sources of a corpus to target weights within a token budget.

Sources form a tree, here domain, language and source. The budget is handed down
level by level in proportion to the weights. A branch that has fewer tokens than
its share gives the rest to its siblings, and only what no sibling can use goes
back to the level above. Each leaf is read in seeded random order, epoch after
epoch: whole epochs first, then the longest prefix of the next one that fits.

The prefix is found from token sums over ranges of the random order, so a leaf
of any size is spread over all tasks. Tokens are estimated from a text's characters,
alike for all alphabets. Everything runs as DataFrame expressions.

NULL texts count as empty. NULL labels form a branch ``unknown``. Rows that are
alike in id and text have one place in the order and are taken together. All
columns of the documents are kept, whatever their names. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table, stored

#: The random order of a leaf is summed in this many equal ranges.
RANGES_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """A token for every four characters, and one for each sign of scripts that write words in one or two."""
    signs = F.when(F.octet_length(text) > F.length(text), F.regexp_count(
        text, F.lit(r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"))).otherwise(0)
    return F.ceil((F.length(text) + 3 * signs) / 4)


class Level(NamedTuple):
    """One level of the tree: its name, each document's branch, and the weights of branches."""

    name: str
    branch: Column
    weights: Mapping[str, float]
    other: float = 1.0


def _choose(key: Column, values: Mapping[str, object], otherwise: object) -> Column:
    out = F.lit(otherwise)
    for name, value in values.items():
        out = F.when(key == name, F.lit(value)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[Level], budget: float,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (a column per level and ``tokens``) with the tokens that each may give."""
    names = [level.name for level in levels]
    given = None
    for depth, level in enumerate(levels):
        parents = names[:depth]
        nodes = leaves.groupBy(*names[:depth + 1]).agg(
            (F.sum("tokens") * max_epochs).cast("double").alias("_most"))
        if given is None:
            nodes = nodes.withColumn("_given", F.lit(float(budget)))
        else:
            nodes = nodes.join(given, parents)
        nodes = nodes.withColumn("_weight", _choose(
            F.col(level.name), level.weights, level.other).cast("double"))
        # Branches that run dry first come first. Each gives the level that the rest could be
        # filled to; the highest one is reached.
        siblings = Window.partitionBy(*parents, F.lit(0))
        fill = siblings.orderBy(F.try_divide("_most", "_weight").asc_nulls_last(), level.name)
        before = fill.rowsBetween(Window.unboundedPreceding, -1)
        rest = F.col("_given") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
        weight = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_level", F.try_divide(rest, weight))
        nodes = nodes.withColumn("_level", F.max("_level").over(siblings))
        given = nodes.select(*names[:depth + 1], F.least(
            "_most", F.coalesce(F.col("_weight") * F.col("_level"), F.lit(0.0))).alias("_given"))
    return leaves.join(given.withColumnRenamed("_given", "budget"), names)


def mix_sources(documents: DataFrame, levels: Sequence[Level], budget_share: float,
                max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The chosen documents as ``row``, with their branches, ``tokens`` and ``epoch`` beside it.

    The budget is ``budget_share`` of the tokens in ``documents``. A document
    comes once for every epoch that reaches it, at most ``max_epochs`` times.
    """
    names = [level.name for level in levels]
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        F.struct("*").alias("row"),
        *(F.coalesce(level.branch.cast("string"), F.lit("unknown")).alias(level.name)
          for level in levels),
        estimated_tokens(text).alias("tokens"),
        F.xxhash64("doc_id", text).alias("_document"))
    narrow = stored(sized.drop("row"), "sizes")
    leaves = stored(narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, levels, budget_share * total, max_epochs)
    # Rounding must not take the last document off a leaf that is used up.
    used = F.least(F.floor(F.try_divide(F.col("budget") + 0.5, "tokens")), F.lit(max_epochs))
    plan = stored(budgets.select(*names, F.coalesce(used, F.lit(max_epochs)).alias("_epochs"),
                                 (F.col("budget") + 0.5 - F.coalesce(used, F.lit(0))
                                  * F.col("tokens")).alias("_rest")), "budgets")

    # A place in the leaf's order of the epoch that is taken in part, from 0 to 2^63.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_epochs", "_document"), 1)
    stretch = F.shiftright("_place", 63 - RANGES_BITS)
    placed = narrow.join(plan, names).withColumn("_place", place).withColumn("_range", stretch)
    in_order = Window.partitionBy(*names).orderBy("_range")
    sums = (placed.groupBy(*names, "_range", "_rest").agg(F.sum("tokens").alias("_sum"))
            .withColumn("_through", F.sum("_sum").over(in_order)))
    # The first range that doesn't fit whole is searched document by document.
    split = (sums.where(F.col("_through") > F.col("_rest")).groupBy(*names)
             .agg(F.min("_range").alias("_range"),
                  F.min_by(F.col("_through") - F.col("_sum"), "_range").alias("_before")))
    within = Window.partitionBy(*names).orderBy("_place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    fits = F.col("_before") + F.col("_through") <= F.col("_rest")
    ends = (placed.join(stored(split, "splits"), [*names, "_range"])
            .withColumn("_through", F.sum("tokens").over(within)).groupBy(*names)
            .agg(F.min(F.when(~fits, F.col("_place"))).alias("_end")))
    chosen = stored(plan.join(ends, names, "left").drop("_rest"), "plan")

    in_part = F.coalesce(F.col("_place") < F.col("_end"), F.lit(True)) & (
        F.col("_epochs") < max_epochs)
    times = F.col("_epochs") + F.when(in_part, 1).otherwise(0)
    return (sized.join(chosen, names).withColumn("_place", place)
            .where(times > 0)
            .select("row", *names, "tokens",
                    F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))).alias("epoch")))


#: An assumed grouping of feeds into domains: documents name their feed but no domain.
#: Put the real one here, or pass levels of your own to ``mix_sources``.
DOMAINS = {
    "web": ["src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7"],
    "reference": ["src8", "src9", "src10", "src11", "src12", "src13"],
    "forums": ["src14", "src15", "src16", "src17", "src18", "src19"],
}


def corpus_levels() -> list[Level]:
    """The default tree, with assumed target weights."""
    domains = {source: domain for domain, sources in DOMAINS.items() for source in sources}
    return [
        Level("domain", _choose(F.col("source"), domains, "other"),
              {"web": 0.5, "reference": 0.3, "forums": 0.2}, other=0.1),
        Level("language", F.col("lang"), {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}, other=0.05),
        Level("feed", F.col("source"), {}),
    ]


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix as large as the corpus, in which small feeds may come up twice."""
    mixed = mix_sources(read_corpus_table(spark, folder, "documents"), corpus_levels(),
                        budget_share=1.0, max_epochs=2)
    return mixed.select("row.doc_id", "domain", "language", "feed", "tokens", "epoch")
