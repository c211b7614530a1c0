"""Rule-based quality filter with its rules in the cheapest order.

Every document gets a few base measures: words, symbols, repeated lines and
repeated passages. Documents that pass the base limits go through a cascade of
rules, and the first rule that rejects a document ends it, so later rules cost
nothing for that row. Rules that reject much for little work belong in front: what
each rule rejects and costs is added up over a sample, and the cascade runs by
rejected documents per cost. Costs come from the characters that a rule looks at, not
from a clock, so the same documents always give the same order.
The order never changes a verdict. Texts of any length are read whole. Everything runs as DataFrame expressions.

NULL and empty texts have no words and fail the base limits. Repeated rows each
give a row, extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table

ASCII_SPACE = " \t\n\x0b\f\r"
WINDOW_WORDS = 5
#: Documents that the rules' costs and rejections are estimated on, about.
SAMPLE_DOCUMENTS = 2000
HASHES = 1 << 20


class Rule(NamedTuple):
    """A reason to reject a document, over ``text`` and the base measures.

    ``char_cost`` is about how many nanoseconds the rule takes for a character of the text.
    """

    name: str
    rejects: Column
    char_cost: float = 0.0


def quality_rules() -> list[Rule]:
    """The rules that training documents must pass."""
    text, words = F.col("text"), F.col("n_words")
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return [
        Rule("symbols instead of words", F.col("n_symbols") * 10 > words),
        Rule("words too short or too long",
             (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("lines that repeat", F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n")), 3),
        Rule("mostly capitals", capitals * 2 > F.col("word_chars"), 25),
        Rule("hardly any letters", letters * 2 < F.col("word_chars"), 60),
        Rule("shouting", F.regexp_count(text, F.lit("!")) * 5 > words, 25),
        Rule("one word over and over",
             F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) * 10 > words, 150),
    ]


def base_measures(documents: DataFrame) -> DataFrame:
    """doc_id, text and n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    n_repeat_words counts the words inside five-word windows that occur at least
    twice in the text, the first occurrence included.
    """
    at = lambda name, i: F.get(F.col(name), i)
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(ASCII_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
    rows = documents.select("doc_id", text.alias("text"), lines.alias("_lines"), F.when(
        bare == "", F.array().cast("array<string>")).otherwise(
            F.split(bare, r"[\x20\x09-\x0D]+")).alias("_words"))
    rows = rows.select(
        "doc_id", "text", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"))
    # A window is known by the hash of its words' hashes.
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - WINDOW_WORDS),
        lambda i: F.xxhash64(*(at("_hashes", i + k) for k in range(WINDOW_WORDS))))
    rows = rows.withColumn("_windows", F.when(
        F.size("_hashes") > WINDOW_WORDS, windows).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window have their windows sorted, equal ones side by side.
    placed = F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("place")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(placed)))
    twice = F.filter("_sorted", lambda x, i: (
        x["window"].eqNullSafe(at("_sorted", i + 1)["window"])
        | x["window"].eqNullSafe(F.when(i > 0, at("_sorted", i - 1)["window"]))))
    places = F.sort_array(F.transform(twice, lambda x: x["place"]))
    # Overlapping windows share words: each adds those behind the end of the one before.
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, place: F.struct(
            (sofar["n"] + place + WINDOW_WORDS - F.greatest(place, sofar["end"])).alias("n"),
            (place + WINDOW_WORDS).alias("end")),
        lambda sofar: sofar["n"])
    return rows.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def cheapest_order(measured: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` by rejected documents per cost, both added up over ``measured``."""
    rejected = [F.count_if(rule.rejects) for rule in rules]
    n, chars, *found = measured.agg(F.count(F.lit(1)), F.sum(F.length("text")), *rejected).first()
    cost = [n + rule.char_cost * (chars or 0) for rule in rules]
    gain = {rule.name: count / max(spent, 1) for rule, count, spent in zip(rules, found, cost)}
    # Of rules that reject nothing in the sample, the cheaper ones go first.
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.char_cost, rule.name))


def apply_rules(documents: DataFrame, rules: Sequence[Rule],
                sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Base measures of every document, base_failed, kept, and the rule that rejected it."""
    measured = base_measures(documents)
    share = min(1.0, sample / max(documents.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(HASHES)) < share * HASHES
    some = base_measures(documents.where(drawn))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.when(base_failed, F.lit("base limits"))
    for rule in cheapest_order(some, rules):
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return measured.withColumn("rejected_by", verdict).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def corpus_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_rules(read_corpus_table(spark, folder, "documents"), quality_rules())
