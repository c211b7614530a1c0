"""Line dedup, near duplicates, quality rules and mixing against plain readings of their rules."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendwise.llm import line_dedup, quality_rules, simhash, source_mixing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\f\r"


def lowered(text):
    return text.translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))


def test_repeated_lines_stay_in_the_last_document_only(spark):
    shared = "This line is found in many documents"
    rows = [(i, f"own words of document {i}\n {shared.upper() if i % 2 else shared}\t\n\nshort")
            for i in range(8)]
    # An accented capital keeps two lines apart; two documents are too few; NULL and empty stay.
    rows += [(20, "École supérieure de la ville"), (21, "école supérieure de la ville"),
             (22, "école supérieure de la ville"), (23, None), (24, ""), (25, f"{shared}\n{shared}")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.row.doc_id: (r.kept, r.n_lines, r.n_dropped)
           for r in line_dedup.indexed(documents).clean(documents).collect()}
    for i in range(8):
        assert got[i] == (f"own words of document {i}\n\nshort", 4, 1)
    assert got[25] == (f"{shared}\n{shared}", 2, 0)
    assert [got[i][2] for i in (20, 21, 22)] == [0, 0, 0]
    assert got[23] == got[24] == ("", 1, 0)


def test_a_batch_joins_stored_runs_without_shuffling_them(spark):
    rows = [(i, f"a line that is long enough to count, number {i % 50}") for i in range(200)]
    index = line_dedup.indexed(spark.createDataFrame(rows, "doc_id bigint, text string"), batches=2)
    left, right = (run[2] for run in index.runs)
    joined = left.hint("merge").join(right, ["h1", "h2"], "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 0


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_line_runs_give_the_same_whatever_the_batches(odd_documents, batches):
    index = line_dedup.indexed(odd_documents, batches)
    assert len(index.runs) <= 3
    at = defaultdict(set)
    rows = odd_documents.collect()
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key := lowered(line.strip(SPACE))) >= 20:
                at[key].add(-1 if r.doc_id is None else r.doc_id)
    gone = {key: max(ids) for key, ids in at.items() if len(ids) >= 3}
    want = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        own = -1 if r.doc_id is None else r.doc_id
        kept = [x for x in lines if gone.get(lowered(x.strip(SPACE)), own) == own]
        want[r.doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = Counter((r.row.doc_id, r.kept, r.n_lines, r.n_dropped)
                  for r in index.clean(odd_documents).collect())
    assert got == want


def test_no_lines(no_documents):
    assert line_dedup.indexed(no_documents).clean(no_documents).collect() == []


def plain_fingerprint(text, size):
    words = WORDS.findall(lowered(text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits, most):
    """Connected components of the values within ``most`` bits, by comparing all of them."""
    bits, label = np.array(bits, np.uint64), {}
    for i in range(len(bits)):
        reached = [] if i in label else [i]
        label.setdefault(i, i)
        while reached:
            for j in np.flatnonzero(np.bitwise_count(bits ^ bits[reached.pop()]) <= most).tolist():
                if j not in label:
                    label[j] = i
                    reached.append(j)
    groups = defaultdict(set)
    for i, k in label.items():
        groups[k].add(int(bits[i]))
    return {frozenset(x) for x in groups.values()}


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    got = simhash.near_duplicates(odd_documents, 4, 4).collect()
    rows = odd_documents.collect()
    assert len(got) == len(rows)
    prints = {(r.doc_id, plain_fingerprint(r.text, 4)) for r in rows}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == prints
    for group in components(sorted({bits for _, bits in prints}), 4):
        ids = [i for i, bits in prints if bits in group and i is not None]
        named = {r.component_id for r in got if int(r.fingerprint, 16) in group}
        assert named == {min(ids, default=None)}
    kept = simhash.without_near_duplicates(odd_documents, 4, 4)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(components(sorted({bits for _, bits in prints}), 4))
    assert simhash.near_duplicates(no_documents, 4, 4).collect() == []


def test_links_connect_dense_clusters_of_fingerprints(spark):
    random = np.random.default_rng(5)
    bits = np.repeat(random.integers(0, 2 ** 63, 12, dtype=np.uint64), 250)
    for _ in range(5):
        flip = np.uint64(1) << random.integers(0, 64, len(bits), dtype=np.uint64)
        bits = bits ^ np.where(random.random(len(bits)) < 0.6, flip, np.uint64(0))
    bits = np.unique(bits)
    distinct = spark.createDataFrame([(x,) for x in bits.view(np.int64).tolist()], "bits bigint")
    links = simhash.connected_components(simhash.close_links(distinct, 4)).collect()
    label = {r.node: r.component for r in links}
    groups = defaultdict(set)
    for x in bits.view(np.int64).tolist():
        groups[label.get(x, x)].add(x % 2 ** 64)
    assert {frozenset(x) for x in groups.values()} == components(bits, 4)


def plain_measures(text):
    words, text = WORDS.findall(text or ""), text or ""
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        covered |= set(range(i, i + 5)) if seen[window] > 1 else set()
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_base_measures_and_verdicts(spark, odd_documents, no_documents):
    cases = [(200, "a b c d e a b c d e f"), (201, "a a a a a a a"), (202, "x\n\n x\nx\n\n"),
             (203, "| # & " * 20), (204, "LOUD WORDS FILL THIS TEXT FROM START TO END AND AGAIN TODAY")]
    extra = spark.createDataFrame(cases, "doc_id bigint, text string")
    documents = odd_documents.unionByName(extra, allowMissingColumns=True)
    got = quality_rules.apply_rules(documents, quality_rules.quality_rules()).collect()
    measured = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert Counter((r.doc_id, *measured(r)) for r in got) == Counter(
        (r.doc_id, *plain_measures(r.text)) for r in documents.collect())
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)
    verdict = {r.doc_id: r.kept for r in got}
    assert verdict[0] and verdict[3] and not verdict[204] and not verdict[100]
    assert quality_rules.apply_rules(no_documents, quality_rules.quality_rules()).collect() == []


def test_rule_order_never_changes_a_verdict(odd_documents, monkeypatch):
    rules, verdicts = quality_rules.quality_rules(), []
    for order in (rules, rules[::-1]):
        monkeypatch.setattr(quality_rules, "cheapest_order", lambda measured, _: order)
        verdicts.append(Counter((r.doc_id, r.n_words, r.kept)
                                for r in quality_rules.apply_rules(odd_documents, rules).collect()))
    assert verdicts[0] == verdicts[1]


def test_rules_run_by_rejections_per_cost(spark):
    rows = [(i, "x" * 100, i) for i in range(100)]
    measured = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    below = lambda n: F.col("n_words") < n
    rules = [quality_rules.Rule("never", below(0)), quality_rules.Rule("dear", below(90), 100),
             quality_rules.Rule("cheap", below(10)), quality_rules.Rule("better", below(90), 1)]
    orders = {tuple(r.name for r in quality_rules.cheapest_order(measured.repartition(n), rules))
              for n in (1, 3)}
    assert orders == {("cheap", "better", "dear", "never")}


def test_all_alphabets_count_alike(spark):
    texts = [("latin", "word " * 8), ("cyrillic", "слов " * 8), ("han", "中文" * 5), ("empty", "")]
    found = spark.createDataFrame(texts, "name string, text string").select(
        "name", source_mixing.estimated_tokens(F.col("text")).alias("tokens")).collect()
    assert dict(map(tuple, found)) == {"latin": 10, "cyrillic": 10, "han": 10, "empty": 0}


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000), ("c", "x", 50)],
        "top string, low string, tokens bigint")
    levels = [source_mixing.Level("top", F.col("top"), {"a": 2.0, "b": 1.0, "c": 1.0}),
              source_mixing.Level("low", F.col("low"), {})]
    got = {(r.top, r.low): r.budget
           for r in source_mixing.leaf_budgets(leaves, levels, 1250, 1).collect()}
    # c lacks 250 - of its share, so a and b divide 1,200 by 2 to 1; in a, y makes up for x.
    assert got == pytest.approx({("a", "x"): 100, ("a", "y"): 700, ("b", "x"): 200,
                                 ("b", "y"): 200, ("c", "x"): 50})


def test_mix_takes_a_prefix_of_each_leaf(spark, odd_documents, no_documents):
    rows = [(i, "w" * 400, "en" if i % 4 else "de", f"s{i % 2}") for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    levels = [source_mixing.Level("language", F.col("lang"), {"de": 1.0, "en": 1.0}),
              source_mixing.Level("feed", F.col("source"), {})]
    once = source_mixing.mix_sources(documents, levels, 0.4).collect()
    assert Counter(r.language for r in once) == {"de": 400, "en": 400}
    assert len({r.row.doc_id for r in once}) == 800
    twice = source_mixing.mix_sources(documents, levels, 0.8, max_epochs=2).collect()
    assert Counter((r.language, r.epoch) for r in twice) == {
        ("de", 0): 500, ("de", 1): 300, ("en", 0): 800}
    every = source_mixing.mix_sources(odd_documents, source_mixing.corpus_levels(), 1.0)
    assert every.select("row.*").columns == odd_documents.columns
    assert every.count() == odd_documents.count()
    assert source_mixing.mix_sources(no_documents, source_mixing.corpus_levels(), 1.0).count() == 0
