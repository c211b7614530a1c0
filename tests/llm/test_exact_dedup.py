"""Exact duplicates against a plain comparison of all texts. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from spendwise.llm import exact_dedup


def expected_groups(rows):
    """(doc_id, keep_id, group_size, sha256) of every row, and how many rows stay."""
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(row["doc_id"])
    out = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out.update((i, keep, len(ids), digest) for i in ids)
    return out, len(groups)


@pytest.fixture(scope="module")
def copies(spark):
    """A text with a third of all rows, smaller groups and single texts."""
    random.seed(5)
    texts = ["the same\n\n text"] * 200 + [f"text {i % 90}" for i in range(250)] + [None] * 60 + ["", " \t "]
    random.shuffle(texts)
    return spark.createDataFrame([(i * 7 % 1009, t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, digest string").repartition(5)


@pytest.mark.parametrize("counters", [3, 20, 1000])
def test_groups_are_whole(copies, counters):
    found = exact_dedup.duplicate_groups(copies, counters).collect()
    expected, groups = expected_groups(copies.collect())
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == groups
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_odd_rows(odd_documents, no_documents):
    found = exact_dedup.duplicate_groups(odd_documents).collect()
    expected, groups = expected_groups(odd_documents.collect())
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == groups
    assert exact_dedup.duplicate_groups(no_documents).count() == 0
    assert exact_dedup.without_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("counters", [3, 1000])
def test_one_row_of_each_text_stays(copies, odd_documents, counters):
    for documents in (copies, odd_documents):
        left = exact_dedup.without_duplicates(documents, counters)
        assert left.columns == documents.columns
        expected, groups = expected_groups(documents.collect())
        assert left.count() == groups
        assert {r.doc_id for r in left.collect()} == {keep for _, keep, _, _ in expected}


def test_frequent_digests_miss_none(copies):
    digests = copies.select(exact_dedup.text_digest(copies.text).alias("digest"))
    counts, n = Counter(r.digest for r in digests.collect()), digests.count()
    for counters in (2, 5, 50):
        found = {r.digest for r in exact_dedup.frequent_digests(digests, counters).collect()}
        assert found >= {d for d, k in counts.items() if k > 2 * n / counters}
        assert len(found) <= counters


def test_summary_is_cut_by_the_largest_count_that_does_not_fit():
    assert exact_dedup.reduced({b"a": 9, b"b": 4, b"c": 4, b"d": 1}, 2) == {b"a": 5}
    assert exact_dedup.reduced({b"a": 9, b"b": 4}, 2) == {b"a": 9, b"b": 4}
