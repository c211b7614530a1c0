"""The Merkle manifest against a tree built by hand. The documents are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendwise.llm import merkle_manifest
from spendwise.llm.numbering import numbered


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    parts = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in parts))


def tree(hashes):
    """The root over ``hashes`` and, for each, the runs on its way as (left, right)."""
    paths, nodes = [[] for _ in hashes], [([i], h) for i, h in enumerate(hashes)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k, (members, _) in enumerate(run):
                step = "".join(h for _, h in run[:k]), "".join(h for _, h in run[k + 1:])
                for i in members:
                    paths[i].append(step)
            parents.append(([i for members, _ in run for i in members], sha("".join(h for _, h in run))))
        nodes = parents
    return nodes[0][1], paths


def expected_manifest(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    out, subroots, trees = [], [], []
    for source in order:
        of_source = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r, r["text"])) for r in sources[source]))
        subroot, paths = tree([leaf for _, _, leaf in of_source])
        subroots.append(subroot)
        trees.append([(i if known else None, leaf, path) for (known, i, leaf), path in zip(of_source, paths)])
    root, above = tree(subroots)
    for subroot, leaves, upper in zip(subroots, trees, above):
        out += [(i, leaf, subroot, root, tuple(path + upper)) for i, leaf, path in leaves]
    return out


def as_rows(found):
    return [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.path)) for r in found]


def by_text(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("sizes", [[1], [16, 17, 1], [300, 1, 2, 16, 256, 257], [1] * 20 + [40]])
def test_same_tree_as_by_hand(spark, sizes):
    rows = [(s * 1000 + i, f"Text {i}", "en", f"src{s}" if s else None, i)
            for s, size in enumerate(sizes) for i in range(size)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    found = merkle_manifest.manifest(documents.repartition(4)).collect()
    assert by_text(as_rows(found)) == by_text(expected_manifest(documents.collect()))
    assert all(r.folded_root == r.root for r in found)


def test_several_tiers_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", 1)
    documents = spark.range(700).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") < 600, "big").otherwise("small").alias("source"), F.lit(1).alias("n_chars"))
    found = merkle_manifest.manifest(documents).collect()
    assert by_text(as_rows(found)) == by_text(expected_manifest(documents.collect()))


def test_odd_rows(odd_documents, no_documents):
    found = merkle_manifest.manifest(odd_documents).collect()
    assert by_text(as_rows(found)) == by_text(expected_manifest(odd_documents.collect()))
    assert merkle_manifest.manifest(no_documents).count() == 0


def test_changed_texts_miss_the_root(odd_documents):
    received = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for r in merkle_manifest.manifest(odd_documents, received).collect():
        text = texts[r.doc_id]
        changed = r.doc_id is not None and r.doc_id % 2 == 0 and text is not None and text.upper() != text
        if r.doc_id != 108:  # two texts
            assert (r.folded_root != r.root) == changed


def test_numbering_spans_ranges(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, "hot").otherwise(
        F.concat(F.lit("g"), F.col("id") % 40)).alias("name"), (F.col("id") * 7 % 3001).alias("at"))
    places = defaultdict(list)
    for r in numbered(rows.repartition(6), "name", ["at"]).collect():
        places[r["name"]].append((r["at"], r["place"]))
    assert len(places) == 41
    for found in places.values():
        assert [place for _, place in sorted(found)] == list(range(len(found)))
