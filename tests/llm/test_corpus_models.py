"""Language, quality and neighbour search: held-out accuracy, recall, and odd rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendwise.llm import curve_neighbours, language_id, quality_network

#: Syllables that made-up texts of each language are built from.
SYLLABLES = {"en": "the ing and tion er of that", "de": "sch ung der ich ein ß ver", "ru": "про ст ени ова на ра ко"}


def made_up_text(random, lang, words=40):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(random.choice(parts, random.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    random = np.random.default_rng(1)
    rows = [(i, made_up_text(random, lang, 5 + i % 60), lang)
            for i, lang in enumerate(["en", "de", "ru"] * 100)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.learn_model(labelled.where(~language_id.held_out()))


def test_held_out_languages(labelled, model):
    found = language_id.identify_languages(labelled.where(language_id.held_out()), model).collect()
    assert len(found) > 30
    assert np.mean([r.lang_pred == r.row.lang for r in found]) >= 0.97


def test_passages_of_mixed_texts(model):
    random = np.random.default_rng(2)
    first, second = made_up_text(random, "en"), made_up_text(random, "de")
    language, score, spans = language_id.label_texts([f"{first}\n{second} 12"], model)[0]
    assert [x[2] for x in spans] == ["en", "de"]
    assert abs(spans[0][1] - len(first)) <= 20 and spans[1][1] == len(first) + 1 + len(second)
    assert 0.4 < score < 0.7
    # The script alone decides here: no other language uses it.
    assert language_id.label_texts(["щ"], model)[0][:2] == ("ru", 1.0)
    assert language_id.label_texts(["", "12 !?", "漢字"], model)[:2] == [("und", 0.0, [])] * 2
    assert language_id.label_texts(["漢字"], model)[0][1] == 0.0


def best_labels(scores, penalty):
    """The best path by trying all of them, one word at a time."""
    paths = {(k,): scores[0][k] for k in range(len(scores[0]))}
    for row in scores[1:]:
        paths = {(*path, k): total + row[k] - penalty * (path[-1] != k)
                 for path, total in paths.items() for k in range(len(row))}
    return max(paths.values())


def test_labels_are_the_best_path():
    random = np.random.default_rng(3)
    document = np.repeat([0, 2, 3], [6, 1, 4])
    scores = random.normal(0, 2, (11, 3))
    labels = language_id._labels(document, scores, 2.5)
    for i in (0, 2, 3):
        mine = document == i
        path = labels[mine]
        total = scores[mine][np.arange(len(path)), path].sum() - 2.5 * (np.diff(path) != 0).sum()
        assert total == pytest.approx(best_labels(scores[mine], 2.5))


def test_languages_of_odd_documents(odd_documents, no_documents):
    model = language_id.learn_model(odd_documents)
    found = language_id.identify_languages(odd_documents, model).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.row.doc_id: (r.lang_pred, r.score) for r in found}
    assert by_id[0][0] == "en" and by_id[1][0] == "de"
    assert by_id[100] == by_id[101] == by_id[103] == ("und", 0.0)
    nothing = language_id.learn_model(no_documents)
    assert {r.lang_pred for r in language_id.identify_languages(odd_documents, nothing).collect()} == {"und"}
    assert language_id.identify_languages(no_documents, model).collect() == []


def test_a_language_with_few_documents_keeps_its_words(spark, monkeypatch):
    random = np.random.default_rng(7)
    rows = [(i, made_up_text(random, lang), lang) for i, lang in enumerate(["en", "de"] * 60 + ["ru"])]
    monkeypatch.setattr(language_id, "TRAINING_WORDS", 100)
    model = language_id.learn_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    assert language_id.label_texts([made_up_text(random, "ru")], model)[0][0] == "ru"


def test_held_out_quality(spark):
    random = np.random.default_rng(4)
    rows = [(i, made_up_text(random, "en", 30).replace(" ", " " if i % 4 else "### "), int(i % 4 > 0))
            for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = documents.select("doc_id", "quality")
    network = quality_network.learn_quality(documents.drop("quality"), labels.where("doc_id < 600"))
    scored = quality_network.score_quality(documents, network).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 > 0) for r in scored]) >= 0.98


def test_network_slopes_match_differences():
    random = np.random.default_rng(5)
    rows = random.integers(0, 256, (5, quality_network.CHUNK_BYTES)).astype(np.uint8)
    text, good = np.array([0, 0, 1, 2, 2]), np.array([1, 0, 1], np.float32)
    network = quality_network.Network(*(x.astype(np.float64) for x in quality_network._start()))

    def loss(net):
        strongest, _ = quality_network.responses(net, rows)
        logit = np.bincount(text, strongest @ net.weights) / np.bincount(text) + net.constant
        return np.mean(np.log1p(np.exp(-np.where(good, logit, -logit))))

    slopes = quality_network._gradient(network, rows, text, good)
    for name in network._fields:
        value, slope = getattr(network, name), getattr(slopes, name)
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        step = np.zeros_like(value)
        step[at] = 3e-3
        around = [loss(network._replace(**{name: value + sign * step})) for sign in (1, -1)]
        assert (around[0] - around[1]) / 6e-3 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 20, 21, 255, 256, 257, 5000):
        text = np.random.default_rng(size).integers(1, 256, size).astype(np.uint8).tobytes()
        rows = quality_network.chunks(text)
        step = quality_network.CHUNK_BYTES - quality_network.OVERLAP
        joined = b"".join(r[:step].tobytes() for r in rows[:-1]) + rows[-1].tobytes()
        assert joined.rstrip(b"\0") == text


def test_quality_of_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(100, 0), (101, None)],
                                   "doc_id bigint, quality int")
    network = quality_network.learn_quality(odd_documents, labels)
    scored = quality_network.score_quality(odd_documents, network).collect()
    assert len(scored) == odd_documents.count()
    assert all(0 <= r.score <= 1 for r in scored)
    silent = quality_network.learn_quality(odd_documents, labels.where("quality = 1"))
    assert {round(r.score, 2) for r in quality_network.score_quality(odd_documents, silent).collect()} == {0.99}
    assert quality_network.score_quality(no_documents, network).collect() == []


def test_hilbert_keys_visit_neighbouring_cells():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[range(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = curve_neighbours.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_reach_the_recall(spark, monkeypatch):
    random = np.random.default_rng(6)
    centres = random.normal(size=(30, 16))
    vectors = (centres[np.arange(3000) % 30] + 0.3 * random.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]
    embeddings = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)],
                                       "vec_id bigint, embedding array<float>")
    monkeypatch.setattr(curve_neighbours, "RANGE_VECTORS", 100)
    got = defaultdict(list)
    for r in curve_neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, 20).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    exact, found = vectors.astype(np.float64), 0
    for i, rows in got.items():
        rows.sort()
        scores = (exact * exact[i]).sum(axis=1)
        assert [r[0] for r in rows] == list(range(1, 21))
        assert [r[2] for r in rows] == pytest.approx([scores[r[1]] for r in rows])
        assert [r[1] for r in rows] == sorted((r[1] for r in rows), key=lambda j: (-scores[j], j))
        others = np.delete(np.arange(3000), i)
        found += len({r[1] for r in rows} & set(others[np.lexsort((others, -scores[others]))][:20]))
    assert found / (20 * len(got)) >= 0.9


def test_unusable_vectors_take_no_part(spark):
    nan, far = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, []),
            (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [far, 1.0]), (8, [None, 1.0]), (9, [1.0, 2.0, 3.0]),
            (None, [1.0, 1.0]), (20, [2.0, 0.0])]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn(
        "score", F.lit("x"))
    every = F.col("vec_id") % 20 == 0
    got = curve_neighbours.nearest_neighbours(embeddings, every, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5),
                                       (20, 1, 0, 2.0), (20, 2, 1, 1.0), (20, 3, 2, 1.0)]
    assert curve_neighbours.nearest_neighbours(embeddings.limit(0), every, 5).collect() == []
