"""Languages of documents and of the passages inside them.

Every word gets a score for each language from its letter trigrams. The script
of the word narrows the candidates first: a language competes only for words in
scripts that its own texts use. A Viterbi pass then finds the best labels for
the words of a document, where each change of language costs a penalty, so
single foreign-looking words don't split a passage. The language with the most
letters names the document, and its share of all letters is the score.

Texts that are NULL or hold no letter are ``und`` with score 0. Letters in a
script that no learned language uses count as no evidence for any language.
Repeated rows each give a row, extra columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table

#: Labelled documents that each language is learned from, and word forms kept of them.
TRAINING_DOCUMENTS = 500
TRAINING_WORDS = 200_000
#: Cost of a change of language between two words, in nats.
SWITCH_PENALTY = 12.0
TABLE_BITS = 16
#: Characters scored together, and bytes of text labelled together; single texts may be longer.
CHARS_AT_ONCE = 1 << 19
BYTES_AT_ONCE = 1 << 21

#: First code points of script ranges; each range reaches to the next one.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "indic"), (0x0E00, "thai"), (0x0E80, "asian"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"),
    (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


class Model(NamedTuple):
    """Learned languages, trigram scores [bucket, language] and usable scripts [script, language]."""

    languages: list[str]
    scores: np.ndarray
    uses_script: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and script of every word of letters, and the trigram bucket of every character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    ranges = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    first = np.searchsorted([code for code, _ in SCRIPTS], codes[starts], side="right") - 1
    known = np.where(letter, codes, 0).astype(np.uint32)
    before = np.concatenate([np.zeros(2, np.uint32), known])
    mixed = (before[:-2] * np.uint32(0x9E3779B1)) ^ (before[1:-1] * np.uint32(0x85EBCA77))
    mixed = (mixed ^ known) * np.uint32(0xC2B2AE3D)
    return starts, ends, ranges[first], mixed >> np.uint32(32 - TABLE_BITS)


def learn_model(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> Model:
    """A model from ``text`` and ``lang`` of up to ``per_language`` documents a language."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= per_language).select("doc_id"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    words = (labelled.join(chosen, "doc_id", "left_semi")
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where(F.col("word") != "").groupBy("lang", "word").count()
             .withColumn("_n", F.row_number().over(frequent))
             .where(F.col("_n") <= TRAINING_WORDS).orderBy("lang", "_n").toArrow())
    languages = sorted(pc.unique(words["lang"]).to_pylist())
    found = np.full((1 << TABLE_BITS, len(languages)), 0.5)
    letters = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for k, language in enumerate(languages):
        mine = words.filter(pc.equal(words["lang"], language))
        starts, ends, scripts, buckets = _words(" ".join(mine["word"].to_pylist()))
        weights = mine["count"].to_numpy().astype(float)
        if len(starts) != len(mine):  # a word that lower case took apart
            weights = np.ones(len(starts))
        spread = np.repeat(weights, ends - starts)
        inside = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
        np.add.at(found[:, k], buckets[inside], spread)
        np.add.at(letters[:, k], scripts, weights * (ends - starts))
    scores = np.log(found / found.sum(axis=0)).astype(np.float32)
    return Model(languages, scores, letters > 0.01 * letters.sum(axis=0))


def _word_scores(texts: list[str], model: Model) -> tuple[np.ndarray, ...]:
    """Document, start, end, evidence flag and language scores of all words of ``texts``."""
    parts, i = [], 0
    while i < len(texts):
        some, size = [], 0
        while i < len(texts) and (not some or size + len(texts[i]) < CHARS_AT_ONCE):
            some.append(texts[i].lower() if len(texts[i].lower()) == len(texts[i]) else texts[i])
            size += len(texts[i]) + 1
            i += 1
        begins = np.cumsum([0, *(len(x) + 1 for x in some)])
        starts, ends, scripts, buckets = _words("\n".join(some))
        if not len(starts):
            continue
        document = np.searchsorted(begins, starts, side="right") - 1
        # Every second sum is that of the characters between two words.
        values = np.vstack([model.scores[buckets], np.zeros((1, len(model.languages)), np.float32)])
        sums = np.add.reduceat(values, np.stack([starts, ends], 1).ravel())[::2]
        allowed = model.uses_script[scripts]
        evidence = allowed.any(axis=1)
        sums = np.where(allowed, sums, -1e6)
        sums[~evidence] = 0
        parts.append((document + i - len(some), starts - begins[document], ends - begins[document],
                      evidence, sums))
    if not parts:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.astype(bool), np.zeros((0, len(model.languages)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _labels(document: np.ndarray, scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; all documents take a step together."""
    if not len(document):
        return np.zeros(0, np.int64)
    firsts = np.flatnonzero(np.diff(document, prepend=-1))
    sizes = np.diff(np.append(firsts, len(document)))
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # documents longer than t
    came_from = np.empty(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(firsts), scores.shape[1]))
    for t, n in enumerate(active.tolist()):
        now, at = best[:n], firsts[:n] + t
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came_from[at] = np.where(now >= switched, stay, top[:, None])
        best[:n] = np.maximum(now, switched) + scores[at]
    labels = np.empty(len(document), np.int64)
    state = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = firsts[:active[t]] + t
        labels[at] = state[:active[t]]
        state[:active[t]] = came_from[at, labels[at]]
    return labels


def label_texts(texts: list[str], model: Model, penalty: float = SWITCH_PENALTY) -> list[tuple]:
    """For every text: its language, the score, and spans (start, end, language) in characters."""
    out: list[tuple] = [("und", 0.0, [])] * len(texts)
    if not model.languages:
        return out
    document, starts, ends, evidence, scores = _word_scores(texts, model)
    labels = _labels(document, scores, penalty)
    n, size = len(model.languages), ends - starts
    shape = (len(texts), n)
    letters = np.bincount(document * n + labels, size, len(texts) * n).reshape(shape)
    proven = np.bincount(document * n + labels, size * evidence, len(texts) * n).reshape(shape)
    change = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    spans: dict[int, list] = {}
    for a, b in zip(change.tolist(), [*change[1:].tolist(), len(document)]):
        spans.setdefault(int(document[a]), []).append(
            (int(starts[a]), int(ends[b - 1]), model.languages[labels[a]]))
    for i, of_text in spans.items():
        k = int(proven[i].argmax())
        out[i] = model.languages[k], float(proven[i, k] / letters[i].sum()), of_text
    return out


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` as ``row``, with lang_pred, score and spans of languages beside it."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    names = ["lang_pred", "score", "spans"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["row"].field("text")), 0)
            group = np.cumsum(sizes.to_numpy()) // BYTES_AT_ONCE
            firsts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
            for i, end in zip(firsts, [*firsts[1:], batch.num_rows]):
                some = batch.slice(i, end - i)
                texts = [x or "" for x in some["row"].field("text").to_pylist()]
                found = zip(*label_texts(texts, shared.value))
                kinds = [pa.string(), pa.float64(), spans]
                columns = [pa.array(x, kind) for x, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([some["row"], *columns], ["row", *names])

    rows = documents.select(F.struct("*").alias("row"))
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, "
              "spans array<struct<start: bigint, end: bigint, lang: string>>")
    return rows.mapInArrow(label, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, to measure accuracy on: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and score of every document, learned from three quarters of them."""
    documents = read_corpus_table(spark, folder, "documents")
    model = learn_model(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
