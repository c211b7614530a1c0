"""A byte-level convolutional network that tells good texts from bad ones.

A text is read as bytes in overlapping chunks that together cover all of it.
Learned filters slide over each chunk, and each keeps its strongest response.
The responses are weighed, averaged over the chunks of the text and turned into
one probability. The network is plain numpy; it is trained on the driver on a
bounded sample of whole texts and applied by Spark to every whole text, however long.

NULL and empty texts count as one empty chunk and get a score like any other.
Repeated rows each give a row, extra columns are ignored, and an empty table gives
an empty result. Without labels of both kinds every text scores the share of good
labels, or one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table

#: Filters look at SPAN x STRIDE bytes and move on by STRIDE bytes.
STRIDE, SPAN = 4, 6
FILTERS, BYTE_FEATURES = 16, 6
CHUNK_BYTES = 256
OVERLAP = STRIDE * (SPAN - 1)
CHUNKS_AT_ONCE = 1024
#: The network is trained on so many whole labelled texts of each kind, none over so many bytes.
TRAINING_TEXTS, TRAINING_TEXT_BYTES = 1500, 1 << 16
EPOCHS, BATCH_TEXTS, RATE = 12, 50, 0.01


class Network(NamedTuple):
    """Features of bytes, filters, their offsets, the weights of responses, and a constant."""

    features: np.ndarray  # [256, BYTE_FEATURES]
    filters: np.ndarray  # [SPAN, STRIDE * BYTE_FEATURES, FILTERS]
    offsets: np.ndarray  # [FILTERS]
    weights: np.ndarray  # [FILTERS]
    constant: np.ndarray  # [1]


def chunks(text: bytes) -> np.ndarray:
    """The overlapping chunks of a text as rows of bytes, the last one filled up with zeros."""
    step = CHUNK_BYTES - OVERLAP
    n = max(1, -(-(len(text) - OVERLAP) // step))
    padded = np.zeros(n * step + OVERLAP, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::step]


def responses(network: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in every chunk, and at which step it was."""
    steps = CHUNK_BYTES // STRIDE
    seen = network.features[rows].reshape(len(rows) * steps, -1)
    out = np.zeros((len(rows), steps - SPAN + 1, FILTERS), np.float32)
    for k in range(SPAN):
        part = (seen @ network.filters[k]).reshape(len(rows), steps, FILTERS)
        out += part[:, k:k + out.shape[1]]
    at = out.argmax(axis=1)
    best = np.take_along_axis(out, at[:, None], axis=1)[:, 0]
    return np.maximum(best + network.offsets, 0), at


def _start() -> Network:
    random = np.random.default_rng(0)
    draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
    width = STRIDE * BYTE_FEATURES
    return Network(draw(1, 256, BYTE_FEATURES), draw((SPAN * width) ** -0.5, SPAN, width, FILTERS),
                   np.zeros(FILTERS, np.float32), draw(0.3, FILTERS), np.zeros(1, np.float32))


def _gradient(network: Network, rows: np.ndarray, text: np.ndarray, good: np.ndarray) -> Network:
    """Of the log loss; ``text`` numbers each chunk's text, ``good`` has the texts' labels."""
    strongest, at = responses(network, rows)
    count = np.bincount(text, minlength=len(good))
    logit = np.bincount(text, strongest @ network.weights, len(good)) / count + network.constant
    slope = (1 / (1 + np.exp(-logit)) - good) / len(good)
    by_chunk = (slope / count)[text].astype(np.float32)
    # Only the strongest place of each filter in each chunk passes anything back.
    back = by_chunk[:, None] * network.weights * (strongest > 0)
    places = at[:, :, None] * STRIDE + np.arange(SPAN * STRIDE)
    octets = rows[np.arange(len(rows))[:, None, None], places]
    seen = network.features[octets]  # [chunk, filter, byte, feature]
    filters = np.einsum("cf,cfbe->bef", back, seen)
    by_byte = network.filters.reshape(SPAN * STRIDE, BYTE_FEATURES, FILTERS).transpose(2, 0, 1)
    features = np.zeros_like(network.features)
    np.add.at(features, octets, back[:, :, None, None] * by_byte)
    return Network(features, filters.reshape(network.filters.shape), back.sum(axis=0),
                   by_chunk @ strongest, slope.sum(keepdims=True).astype(np.float32))


def train(texts: list[np.ndarray], good: np.ndarray) -> Network:
    """Adam on the log loss; ``texts`` holds the chunks of each text."""
    network, random = _start(), np.random.default_rng(1)
    mean = [np.zeros_like(x) for x in network]
    square = [np.zeros_like(x) for x in network]
    step, steps = 0, EPOCHS * -(-len(texts) // BATCH_TEXTS)
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for i in range(0, len(order), BATCH_TEXTS):
            some, step = order[i:i + BATCH_TEXTS], step + 1
            number = np.repeat(np.arange(len(some)), [len(texts[j]) for j in some])
            slopes = _gradient(network, np.concatenate([texts[j] for j in some]), number, good[some])
            rate = RATE * (1 - (step - 1) / steps)
            for x, slope, m, s in zip(network, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def score_texts(network: Network, texts: list[bytes]) -> np.ndarray:
    """The probability that each text is good."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    held: list[np.ndarray] = []
    numbers: list[np.ndarray] = []
    waiting = 0

    def flush() -> None:
        strongest, _ = responses(network, np.concatenate(held))
        number = np.concatenate(numbers)
        total[:] += np.bincount(number, strongest @ network.weights, len(texts))
        count[:] += np.bincount(number, minlength=len(texts))

    for i, text in enumerate(texts):
        rows = chunks(text)
        for k in range(0, len(rows), CHUNKS_AT_ONCE):
            held.append(rows[k:k + CHUNKS_AT_ONCE])
            numbers.append(np.full(len(held[-1]), i))
            waiting += len(held[-1])
            if waiting >= CHUNKS_AT_ONCE:
                flush()
                held, numbers, waiting = [], [], 0
    if held:
        flush()
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + network.constant)))


def learn_quality(documents: DataFrame, labels: DataFrame) -> Network:
    """A network from up to TRAINING_TEXTS labelled documents of each kind."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    bad, good = counts.get(0, 0), counts.get(1, 0)
    if not bad or not good:
        share = np.clip(good / (good + bad), 0.01, 0.99) if good + bad else 0.5
        silent = Network(*(np.zeros_like(x) for x in _start()))
        return silent._replace(constant=np.float32([np.log(share / (1 - share))]))
    text = F.coalesce("text", F.lit("")).cast("binary")
    order = [F.xxhash64("doc_id"), "doc_id"]
    sizes = documents.select("doc_id", F.octet_length("text").alias("n_bytes"))
    short = known.join(sizes.where(F.coalesce("n_bytes", F.lit(0)) <= TRAINING_TEXT_BYTES), "doc_id", "left_semi")
    chosen = [short.where(F.col("quality") == kind).orderBy(*order).limit(TRAINING_TEXTS)
              for kind in (0, 1)]
    texts = (documents.select("doc_id", text.alias("text"))
             .where(F.octet_length("text") <= TRAINING_TEXT_BYTES)
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
             .select("doc_id", F.col("quality").cast("int").alias("quality"), "text").collect())
    texts.sort(key=lambda row: (row["doc_id"], row["text"]))
    kinds = np.array([row["quality"] for row in texts], np.float32)
    network = train([chunks(bytes(row["text"])) for row in texts], kinds)
    # The sample has another share of good texts than the corpus.
    sampled = max(kinds.sum(), 1) / max(len(kinds) - kinds.sum(), 1)
    return network._replace(constant=network.constant + np.float32(np.log(good / bad / sampled)))


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """doc_id and the probability ``score`` that the text is good."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.encode("utf-8", "replace") for x in batch["text"].to_pylist()]
            scores = score_texts(shared.value, texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id bigint, score double")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = learn_quality(documents, labels.where(~held_out))
    return score_quality(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
