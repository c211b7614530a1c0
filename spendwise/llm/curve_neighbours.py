"""Nearest neighbours by inner product, found along shifted Hilbert curves.

Vectors are projected to a few random directions, shifted, and ordered along a
Hilbert curve; several curves with other directions and shifts make up for what
one of them tears apart. Every curve is cut into ranges of about equally many
vectors. A query is compared with the vectors in its own range and in a window of
neighbouring ranges of each curve, and the best of all windows are merged by their
exact scores.

The window is as wide as the data needs: for a bounded sample of queries the true
neighbours are searched among all vectors, and the narrowest window that holds
``recall`` of them is taken. For vectors without any structure that is a large
part of each curve.

A task reads a range's vectors first and then its queries batch by batch, so it holds
one range and never all queries that reach it. Of each query's results only the best
are kept before they are merged.

Inner products become distances by the usual extra coordinate, which lifts all
vectors to the length of the longest one. Equal vectors are indexed once.

Vectors that are NULL, empty, zero, of another length than most, or that hold NULL
or non-finite components take no part; neither do rows without a ``vec_id``. Rows that
repeat both ``vec_id`` and vector count once. Extra columns are ignored, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table, stored

CURVES = 4
#: Directions that a curve runs through, and bits of each coordinate on it.
DIRECTIONS, BITS = 3, 16
#: Vectors in a range of a curve, and ranges that a curve has at least.
RANGE_VECTORS, LEAST_RANGES = 4096, 32
#: Queries whose true neighbours set the window's width, and the share it has to hold.
SAMPLE_QUERIES = 128
RECALL = 0.95

POINTS = "point bigint, ids array<bigint>, vector array<double>, is_query boolean"


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of rows of integer coordinates below ``2 ** bits``.

    After J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = coordinates.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def _vectors(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def curve_keys(vectors: np.ndarray, longest: float, queries: bool, seed: int = 0) -> np.ndarray:
    """Each vector's key on every curve, as columns."""
    lengths = np.linalg.norm(vectors, axis=1)
    if queries:
        lifted = np.column_stack([vectors / lengths[:, None], np.zeros(len(vectors))])
    else:
        shares = np.minimum(lengths / longest, 1)
        lifted = np.column_stack([vectors / longest, np.sqrt(1 - shares ** 2)])
    random, keys = np.random.default_rng(seed), []
    for _ in range(CURVES):
        directions = np.linalg.qr(random.normal(size=(lifted.shape[1], DIRECTIONS)))[0]
        # Coordinates of random vectors have a spread of about one after this.
        at = lifted @ directions * np.sqrt(lifted.shape[1]) + random.uniform(0, 1, DIRECTIONS)
        cells = np.clip((at + 5) / 11 * (1 << BITS), 0, (1 << BITS) - 1)
        keys.append(hilbert_keys(cells, BITS))
    return np.column_stack(keys)


def distinct_vectors(embeddings: DataFrame, is_query: Column, copies: int) -> DataFrame:
    """One row for each different vector, with the smallest ``copies`` ids that have it."""
    usable = embeddings.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("embedding") == (usual["n"] if usual else 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    # Ids beyond the smallest ones can't be among the nearest: ties go to smaller ids.
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = (usable.select("vector", "vec_id").withColumn("_n", F.dense_rank().over(first))
           .where(F.col("_n") <= copies).groupBy("vector")
           .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    asked = usable.where("is_query").groupBy("vector").agg(F.lit(True).alias("is_query"))
    return few.join(asked, "vector", "left").select(
        F.col("ids")[0].alias("point"), "ids", "vector",
        F.coalesce("is_query", F.lit(False)).alias("is_query"))


def _best(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """For every row of scores, the columns of its k largest and of whatever ties with them."""
    if scores.shape[1] <= k:
        return [np.arange(scores.shape[1])] * len(scores)
    least = np.partition(scores, -k, axis=1)[:, -k]
    return [np.flatnonzero(row >= x - 1e-9 * abs(x)) for row, x in zip(scores, least)]


def _ranked(query: np.ndarray, vectors: np.ndarray, ids: list[list[int]], k: int) -> list[dict]:
    """The k nearest ids with exact scores; equal vectors get equal scores."""
    scores = (vectors * query).sum(axis=1)
    found = sorted((-score, i) for score, own in zip(scores.tolist(), ids) for i in own)[:k]
    return [{"lost": lost, "vec_id": i} for lost, i in found]


def window_width(points: DataFrame, bounds: np.ndarray, longest: float, k: int) -> int:
    """The ranges on each side that hold RECALL of the true neighbours of some queries."""
    some = (points.where("is_query").orderBy(F.xxhash64("point"), "point")
            .limit(SAMPLE_QUERIES).select("vector").collect())
    if not some or not bounds.shape[1]:
        return 0
    queries = np.array([row["vector"] for row in some])
    own = _ranges(curve_keys(queries, longest, queries=True), bounds)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch["vector"])
            scores = queries @ vectors.T
            ranges = _ranges(curve_keys(vectors, longest, queries=False), bounds)
            for i, best in enumerate(_best(scores, k + 1)):
                apart = np.abs(ranges[best] - own[i]).min(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), i)), pa.array(scores[i, best]), pa.array(apart)],
                    ["query", "score", "apart"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (points.select("vector").mapInArrow(nearest, "query bigint, score double, apart bigint")
            .withColumn("_n", F.row_number().over(order))
            .where(F.col("_n").between(2, k + 1)).groupBy("apart").count().orderBy("apart").collect())
    held = np.cumsum([row["count"] for row in true])
    return int(true[int(np.searchsorted(held, RECALL * held[-1]))]["apart"]) if true else 0


def _ranges(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The range that each key falls into on its curve."""
    return np.column_stack([np.searchsorted(bounds[c], keys[:, c], side="right")
                            for c in range(CURVES)])


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors of every query."""
    points = stored(distinct_vectors(embeddings, is_query, k + 1), "points")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = points.agg(F.count(F.lit(1)), F.max(size)).first()
    longest = longest or 1.0

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = curve_keys(_vectors(batch["vector"]), longest, queries=False)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], names)

    names = [f"key{c}" for c in range(CURVES)]
    ranges = max(1, n // RANGE_VECTORS, min(n // 2, LEAST_RANGES))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.zeros((CURVES, 0), np.int64)
    if shares:
        keyed = points.select("vector").mapInArrow(keys, ", ".join(f"{x} bigint" for x in names))
        bounds = np.array(keyed.agg(*(F.percentile_approx(x, shares, max(10_000, 20 * ranges))
                                      for x in names)).first())
    width = window_width(points, bounds, longest, k)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its range of every curve, each query to its window of ranges."""
        for batch in batches:
            vectors = _vectors(batch["vector"])
            asking = np.flatnonzero(batch["is_query"].to_numpy(zero_copy_only=False))
            places = _ranges(curve_keys(vectors, longest, queries=False), bounds)
            windows = _ranges(curve_keys(vectors[asking], longest, queries=True), bounds)
            for curve in range(CURVES):
                for step in (None, *range(-width, width + 1)):
                    rows = np.arange(len(vectors)) if step is None else asking
                    at = places[:, curve] if step is None else windows[:, curve] + step
                    inside = (at >= 0) & (at < ranges)
                    if inside.any():
                        taken = batch.take(pa.array(rows[inside]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(taken), curve)), pa.array(at[inside]),
                             taken["point"], taken["ids"], taken["vector"],
                             pa.array(np.full(len(taken), step is not None))],
                            ["curve", "range", "point", "ids", "vector", "is_query"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of each range for its queries; a range's vectors come before its queries."""
        place, held, vectors, ids = None, [], None, []
        for batch in batches:
            columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("curve", "range", "is_query")]
            change = np.any([np.diff(x.astype(np.int64), prepend=-1) != 0 for x in columns], axis=0)
            firsts = np.flatnonzero(change).tolist()
            for i, end in zip(firsts, [*firsts[1:], batch.num_rows]):
                some, here = batch.slice(i, end - i), (columns[0][i], columns[1][i])
                if here != place:
                    place, held, vectors = here, [], None
                if not columns[2][i]:
                    held.append(some)
                elif held:
                    if vectors is None:
                        vectors = np.concatenate([_vectors(x["vector"]) for x in held])
                        ids = [x for part in held for x in part["ids"].to_pylist()]
                    yield from answer(some, vectors, ids)

    def answer(asking: pa.RecordBatch, vectors: np.ndarray, ids: list) -> Iterator[pa.RecordBatch]:
        queries, points_asked = _vectors(asking["vector"]), asking["point"].to_pylist()
        for i in range(0, len(queries), 256):
            some, rows = queries[i:i + 256], []
            for point, query, best in zip(points_asked[i:], some, _best(some @ vectors.T, k + 1)):
                rows += [(point, hit["lost"], hit["vec_id"])
                         for hit in _ranked(query, vectors[best], [ids[j] for j in best], k + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.float64(), pa.int64()))],
                ["point", "lost", "vec_id"])

    dealt = points.mapInArrow(deal, f"curve bigint, range bigint, {POINTS}")
    hits = (dealt.repartition("curve", "range").sortWithinPartitions("curve", "range", "is_query")
            .mapInArrow(search, "point bigint, lost double, vec_id bigint"))
    # A vector is found at most once on each curve, so these rows hold the k + 1 best.
    order = Window.partitionBy("point").orderBy("lost", "vec_id")
    best = (hits.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= CURVES * (k + 1))
            .groupBy("point").agg(F.collect_set(F.struct("lost", "vec_id")).alias("found"))
            .select("point", F.slice(F.array_sort("found"), 1, k + 1).alias("found")))
    # Every query gets the result of its vector, without itself.
    asked = (embeddings.where(is_query).select(
        F.col("vec_id").cast("bigint").alias("query_id"),
        F.col("embedding").cast("array<double>").alias("vector")).distinct())
    of_vector = points.where("is_query").select("point", "vector").join(best, "point")
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (asked.join(of_vector.drop("point"), "vector")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id",
                    (-F.col("hit.lost")).alias("score")))


def corpus_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, k=20)
