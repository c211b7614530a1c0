"""Packing documents into training sequences of one fixed length.

Documents become pieces of at most ``capacity`` tokens. Pieces of one length are
interchangeable, so the packing is planned on the number of pieces of each
length, a table of at most ``capacity`` rows whatever the corpus size:

1. A sequence holds at most two pieces of over a third of the capacity. These
   are matched greedily, each with the largest partner that still fits.
2. Shorter pieces go, longest first, to the smallest gap that takes them.

The plan then says which sequence and place the k-th piece of a length gets, and
Spark numbers the pieces of each length. Common lengths are numbered in many
independent groups, so no length is handled by one task.

NULL texts count as empty and still hold their end token. Repeated rows are
packed as often as they occur, extra columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table, stored
from spendwise.llm.word_encoder import word_encoder

#: Groups in which the pieces of one length are numbered.
NUMBERING_GROUPS = 128
#: Word forms that an encoding process remembers, and how many where ids are kept and take room too.
REMEMBERED_WORDS, REMEMBERED_BESIDE_IDS = 1_000_000, 600_000
#: Texts encoded together.
TEXTS_AT_ONCE = 512


class Run(NamedTuple):
    """Places for the pieces of one length from number ``first_piece`` on."""

    first_piece: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> dict[int, list[Run]]:
    """Places for ``counts[length]`` pieces of every length, as runs in piece order."""
    left = {length: n for length, n in counts.items() if n > 0}
    placed = dict.fromkeys(left, 0)
    runs: dict[int, list[Run]] = {length: [] for length in left}
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
    sizes: list[int] = []  # the gaps there are, ascending
    opened = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        runs[length].append(Run(placed[length], sequence, each, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        k = bisect_left(large, capacity - length + 1) - 1
        if k >= 0 and large[k] == length and left[length] == 1:
            k -= 1
        if k < 0:
            n = left[length]
            place(length, n, opened, 1, 0)
            leave(capacity - length, opened, n)
        elif large[k] == length:
            n = left[length] // 2
            place(length, 2 * n, opened, 2, 0)
            leave(capacity - 2 * length, opened, n)
        else:
            partner = large[k]
            n = min(left[length], left[partner])
            place(length, n, opened, 1, 0)
            place(partner, n, opened, 1, length)
            leave(capacity - length - partner, opened, n)
            if not left[partner]:
                del large[k]
        opened += n
        if not left[length]:
            large.pop()

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[k]
            else:
                gap, first, n = capacity, opened, -(-left[length] // (capacity // length))
                opened += n
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            place(length, full * each, first, each, capacity - gap)
            leave(gap - each * length, first, full)
            if full < n and left[length] and left[length] < each:
                rest = left[length]
                place(length, rest, first + full, rest, capacity - gap)
                leave(gap - rest * length, first + full, 1)
                full += 1
            leave(gap, first + full, n - full)
    return runs


def encode_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  keep_ids: bool = False) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces only where over ``capacity`` ids.

    Columns: doc_id, piece (from 0), start (the document's ids before it),
    length and ids_crc32 (over little-endian 32-bit ids); with ``keep_ids``
    also ids.
    """
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    if keep_ids:
        columns, kinds = f"{columns}, ids array<int>", [*kinds, pa.list_(pa.int32())]
    names = [x.split()[0] for x in columns.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, REMEMBERED_BESIDE_IDS if keep_ids else REMEMBERED_WORDS)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some, out = batch.slice(i, TEXTS_AT_ONCE).to_pydict(), []
                for doc_id, ids in zip(some["doc_id"], encoder.encode(some["text"])):
                    ids = np.append(ids, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
                        out.append((*row, part.astype(np.int32)) if keep_ids else row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, columns)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset; needs doc_id, piece and length.

    ``pieces`` is read twice, so it should be a stored table.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int"))
    # At most capacity x NUMBERING_GROUPS rows.
    found = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = np.zeros((capacity + 1, NUMBERING_GROUPS), np.int64)
    for row in found:
        counts[row["length"], row["_group"]] = row["n"]
    totals = {length: int(n) for length, n in enumerate(counts.sum(axis=1)) if n}
    runs = {length: np.array(x).T for length, x in plan_packing(totals, capacity).items()}
    plan = spark.sparkContext.broadcast((np.cumsum(counts, axis=1) - counts, runs))

    def places(length, group, number):
        before, of_length = plan.value
        number = before[length, group] + number
        sequence, offset = np.zeros_like(number), np.zeros_like(number)
        for size in np.unique(length):
            mine = np.flatnonzero(length == size)
            first, first_sequence, each, start = of_length[int(size)]
            k = np.searchsorted(first, number[mine], side="right") - 1
            in_run = number[mine] - first[k]
            sequence[mine] = first_sequence[k] + in_run // each[k]
            offset[mine] = start[k] + in_run % each[k] * size
        return sequence, offset

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places(*(batch[c].to_numpy() for c in ("length", "_group", "_number")))
            kept = [c for c in batch.schema.names if c[0] != "_"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *map(pa.array, found)],
                [*kept, "sequence_id", "offset"])

    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(in_group).cast("bigint") - 1)
    kept = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return numbered.mapInArrow(assign, f"{kept}, sequence_id bigint, offset bigint")


def packed_documents(documents: DataFrame, tokenizer: str, end_id: int = 0,
                     capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """All documents encoded, cut where too long, and packed into sequences."""
    pieces = encode_pieces(documents, tokenizer, end_id, capacity, keep_ids)
    return pack(stored(pieces, "pieces"), capacity)


def word_tokenizer() -> str:
    """The tokenizer file that packed sequences are made with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens."""
    return packed_documents(read_corpus_table(spark, folder, "documents"), word_tokenizer())
