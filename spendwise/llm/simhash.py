"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit of a 64-bit hash: set where over half of the
document's word shingles have it set. Documents whose fingerprints differ in few
bits are linked, and linked documents form a group.

Pairs are found on distinct fingerprints. Those that can be close agree in at
least two of ``max_bits + 2`` blocks of bits, so each fingerprint is dealt out
once for every two blocks. Among those that agree there, a table of Hamming
distances to many reference fingerprints discards most pairs: two fingerprints
differ in at least as many bits as their distances to any reference do. Only the
remaining pairs are compared. A task passes on a spanning forest of its links,
never all pairs of a group.

NULL and empty texts have fingerprint zero and are linked like any other. Rows
that repeat a ``doc_id`` are compared as separate texts. Rows without a
``doc_id`` join groups but don't name them; a group of only such rows has a
NULL ``component_id``. Extra columns are ignored, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table, stored
from spendwise.operators.graph import connected_components

HASH_SEED = 42
#: Reference fingerprints, drawn by hashing their numbers.
REFERENCES = np.array([xxhash.xxh64_intdigest(bytes([i]), HASH_SEED) for i in range(16)], np.uint64)
#: From this size on, a group is searched outwards from one member after the other.
LARGE_GROUP = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of the text's word shingles, each counted as often as it occurs."""
    words = text.encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    begins = [0, *(end + 1 for end in ends[:-1])]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
              for a, b in zip(begins, ends[min(shingle_words, len(words)) - 1:])]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        octets = np.array(hashes[i:i + HASHES_AT_ONCE], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, a hash of the text and the fingerprint ``bits`` as a signed long, by document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(x.as_py(), shingle_words) for x in batch["text"])
            bits = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(bits)], ["doc_id", "text_hash", "bits"])

    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return texts.mapInArrow(compute, "doc_id bigint, text_hash bigint, bits bigint")


def _block_keys(max_bits: int) -> Column:
    """For every two blocks of bits: the bits there, and which blocks they are."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    both = [a | b for a, b in combinations(masks, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in both]
    return F.array(*(F.struct(F.lit(i).alias("blocks"),
                              F.col("bits").bitwiseAND(F.lit(mask).cast("bigint")).alias("value"))
                     for i, mask in enumerate(signed)))


def _close(bits, table, a, b, max_bits: int) -> np.ndarray:
    """Which pairs of rows ``a`` and ``b`` are linked: by the distance table, then by their bits."""
    apart = np.abs(table[a] - table[b]).max(axis=-1)
    out = apart <= max_bits
    left, right = np.broadcast_arrays(a, b)
    out[out] = np.bitwise_count(bits[left[out]] ^ bits[right[out]]) <= max_bits
    return out


def _group_links(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close rows of equal ``group``; rows come sorted by group."""
    table = np.bitwise_count(bits[:, None] ^ REFERENCES).astype(np.int8)
    firsts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(np.append(firsts, len(group)))
    left, right = [], []
    # Small groups together: each row with the next one, the one after it, and so on.
    small = np.repeat(sizes <= LARGE_GROUP, sizes)
    last = np.repeat(firsts + sizes, sizes)
    rows, step = np.flatnonzero(small), 1
    while len(rows := rows[rows + step < last[rows]]):
        found = rows[_close(bits, table, rows, rows + step, max_bits)]
        left.append(found)
        right.append(found + step)
        step += 1
    # Large groups: whoever is linked already needs no comparison with its own kind.
    for first, size in zip(firsts[sizes > LARGE_GROUP], sizes[sizes > LARGE_GROUP]):
        waiting = np.arange(first, first + size)
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                row = reached.pop()
                near = _close(bits, table, row, waiting, max_bits)
                found, waiting = waiting[near], waiting[~near]
                reached.extend(found)
                left.append(np.full(len(found), row))
                right.append(found)
    return (np.concatenate(left or [rows]), np.concatenate(right or [rows]))


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as nodes that connect what ``u`` and ``v`` connect."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[:len(u)], ends[len(u):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            return nodes, nodes[label]
        label = after


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all ``bits`` within ``max_bits`` of each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in _then_end(batches):
            if batch is not None:
                if not batch.num_rows:
                    continue
                held.append(tuple(batch[c].to_numpy() for c in ("blocks", "value", "bits")))
                blocks, value, _ = held[-1]
                if len(held) > 1 and (blocks[-1], value[-1]) == (held[0][0][-1], held[0][1][-1]):
                    continue  # still the same group
            if not held:
                return
            blocks, value, bits = map(np.concatenate, zip(*held))
            change = (np.diff(blocks, prepend=-1) != 0) | (np.diff(value, prepend=0) != 0)
            group = np.cumsum(change)
            # The last group may go on in the next batch.
            done = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            held = [] if batch is None else [(blocks[done:], value[done:], bits[done:])]
            if done:
                bits = bits[:done].view(np.uint64)
                a, b = _group_links(group[:done], bits, max_bits)
                u, v = _forest(bits[a].view(np.int64), bits[b].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    keyed = distinct.select(F.explode(_block_keys(max_bits)).alias("key"), "bits")
    return (keyed.select("key.blocks", "key.value", "bits").repartition("blocks", "value")
            .sortWithinPartitions("blocks", "value").mapInArrow(search, "u bigint, v bigint")
            .where(F.col("u") != F.col("v")))


def _then_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, text_hash, bits, component (the group's least fingerprint) and component_id."""
    found = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct")
    groups = connected_components(close_links(distinct.select("bits"), max_bits))
    members = groups.join(distinct, groups.node == distinct.bits)
    names = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = members.join(names, "component").select("bits", "component", "component_id")
    of_bits = distinct.join(named, "bits", "left").select(
        "bits", F.coalesce("component", "bits").alias("component"),
        F.coalesce("component_id", "first_doc").alias("component_id"))
    return found.join(of_bits, "bits")


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id: the smallest doc_id of the group."""
    return _grouped(documents, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of ``documents`` for each group: the one with the smallest doc_id."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    kept = (_grouped(documents, shingle_words, max_bits).groupBy("component")
            .agg(first.alias("kept")).select("kept.doc_id", "kept.text_hash"))
    rows = documents.select(F.struct("*").alias("row"),
                            F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_text_hash") == F.col("text_hash"))
    # Rows that repeat both id and text are left: one of them stays.
    return (rows.join(kept, same, "left_semi").withColumn("_id", F.col("row.doc_id"))
            .dropDuplicates(["_id", "_text_hash"]).select("row.*"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most 4 bits."""
    documents = read_corpus_table(spark, folder, "documents")
    return near_duplicates(documents, shingle_words=4, max_bits=4)
