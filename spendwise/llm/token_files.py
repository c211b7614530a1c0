"""Token ids of a corpus in compact files with random access.

Every id takes as few bits as the vocabulary allows. The ids of documents in
ascending id order form one long sequence, cut into blocks of whole
documents. A block is one Parquet row: the packed ids, where each document
ends, and the block's place in its shard. A reader unpacks a block, or any
range of it, with a few numpy calls, and Parquet's row-group statistics lead to
the blocks that hold given documents.

NULL texts count as empty. Rows with the same ``doc_id`` stay separate
documents, ordered by text; a NULL ``doc_id`` sorts first. Other columns are
ignored. An empty table gives files without blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table
from spendwise.llm.word_encoder import word_encoder
from spendwise.settings import new_run_dir

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 18
#: Texts encoded together.
TEXTS_AT_ONCE = 512
#: Numbers of bits that numpy has a type for.
WHOLE_TYPES = {8: "<u1", 16: "<u2", 32: "<u4"}

BLOCKS = ("shard int, block int, start bigint, n_ids bigint, id_bits int, "
          "first_doc bigint, last_doc bigint, doc_ids array<bigint>, ends array<bigint>, ids binary")
DOCUMENTS = "doc_id bigint, start bigint, ids array<bigint>"
DIGESTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def pack_ids(ids: np.ndarray, id_bits: int) -> bytes:
    """``ids`` as one bit string of ``id_bits`` bits an id, least significant bit first."""
    if id_bits in WHOLE_TYPES:
        return ids.astype(WHOLE_TYPES[id_bits]).tobytes()
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if id_bits % 8 == 0:
        return octets[:, :id_bits // 8].tobytes()
    bits = np.unpackbits(octets, axis=1, bitorder="little")[:, :id_bits]
    return np.packbits(bits.reshape(-1), bitorder="little").tobytes()


def unpack_ids(data: bytes, id_bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from place ``first`` of what ``pack_ids`` made, reading only their bytes."""
    if id_bits in WHOLE_TYPES:
        return np.frombuffer(data, WHOLE_TYPES[id_bits], count, first * id_bits // 8).astype("<u4")
    begin, end = first * id_bits, (first + count) * id_bits
    octets = np.frombuffer(data, np.uint8)[begin // 8:-(-end // 8)]
    out = np.zeros((count, 4), np.uint8)
    if id_bits % 8 == 0:
        out[:, :id_bits // 8] = octets.reshape(count, id_bits // 8)
    else:
        bits = np.unpackbits(octets, bitorder="little")[begin % 8:][:count * id_bits]
        packed = np.packbits(bits.reshape(count, id_bits), axis=1, bitorder="little")
        out[:, :packed.shape[1]] = packed
    return out.reshape(-1).view("<u4")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each, and write the packed ids below ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        id_bits = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, n_ids = [], [], 0

        def close() -> pa.RecordBatch:
            known = [x for x in doc_ids if x is not None] or [None]
            row = [shard, block, start, n_ids, id_bits, known[0], known[-1], doc_ids,
                   np.cumsum([len(x) for x in parts]).tolist(),
                   pack_ids(np.concatenate(parts), id_bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE).to_pydict()
                for doc_id, ids in zip(some["doc_id"], encoder.encode(some["text"])):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    n_ids += len(parts[-1])
                    if n_ids >= BLOCK_IDS:
                        yield close()
                        block, start, doc_ids, parts, n_ids = block + 1, start + n_ids, [], [], 0
        if doc_ids:
            yield close()

    names = ["shard", "block", "start", "n_ids", "id_bits", "first_doc", "last_doc", "doc_ids", "ends", "ids"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(),
             pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def _documents(spark: SparkSession, path: str, columns: str, row,
               between: tuple[int, int] | None = None) -> DataFrame:
    """One row per document of the files: ``row(ids)`` behind its id and its first id's place.

    ``between`` gives the smallest and largest ``doc_id`` wanted; blocks without such documents
    aren't read, and of the others only the wanted ids are unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One number per shard: where the shard's first id stands among all ids.
    sizes = {x.shard: x.n for x in blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect()}
    order = sorted(sizes)
    before = dict(zip(order, np.cumsum([0, *(sizes[k] for k in order)]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                start = before[block["shard"]] + block["start"]
                found = [(doc_id, a, b) for doc_id, a, b
                         in zip(block["doc_ids"], [0, *block["ends"]], block["ends"])
                         if between is None or doc_id is not None and between[0] <= doc_id <= between[1]]
                if not found:
                    continue
                first, last = found[0][1], found[-1][2]
                ids = unpack_ids(block["ids"], block["id_bits"], first, last - first)
                out = [(doc_id, start + a, *row(ids[a - first:b - first])) for doc_id, a, b in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

    names = [x.split()[0] for x in columns.split(", ")]
    kinds = [pa.list_(pa.int64()) if "array" in x else pa.int64() for x in columns.split(", ")]
    if between is not None:
        blocks = blocks.where((F.col("first_doc") <= between[1]) & (F.col("last_doc") >= between[0]))
    return blocks.mapInArrow(read, columns)


def read_token_files(spark: SparkSession, path: str,
                     between: tuple[int, int] | None = None) -> DataFrame:
    """doc_id, start and ids of every document; start counts the ids of all documents before it.

    ``between`` limits this to documents from one ``doc_id`` to another, both included.
    """
    return _documents(spark, path, DOCUMENTS, lambda ids: (ids.tolist(),), between)


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Length and CRC-32 (over little-endian 32-bit ids) of every document in the files."""
    return _documents(spark, path, DIGESTS, lambda ids: (len(ids), zlib.crc32(ids.tobytes())))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files with end id 2, read them back and list their digests."""
    path = new_run_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_corpus_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_file_digests(spark, path)
