"""Token counts of whole texts under a SentencePiece model, also for huge texts.

Encoding time grows faster than the length of a text, so a long text is encoded
in overlapping chunks. Neighbouring chunks are spliced inside their overlap, at
a place where both have a token boundary that no merge can ever cross: the two
characters around it are next to each other in no piece of the vocabulary. Left
of such a place the encoding doesn't depend on what follows, and right of it
not on what came before, so the spliced counts equal those of the whole text.
Where an overlap has no such place it is widened, up to the whole text.

NULL texts count as empty (no tokens). Repeated rows each give a row, extra
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm.inputs import read_corpus_table

#: Characters of a chunk, and the smallest overlap of two chunks.
CHUNK_CHARS = 8192
OVERLAP_CHARS = 128
#: Texts encoded together.
TEXTS_AT_ONCE = 256
SPACE = "▁"


class PieceCounter:
    """Counts the tokens of texts with one SentencePiece BPE model."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        n = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(n)]
        is_byte = [self.model.is_byte(i) for i in range(n)]
        #: Characters that a piece covers. A byte piece stands for its character if it is the
        #: first byte of one; the bytes that follow cover nothing.
        self.width = np.array([not 0x80 <= int(piece[3:5], 16) < 0xC0 if byte else len(piece)
                               for piece, byte in zip(pieces, is_byte)], np.int64)
        self.joined = {piece[i:i + 2] for piece, byte in zip(pieces, is_byte) if not byte
                       for i in range(len(piece) - 1)}
        # Offsets are known only where the model's normaliser leaves characters as they are.
        probe = "ａ  bﬁ é\t"
        self.keeps_text = self.model.normalize(probe) == SPACE + probe.replace(" ", SPACE)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of every text."""
        long = {i for i, x in enumerate(texts) if self.keeps_text and len(x) > self.chunk}
        short = self.model.encode([x for i, x in enumerate(texts) if i not in long], num_threads=1)
        rest = iter(map(len, short))
        return [self._count_long(x) if i in long else next(rest) for i, x in enumerate(texts)]

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[begin:end]`` start, ``begin - 1`` for an added space."""
        widths = self.width[self.model.encode(text[begin:end], num_threads=1)]
        return begin - 1 + np.cumsum(widths) - widths

    def _stable(self, text: str, begin: int, end: int) -> int | None:
        """The last place in (begin, end) that no merge crosses."""
        for i in range(end - 1, begin, -1):
            if text[i - 1:i + 1].replace(" ", SPACE) not in self.joined:
                return i
        return None

    def _count_long(self, text: str) -> int:
        total, counted, begin, end = 0, -1, 0, self.chunk
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap, cut = self.overlap, None
            while cut is None and overlap < 2 * (end - begin):
                low = max(end - overlap, begin + 1, counted)
                cut = self._stable(text, low, end)
                overlap *= 2
            after_end = min(len(text), end + self.chunk)
            if cut is None:  # nothing to splice at: the chunk itself has to grow
                end = min(len(text), end + (end - begin))
                starts = self._starts(text, begin, end)
                continue
            after = self._starts(text, low, after_end)
            if cut not in starts or cut not in after:
                raise ValueError("two encodings of one passage disagree at a stable boundary")
            total += int(np.count_nonzero((starts >= counted) & (starts < cut)))
            counted, begin, end, starts = cut, low, after_end, after
        return total + int(np.count_nonzero(starts >= counted))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a model file, one for each worker process."""
    return PieceCounter(path)


def count_tokens(documents: DataFrame, model: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            n_tokens: list[int] = []
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                n_tokens += counter.counts(batch["text"].slice(i, TEXTS_AT_ONCE).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return (texts.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
            .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents against a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus_table(spark, folder, "documents"), model, limit=4096)
