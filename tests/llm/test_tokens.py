"""Token files, token counts and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from spendwise.llm import packing, token_files
from spendwise.llm.token_counts import PieceCounter, count_tokens
from spendwise.llm.word_encoder import WordEncoder

#: Pieces of made-up texts: white space of all kinds, contractions, marks, added tokens.
PARTS = [" ", "  ", "\n", "\t", "a", "'s", "B", "é", "ß", "İ", "ﬁ", "1", "23", ".", "!?", "\xa0", "̈",
         "中", "🙂", "^", "the", "\x1c", "\x00", "<|endoftext|>", "</w>", "Σ", "ς", "​", "\r", "▁", "ing", "?", ",", "\u0958"]


def made_up_texts(n, length, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(draw.sample(PARTS, draw.randint(1, 12)), k=draw.randint(0, length)))
            for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(tokenizer_dir, name):
    encoder = WordEncoder(os.path.join(tokenizer_dir, name))
    texts = made_up_texts(4000, 14, seed=1)
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, encoding in zip(texts, encoder.encode(texts), want):
        assert ids.tolist() == encoding.ids, repr(text)


def test_spliced_counts_equal_whole_texts(tokenizer_dir):
    counter = PieceCounter(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), chunk=20, overlap=4)
    for text in made_up_texts(4000, 60, seed=2):
        assert counter.counts([text]) == [len(counter.model.encode(text))], repr(text)


def test_token_counts_of_odd_documents(odd_documents, no_documents, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    encode = PieceCounter(model).model.encode
    got = count_tokens(odd_documents, model, limit=4096).collect()
    want = [(r.doc_id, len((r.text or "").encode()), n := len(encode(r.text or "")), n > 4096)
            for r in odd_documents.collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert count_tokens(no_documents, model, limit=4096).collect() == []


@pytest.mark.parametrize("bits", [1, 5, 8, 9, 15, 16, 17, 24, 31, 32])
def test_packed_ids_round_trip_whole_and_in_part(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1000).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == math.ceil(1000 * bits / 8)
    assert (token_files.unpack_ids(packed, bits, 0, 1000) == ids).all()
    assert (token_files.unpack_ids(packed, bits, 333, 77) == ids[333:410]).all()
    assert len(token_files.unpack_ids(packed, bits, 5, 0)) == 0


def test_token_files_hold_every_document_in_order(spark, odd_documents, no_documents, tokenizer_dir,
                                                  workdir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(odd_documents, f"{workdir}/tokens", path, end_id=2)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_documents.collect()))
    encode = WordEncoder(path).tokenizer.encode
    start, want = 0, []
    for has_id, doc_id, text in texts:
        ids = [*encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id if has_id else None, start, ids))
        start += len(ids)
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{workdir}/tokens").collect()),
                 key=lambda row: row[1])
    assert got == want
    part = token_files.read_token_files(spark, f"{workdir}/tokens", between=(5, 107)).collect()
    assert sorted(map(tuple, part)) == [row for row in want if row[0] is not None and 5 <= row[0] <= 107]
    assert token_files.read_token_files(spark, f"{workdir}/tokens", between=(50, 60)).collect() == []
    digests = token_files.token_file_digests(spark, f"{workdir}/tokens").orderBy("start").collect()
    assert [tuple(r) for r in digests] == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in want]
    token_files.write_token_files(no_documents, f"{workdir}/none", path, end_id=2)
    assert token_files.token_file_digests(spark, f"{workdir}/none").collect() == []


def test_packing_plan_fills_sequences_without_gaps():
    draw = random.Random(3)
    for _ in range(1500):
        capacity = draw.randint(1, 30)
        counts = {draw.randint(1, capacity): draw.randint(0, 9) for _ in range(draw.randint(0, 12))}
        runs, placed = packing.plan_packing(counts, capacity), defaultdict(list)
        for length, n in counts.items():
            for i in range(n):
                run = [r for r in runs[length] if r.first_piece <= i][-1]
                k = i - run.first_piece
                placed[run.first_sequence + k // run.per_sequence].append(
                    (run.offset + k % run.per_sequence * length, length))
        for pieces in placed.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end, counts
                end += length
            assert end <= capacity


def test_packing_plan_wastes_little():
    draw = random.Random(4)
    counts = {length: draw.randint(0, 5000) for length in range(1, 2049)}
    counts |= {length: 20_000 for length in range(100, 400)}
    used = max(run.first_sequence for runs in packing.plan_packing(counts, 2048).values()
               for run in runs)
    # No two of the pieces above half the capacity fit into one sequence.
    least = max(sum(x * n for x, n in counts.items()) / 2048,
                sum(n for x, n in counts.items() if x > 1024))
    assert used <= 1.01 * least


def test_packed_pieces_cover_every_document(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.packed_documents(odd_documents, path, keep_ids=True).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        documents[row.doc_id].append((row.piece, row.start, row.ids))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    encode = WordEncoder(path).tokenizer.encode
    long = [ids for _, _, ids in sorted(documents[104])]
    assert [len(x) for x in long[:-1]] == [2048] * (len(long) - 1)
    assert sum(long, []) == [*encode("word " * 30_000, add_special_tokens=False).ids, 0]
    assert len(documents[107]) == 2 and documents[100] == [(0, 0, [0])]
    assert packing.packed_documents(no_documents, path).collect() == []
