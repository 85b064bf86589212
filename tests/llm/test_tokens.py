"""Token operators against the tokenizer library and exact round trips."""

from __future__ import annotations

import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wordloom.llm import packing, pieces, token_files
from wordloom.llm.encoder import TextEncoder, tokenizer_path
from wordloom.llm.ragged import text_slices


def library_ids(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library_on_odd_texts(odd_rows):
    texts = [text or "" for _, text in odd_rows] + ["don't  stop.\n\nNow\t x|y, Áb 12.5%"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        ids, lengths = TextEncoder(tokenizer_path(name)).encode(pa.array(texts))
        ends = np.cumsum(lengths)
        for text, start, end in zip(texts, ends - lengths, ends):
            assert ids[start:end].tolist() == library_ids(name, text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 70_000), max_size=300))
def test_simple8b_round_trip(values):
    ids = np.array(values, np.uint64)
    assert token_files.unpack_ids(*token_files.pack_ids(ids)).tolist() == values


def test_token_files_give_back_every_document(spark, documents, odd_rows, folder):
    token_files.write_token_files(documents(odd_rows), tokenizer_path("word_bpe_49k.json"), 1, folder)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ordered = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in ordered]
    start = 0
    for row, (_, text) in zip(rows, ordered):
        ids = [*library_ids("word_bpe_49k.json", text), 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_packing_keeps_every_token_and_pads_little(documents, odd_rows):
    many = [(100 + i, "word " * (i % 90)) for i in range(400)]
    docs = documents(odd_rows + many).coalesce(1)
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 0, window=64).collect()
    windows = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(row.length for row in rows)
    assert len(windows) == math.ceil(total / 64)
    pieces_of_5 = sorted((r.start, r.ids) for r in rows if r.doc_id == 5)
    want = np.array([*library_ids("byte_bpe_50k.json", "x" * 30_000), 0], "<u4").tobytes()
    assert zlib.crc32(b"".join(ids for _, ids in pieces_of_5)) == zlib.crc32(want)


def test_packing_encodes_long_batches_in_little_memory():
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    texts = pa.array(["some words of a text that is long " * 100] * 6000)
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    for part in text_slices(iter([batch]), packing.STEP_BYTES):
        encoder.encode(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 16 << 20 and peak < 60 << 20


def brute_force_score(vocabulary, word):
    best = [0.0] + [-math.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            piece = word[start:end]
            if piece in vocabulary.scores and (not start or piece[0] != pieces.MARK):
                best[end] = max(best[end], best[start] + vocabulary.scores[piece][0])
    return best[-1]


def test_piece_segmentation_is_the_best_one():
    vocabulary = pieces.PieceVocabulary(tokenizer_path("piece_bpe_32k.model"))
    words = sorted({pieces.MARK + w for w in "the then thenish other motherhood a aa aab zebra".split()})
    by_id = {i: score for score, i in vocabulary.scores.values()}
    for word, ids in zip(words, vocabulary.encode_words(words)):
        assert vocabulary.decode(ids) == word[1:]
        assert math.isclose(sum(by_id[i] for i in ids), brute_force_score(vocabulary, word))


def test_pieces_decode_to_the_same_texts(documents, odd_rows):
    model = tokenizer_path("piece_bpe_32k.model")
    rows = pieces.decode_pieces(pieces.encode_pieces(documents(odd_rows), model), model).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(odd_rows)


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), tokenizer_path("byte_bpe_50k.json"), 0).count() == 0
    assert os.environ["TOKENIZER_DIR"]
