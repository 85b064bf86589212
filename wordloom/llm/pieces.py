"""Encoding of texts into the pieces of a SentencePiece vocabulary, and back.

A text is a chain of words that each begin with the space mark. Each word gets
the segmentation with the highest sum of piece log probabilities (Viterbi).
The distinct words of a batch are sorted, which puts them in the depth-first
order of their trie: a word keeps the forward scores of the prefix it shares
with the word before, and only its own characters are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.encoder import tokenizer_path
from wordloom.llm.ragged import gather, sum_rows, text_slices
from wordloom.sources.tables import read_table

MARK = "▁"
PIECES = "doc_id long, ids array<int>"


class PieceVocabulary:
    """Pieces of a model file with log probabilities; characters no piece ends with become byte pieces.

    A model trained by merging pairs stores only the rank of each piece. Its
    pieces are then weighted by Zipf's law, so a piece's log probability falls
    with the logarithm of its rank.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ranked = sorted(plain, key=lambda i: -model.get_score(i))
        scores = {self.text[i]: (-math.log(rank + 2), i) for rank, i in enumerate(ranked)}
        self.scores = {piece: found for piece, found in scores.items() if MARK not in piece[1:]}
        self.bytes = {int(self.text[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.raw = [piece.replace(MARK, " ").encode() for piece in self.text]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {ending: sorted(found) for ending, found in lengths.items()}
        self.byte_score = -2 * math.log(len(self.text))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. ``words`` are distinct, sorted and begin with the mark."""
        scores, lengths = self.scores, self.lengths
        best, back = [0.0], [(0, ())]
        before, found = "", []
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, step = -math.inf, None
                for length in (1, *lengths.get(word[max(0, end - 2) : end], ())):
                    start = end - length
                    if start < 0:
                        break
                    piece = word[start:end]
                    if piece in scores and (not start or piece[0] != MARK):
                        score, i = scores[piece]
                        if best[start] + score > top:
                            top, step = best[start] + score, (start, (i,))
                if step is None:
                    raw = word[end - 1].encode()
                    top = best[end - 1] + self.byte_score * len(raw)
                    step = (end - 1, tuple(self.bytes[b] for b in raw))
                best.append(top)
                back.append(step)
            ids, end = [], len(word)
            while end:
                end, some = back[end]
                ids.extend(reversed(some))
            found.append(ids[::-1])
            before = word
        return found

    def decode(self, ids: list[int]) -> str:
        """Text of an encoded document (``""`` for no ids)."""
        return b"".join(map(self.raw.__getitem__, ids)).decode()[1:]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of each text of ``docs`` (``doc_id``, ``text``) as ``doc_id, ids``.

    Words begin at the spaces of a text, and the first word at its start. A
    space mark that stands in the text itself becomes byte pieces, so decoding
    gives back every text unchanged. An empty text is one mark; a null text has
    null ids; repeated rows stay; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model_file)
        for batch in text_slices(batches):
            split = pc.split_pattern(pc.fill_null(batch.column("text"), ""), " ")
            words = split.flatten().dictionary_encode()
            order = pc.sort_indices(words.dictionary)
            marked = [MARK + word for word in words.dictionary.take(order).to_pylist()]
            found = vocabulary.encode_words(marked)
            lengths = np.array([len(ids) for ids in found], np.int64)
            ids = np.array([i for one in found for i in one], np.int32)
            place = np.empty(len(found), np.int64)
            place[order.to_numpy()] = np.arange(len(found))
            place = place[words.indices.to_numpy(zero_copy_only=False)]
            flat = gather(ids, (np.cumsum(lengths) - lengths)[place], lengths[place])
            offsets = split.offsets.to_numpy().astype(np.int64)
            sizes = sum_rows(lengths[place], offsets - offsets[0])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(flat))
            lists = pc.if_else(batch.column("text").is_valid(), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of ``encoded`` (``doc_id``, ``ids``) as ``doc_id, ids, text``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                lists = some.column("ids").to_pylist()
                texts = [None if ids is None else vocabulary.decode(ids) for ids in lists]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{PIECES}, text string")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document of ``documents``, with the text decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents"), model), model)
