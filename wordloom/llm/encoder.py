"""Token ids of whole texts, encoding each distinct chunk of a batch once."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.llm.ragged import gather, sum_rows


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Cuts that no token crosses: before a space that follows a visible character,
#: and between a plain letter and ASCII punctuation or a line end. "|" is left out, as
#: it ends the names of special tokens.
BEFORE_SPACE = r"([^\x09-\x0d\x1c-\x1f \x{85}\p{Z}]) "
AFTER_LETTER = r"([A-Za-zÀ-ÖØ-öø-ÿ])([\n!-/:-@\[-`{}~])"

#: Plain chunks: a space at most, then letters that no normaliser changes but for their case.
PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Made for byte-level and word BPE vocabularies. Texts are cut where no token
    can cross, and each distinct chunk of a batch is encoded once. Plain words
    go straight to the vocabulary's merges, everything else through the whole
    tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        shown = normalizer.normalize_str(" A") if normalizer else " A"
        shown = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(shown))
        self.lower = shown[-1] == "a"
        self.keeps_space = len(shown) == 2
        self.characters = byte_characters()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        private = map(chr, range(0xE000, 0xF8FF))
        cut = next(c for c in private if not pc.any(pc.match_substring(texts, c)).as_py())
        marked = pc.replace_substring_regex(texts, BEFORE_SPACE, rf"\1{cut} ")
        marked = pc.replace_substring_regex(marked, AFTER_LETTER, rf"\1{cut}\2")
        split = pc.split_pattern(marked, cut)
        chunks = split.flatten().dictionary_encode()
        ids, lengths = self._encode_chunks(chunks.dictionary.to_pylist())
        codes = chunks.indices.to_numpy(zero_copy_only=False)
        offsets = split.offsets.to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        flat = gather(ids, starts[codes], lengths[codes])
        return flat, sum_rows(lengths[codes], offsets - offsets[0])

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = [
            self._encode_word(chunk) if PLAIN.fullmatch(chunk) else [] for chunk in chunks
        ]
        others = [i for i, ids in enumerate(found) if not ids and chunks[i]]
        for start in range(0, len(others), 5000):
            some = others[start : start + 5000]
            texts = [chunks[i] for i in some]
            for i, one in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = one.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_word(self, chunk: str) -> list[int]:
        if not self.keeps_space:
            chunk = chunk.lstrip(" ")
        if self.lower:
            chunk = chunk.lower()
        if chunk.isascii():
            chunk = chunk.replace(" ", self.characters[32])
        else:
            chunk = "".join(map(self.characters.__getitem__, chunk.encode()))
        return [token.id for token in self.model.tokenize(chunk)]
