"""Token alignment of made-up texts, against both tokenizers' own results walked token by token."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordloom.llm import alignment
from wordloom.llm.encoder import byte_characters, tokenizer_path
from wordloom.sources.tables import fresh_output_dir

NO_TOKENS = (0, 0, [])


def token_by_token(texts):
    """Tokens of both sides and the groups between shared ends, for each text."""
    one = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    byte_of = {shown: byte for byte, shown in byte_characters().items()}

    def piece_bytes(i):
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield NO_TOKENS
            continue
        a, b = one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)
        bytes_a = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [piece_bytes(i) for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            yield NO_TOKENS
            continue
        groups, own_a, own_b, ahead, rest = [], [], [], 0, iter(zip(b, bytes_b))
        for i, token in zip(a, bytes_a):
            own_a.append(i)
            ahead += len(token)
            while ahead > 0:
                j, piece = next(rest)
                own_b.append(j)
                ahead -= len(piece)
            if not ahead:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        yield len(a), len(b), groups


def test_equals_walking_token_by_token(spark, documents, odd_rows, monkeypatch):
    words = "some words, repeated and unrelated: naïve tokenization İstanbul 日本語 don't x1234 <unk> <0x41>".split(" ")
    rows = odd_rows + [(100 + i, "  ".join(words[i:]) + " \t\n".join(words[:i])) for i in range(len(words))]
    rows += [(200, " "), (201, "\x00a"), (202, "a▁b"), (203, "<|endoftext|>"), (204, " b")]
    monkeypatch.setattr(alignment, "MOST_KNOWN", 20)
    monkeypatch.setattr(alignment, "MOST_LINKS", 6)
    folder = fresh_output_dir(spark, "tests")
    docs = documents(rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    found = alignment.align_corpus(spark, folder).collect()

    expected = list(token_by_token(text for _, text in rows))
    linked = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in expected]
    documents_of = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (x, _), count in documents_of.items():
        most[x] = max(most[x], count)
    want = []
    for (doc_id, _), (n_a, n_b, groups), links in zip(rows, expected, linked):
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if groups else ""
        counts = [documents_of[pair] for pair in links]
        n_best = sum(count == most[x] for (x, _), count in zip(links, counts))
        want.append((doc_id, n_a, n_b, len(groups), len(links), digest, n_best, sum(counts)))
    assert Counter(map(tuple, found)) == Counter(want)
    assert sum(row[1] == 0 for row in want) >= 3


def test_no_documents(spark, documents):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = alignment.align_tokens(documents([]), *files)
    counts = alignment.count_pairs(aligned, 32_000, fresh_output_dir(spark, "tests"))
    assert alignment.with_counts(aligned, counts).collect() == []
