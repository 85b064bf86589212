"""Language model, vector search and web archives against brute force and round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wordloom.llm import language_model, vector_search, web_archive


def test_probabilities_after_a_word_sum_to_one(spark, documents, folder):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=12)) for _ in range(60)]
    model = language_model.train(documents(list(enumerate(texts))), folder)
    vocabulary = [*"abcdefgh", "never"]
    for context in ("a", "h", "unseen"):
        pairs = pa.array([f"{context} {word}" for word in vocabulary] + [context])
        tokens, before, starts = language_model.tokens_of(pairs)
        _, found = model.log_probabilities(tokens, before)
        assert abs(sum(10 ** found[starts + 1]) - 1) < 1e-9


def test_scores_of_odd_rows_and_empty_training(documents, folder, odd_rows):
    docs = documents(odd_rows)
    empty = language_model.train(documents([]), folder)
    assert {r.n_known for r in language_model.score(docs, empty).collect()} == {0}
    model = language_model.train(docs, f"{folder}/full")
    rows = language_model.score(docs, model).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.n_known == r.n_tokens and r.score <= 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (300, 8)).astype(float)
    vectors[10:20] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, vector array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).collect()
    want = set()
    for query in range(0, 300, 10):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_few_pairs_of_vectors_are_completed():
    """All queries of a block are bounded at once, and the pairs left hold the best ones."""
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(0, 32, (4096, 64)))
    queries, own = vectors[:200], np.eye(200, 4096, dtype=bool)
    query, found, scores = vector_search.best_of_block(queries, vectors, own, 5)
    assert len(query) < 0.02 * own.size
    exact = np.where(own, -np.inf, queries @ vectors.T)
    assert (scores == exact[query, found]).all()
    left = np.zeros_like(own)
    left[query, found] = True
    assert left[exact >= np.sort(exact, axis=1)[:, -5:-4]].all()


def test_equal_vectors_of_a_full_block_are_ranked_by_id(spark):
    """Bounds cannot tell them apart, so all lists are read to their end."""
    rows = [(i, [1.0, -2.0, 3.0]) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 1000 == 0, k=3).collect()
    want = {(0, 1, 1, 14), (0, 2, 2, 14), (0, 3, 3, 14), (1000, 1, 0, 14), (1000, 2, 1, 14), (1000, 3, 2, 14)}
    assert {tuple(r) for r in found} == want


def test_vectors_are_not_broadcast(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(100)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5)
    assert len(found.collect()) == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_archives_store_repeated_pages_once(spark, folder):
    page = "<p>repeated page é</p>" * 10
    rows = [(3, "http://a/3", page), (1, "http://a/1", page), (2, None, "small"), (5, "http://a/5", "small")]
    rows += [(6, "http://a/6", None), (None, "http://a/7", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.write_archives(pages, folder)
    records = {r.page_id: r for r in web_archive.read_records(index).collect()}
    assert len(records) == len(rows)
    assert (records[3].record_type, records[3].refers_to, records[3].payload) == ("revisit", 1, b"")
    assert all(records[i].record_type == "response" for i in (1, 2, 5, 6, None))
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert records[page_id].payload_digest == hashlib.sha256(data).hexdigest()
        assert records[page_id].payload_bytes == len(data)
        assert page_id == 3 or records[page_id].payload == data
    chosen = web_archive.read_records(index.where("url = 'http://a/5'")).collect()
    assert [r.page_id for r in chosen] == [5]


def test_each_html_of_a_page_id_is_archived(spark, folder):
    pages = [(1, "a"), (2, "b"), (3, "a"), (3, "b"), (4, "a"), (4, "c")]
    rows = [(page_id, "u", letter * 200) for page_id, letter in pages]
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {(r.page_id, r.refers_to, r.payload[:1]) for r in web_archive.read_records(index).collect()}
    assert index.count() == len(rows)
    assert found == {(1, None, b"a"), (2, None, b"b"), (3, 1, b""), (3, 2, b""), (4, 1, b""), (4, None, b"c")}


def test_size_and_digest_are_those_of_the_payload_read():
    """The digest written into the record is wrong on purpose."""
    page = {"page_id": 1, "url": "u", "refers_to": None, "payload": b"text", "digest": "wrong"}
    found = web_archive.parse_record(web_archive.warc_record(page))
    assert (found["payload_bytes"], found["payload_digest"]) == (4, hashlib.sha256(b"text").hexdigest())


def test_packed_numbers_come_back_and_compress():
    counts = np.random.default_rng(5).integers(1, 200, (6, 5000))
    data = language_model.packed(counts)
    assert (language_model.unpacked(data, np.int64).reshape(6, -1) == counts).all()
    assert 2 * len(pa.compress(data, "lz4", asbytes=True)) < len(pa.compress(counts.tobytes(), "lz4", asbytes=True))
    assert len(language_model.unpacked(language_model.packed(counts[:, :0]), np.int64)) == 0
