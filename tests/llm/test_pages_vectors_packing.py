"""Url rules, main text, nearest neighbours, packing and the whole pipeline."""

import os
import time
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantstream.llm import html_text, nearest, packing, url_filter
from plantstream.llm.labelled_pages import ASIDE_MARK, labelled_pages


def test_page_verdicts_match_the_sql(spark, data_dir):
    con = duckdb.connect()
    con.sql(f"create view pages as select * from '{data_dir}/sf0.001/pages.parquet'")
    got = url_filter.page_verdicts(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, con.sql(url_filter.PAGE_VERDICTS_SQL).fetchall()))


def test_url_rules_on_odd_urls(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "no scheme", "b"), (3, "http://A.Example.org/en/12?x", "c"),
                                   (4, "https://example.org", None), (5, "x://notexample.com/de/", "d")], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("example.org", "/en/1", "block"), ("org", "/", "allow"), ("com", "/de/", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {1: ("", None, "allow"), 2: ("", None, "allow"), 3: ("a.example.org", "example.org/en/1", "block"),
                   4: ("example.org", None, "allow"), 5: ("notexample.com", "com/de/", "block")}
    assert url_filter.judge_urls(pages.limit(0), rules.limit(0)).count() == 0


def test_main_text_of_unseen_layouts():
    field, right, blocks = html_text.fitted_field(), 0, 0
    for page in labelled_pages(100, seed=77):
        found = html_text.Blocks(page).found
        labels = field.decode([features for _, features in found])
        right += sum((ASIDE_MARK not in text) == bool(label) for (text, _), label in zip(found, labels))
        blocks += len(found)
    assert right / blocks > 0.98


def test_main_text_on_odd_pages(spark):
    # Pages made up for the test.
    pages = spark.createDataFrame([
        (1, None, "old"), (2, "", None),
        (3, "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article><footer>&copy; us</footer>", "x")],
        "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("A & B\nOne two three\nFour", 24)}


def test_neighbours_against_all_products(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    rows = table.collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    found = {}
    for r in nearest.similar_vectors(spark, f"{data_dir}/sf0.01").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits.append(len(found[ids[q]] & set(ids[np.argsort(-score)[:20]].tolist())) / 20)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><p>No script<body>"])
def test_main_text_of_pages_that_leave_out_the_end_of_the_head(start):
    # A page made up for the test.
    page = f"<html><head><meta charset=utf-8><title>Name</title>{start}<article><h1>A</h1><p>One two three.</article></html>"
    assert html_text.fitted_field().main_text(page) == "A\nOne two three."
    assert [text for text, _ in html_text.Blocks("<head><title>Name</title> Plain text").found] == ["Plain text"]


@pytest.mark.parametrize("mark", ["<![foo[ x ]]>", "<![0]>", "<![CDATA[ x ]]>", "<![", "<!-", "<!>", "<?x", "</", "<![if !IE]> <![endif]>"])
def test_odd_marks_are_left_out(mark):
    # Pages made up for the test.
    page = f"<body><article><h1>A</h1>{mark}<p>One two three.</p></article>"
    assert "A" in html_text.fitted_field().main_text(page)
    html_text.Blocks(page + mark)


def test_unclosed_tags_are_read_in_linear_time():
    page = "<article>" + "".join(f"<b>word{i} <div><i>" for i in range(20_000)) + "<p>x</p><li>y" * 5_000
    start = time.perf_counter()
    assert len(html_text.Blocks(page).found) == 30_000
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("close", [False, True])
def test_neighbours_among_full_blocks_of_unequal_lengths(spark, scratch, close):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3 * nearest.BLOCK_ROWS, 64))
    if close:  # groups of 48 vectors with small angles between them
        vectors = np.repeat(vectors[::48], 48, axis=0) + 0.2 * vectors
    vectors *= (rng.lognormal(0, 1, len(vectors)) / np.linalg.norm(vectors, axis=1))[:, None]
    pq.write_table(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}), f"{scratch}/vectors.parquet")
    table, found = spark.read.parquet(f"{scratch}/vectors.parquet"), {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 200 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in range(0, len(vectors), 200):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits.append(len(found[q] & set(np.argsort(-score)[:20].tolist())) / 20)
    assert np.mean(hits) >= 1 - nearest.MISSED


def test_unusable_and_equal_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (20, [2.0, 0.0]),
            *[(i, [1.0, 0.0]) for i in range(21, 30)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=3)
    assert sorted(map(tuple, got.where("query_id = 0").collect())) == [(0, 1, 20, 2.0), (0, 2, 21, 1.0), (0, 3, 22, 1.0)]
    assert nearest.nearest_neighbours(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {0: None, 1: "", 2: "It's a  test\n\n of 12 words…", 3: "naïve words " * 900, 4: "x" * 5000, 5: " <|endoftext|> "}
    docs = spark.createDataFrame([*texts.items(), (2, texts[2]), (None, "no id")], "doc_id long, text string")
    rows = packing.pack(docs, path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        pieces = sorted({(r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i})
        assert sum(p[1] for p in pieces) == len(ids)
        assert all(crc == zlib.crc32(ids[a:a + n].tobytes()) and total == len(ids) for a, n, crc, total in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert packing.pack(docs.limit(0), path).count() == 0


def test_cutting_plan_places_every_item():
    rng = np.random.default_rng(2)
    for n in (1, 5, 40):
        sizes, counts = np.sort(rng.choice(np.arange(1, 65), n, replace=False)), rng.integers(1, 2000, n)
        patterns, uses = packing.cutting_plan(sizes, counts, 64)
        assert (uses @ patterns == counts).all() and (patterns @ sizes <= 64).all()
        assert uses.sum() <= 1.05 * max((sizes @ counts) / 64, counts[sizes > 32].sum()) + n + 1


def test_pipeline_keeps_columns_until_packing(spark, data_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == names, name
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0
