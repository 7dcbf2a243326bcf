"""Duplicates, languages, mixing, lines and repeated strings, on small rows and against plain versions."""

import hashlib
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from plantstream.llm import exact_dedup, language_id, mixing, near_dedup, repeated_text
from plantstream.llm.suffix_merge import front_code, front_decode, merge_runs, shared_length

SCHEMA = "doc_id long, text string, lang string, source string, n string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, empty and long texts, a repeated row, null ids."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(12)]
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(base)]
    for i in range(12, 40):
        near = rng.choice(base).split()
        near[rng.randrange(len(near))] = "changed"
        rows.append((i, "\n".join([" ".join(near), rng.choice(base)]) if i % 5 == 0 else " ".join(near), "en", "s1", None))
    rows += [(40, base[0].replace(" ", "  "), None, None, None), (41, None, None, None, None), (42, "", "en", "s0", None),
             (43, " \n ", "en", "s0", None), (44, "word " * 30_000, "en", "s9", None), (45, "two words", "en", "s2", None),
             (46, "Two\twords", "en", "s2", None), (3, base[3], "en", "s0", "x"), (None, "only here", None, "s2", None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_exact_duplicates_match_the_sql(spark, data_dir):
    con = duckdb.connect()
    con.sql(f"create view documents as select * from '{data_dir}/sf0.001/documents.parquet'")
    got = exact_dedup.document_copies(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())


def test_exact_duplicates_on_odd_rows(docs):
    by_id = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert by_id[0].keep_id == 40 and not by_id[0].kept  # the copy with more characters stays
    assert by_id[41].keep_id == 43 and by_id[42].group_size == 3
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and None in ids and 0 not in ids
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_survive_coding():
    import numpy as np
    for values in ([], [0], [5, 6, 7, 1 << 50], sorted(random.Random(1).sample(range(1 << 40), 5000))):
        assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(np.array(values, dtype=np.uint64))).tolist() == values


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_similar_sets_meet_in_a_band_and_others_do_not():
    import numpy as np
    rng, met, strangers = np.random.default_rng(8), 0, 0
    for n in range(1000):
        both, own = (8, 1) if n % 4 == 0 else (160, 20)  # 80 per cent of the union is shared
        shingles = rng.integers(0, 1 << 63, both + 2 * own, dtype=np.uint64)
        a, b = (near_dedup.band_keys(near_dedup.sketch(s)) for s in (shingles[own:], shingles[:both + own]))
        met += bool(set(a.tolist()) & set(b.tolist()))
        strangers += bool(n and set(a.tolist()) & set(last.tolist()))
        last = a
    assert met >= 990 and strangers == 0


def test_near_duplicates_match_all_pairs(docs):
    rows = {r.doc_id: shingles(r.text, 4) for r in docs.collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                both = len(rows[a] & rows[b])
                if both and 100 * both >= 80 * len(rows[a] | rows[b]):
                    group[a] = group[b] = min((group[a], group[b]), key=lambda x: (x is None, x))
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in rows.items()}
    left = near_dedup.drop_near_duplicates(docs, words=4)
    assert left.columns == docs.columns
    assert left.count() == len({(i, g) for i, g in group.items() if i == g})
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(table, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(docs):
    model = language_id.train(docs)
    kept = language_id.keep_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert not {41, 42, 43} & {r.doc_id for r in kept.collect()}
    assert language_id.keep_known_languages(docs, language_id.train(docs.limit(0))).count() == 0


def test_model_tables_reach_the_driver_in_columns(docs, monkeypatch):
    def by_rows(self):
        raise AssertionError("rows as Python objects take several times the memory")

    monkeypatch.setattr(type(docs), "toPandas", by_rows)
    assert language_id.train(docs).words


def test_rare_languages_are_learned_from_a_sample(spark):
    # Made-up texts: many in one language, three in another with its own letters, two in one with the same letters.
    rows = [(f"the cat and dog number {i:b} sat".replace("0", "o").replace("1", "l"), "en") for i in range(3000)]
    rows += [(f"кошка и собака {w}", "ru") for w in ("спит", "ест", "идёт")] + [(f"kissa ja koira {w}", "fi") for w in ("nukkuu", "syö")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs, documents=50)
    assert model.languages == ["en", "fi", "ru"]
    texts = ["собака идёт", "koira nukkuu", "the dog sat"]
    assert [lang for lang, _ in model.predict(iter(texts))] == ["ru", "fi", "en"]


def test_texts_stay_in_the_pipeline_when_none_has_a_label(spark, docs):
    import corpus_pipeline
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.language(spark, unlabelled, "").collect()}
    assert kept == {*range(41), 44, 45, 46, None}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sizes(docs).collect()
    total, longest = sum(r["size"] for r in rows), 30_000
    assert abs(sum({r.source_size: r.target for r in rows}.values()) - total) < 1e-6 * total
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-9 for r in rows)
    assert abs(sum(r.taken for r in rows) - total) <= longest
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sizes(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sizes(docs.limit(0)).count() == 0


def test_merged_runs_are_sorted():
    rng = random.Random(1)
    for _ in range(50):
        runs = [sorted({bytes(rng.choices(b"ab", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 8))}) for _ in range(rng.randint(1, 6))]
        merged = list(merge_runs([front_decode(front_code(r)) for r in runs]))
        assert [m[0] for m in merged] == sorted(sum(runs, []))
        assert all(b[1] == shared_length(a[0], b[0]) for a, b in zip(merged, merged[1:]))


@pytest.mark.parametrize("length", [9, 40])
def test_repeated_strings_match_a_full_count(docs, length):
    small = docs.where("doc_id is null or doc_id != 44")
    texts = [(r.doc_id, (r.text or "").encode()) for r in small.collect()]
    seen = {}
    for _, t in texts:
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    want = []
    for i, t in texts:
        cut = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                cut[p:p + length] = b"\1" * length
        want.append((str(i), len(t), sum(cut), hashlib.sha256(bytes(c for c, x in zip(t, cut) if not x)).hexdigest()))
    got = [(str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), hashlib.sha256(r.kept).hexdigest())
           for r in repeated_text.remove_repeats(small, length).collect()]
    assert sorted(got) == sorted(want)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
