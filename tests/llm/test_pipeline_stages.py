"""Every stage of the corpus pipeline on small tables with odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def passage(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def pairs(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_row_of_each_text_stays(spark):
    a, b = passage(1), passage(2)
    docs = table(spark, [(1, a, "x"), (5, a, "x"), (5, a, "x"), (5, b, None), (None, b, "x"), (None, "own", "x"), (None, "own", "x"), (7, None, "x"), (8, "", "x")])
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert pairs(kept) == sorted([(5, a), (5, b), (None, "own"), (8, "")], key=str)


def test_one_document_of_each_near_group_stays(spark):
    a, b = passage(1), passage(2)
    docs = table(spark, [(4, a + " end", "x"), (3, a, "x"), (3, a + " more", "x"), (3, b, "x"), (9, b + " end", "x"), (None, passage(3), "x"), (None, passage(4), "x"), (6, None, "x"), (7, "", "x")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = pairs(kept)
    assert len(found) == 6 and {(3, b), (None, passage(3)), (None, passage(4)), (6, None), (7, "")} < set(found)
    assert [text[: len(a)] for i, text in found if i == 3 and text != b] == [a]


def test_mixed_sources_keep_whole_documents(spark):
    rows = [(i if i % 10 else None, f"text {i} " * 10, "abc"[i % 3]) for i in range(900)] + [(1, "text 1 " * 10, "b"), (2000, None, "a"), (2001, "", None)]
    docs = table(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = [(r["doc_id"], r["text"], r["source"]) for r in mixed.collect()]
    assert set(found) <= set(rows) and any(i is None for i, _, _ in found)
    shares = [sum(source == s for _, _, source in found) / len(found) for s in "abc"]
    assert shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)


def test_encoding_keeps_every_document(spark):
    docs = table(spark, [(1, "the cat", "x"), (1, "the cat", "x"), (None, "a dog", None), (3, None, "x"), (4, "", "x")])
    found = corpus_pipeline.encode_text(spark, docs, "").collect()
    assert len(found) == 5 and sum(bool(r["ids"]) for r in found) == 3


def test_stages_take_empty_tables(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), "").isEmpty()


def test_whole_pipeline_keeps_one_of_each_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = corpus_pipeline.run(spark, f"{data_dir}/odd")
    ids = {r["doc_id"] for r in found.select("doc_id").distinct().collect()}
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert ids and ids <= known and found.where("n_ids = 0").isEmpty()
