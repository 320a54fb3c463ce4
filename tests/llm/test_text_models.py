"""Language identification, piece ids, source mixing and fingerprints. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import language_id, mixing, sentence_pieces, spot_signatures

ODD = [None, "", " ", "  two  spaces ", "\ttab\r\n", "½ ① 日本語 😀", "...", "</s><0x0A>", "Ünïcödé", "x" * 3000, " " * 500]


def test_language_of_held_out_texts(spark, data_dir):
    rows = language_id.held_out_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right, total = rows.join(truth, "doc_id").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right >= 0.97 * total


def test_language_of_odd_texts(spark):
    rows = [("en", "the cat and the dog"), ("fr", "le chat et le chien"), (None, "no label"), ("de", None)]
    model = language_id.fit(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string"))
    assert model.languages == ("en", "fr")
    docs = spark.createDataFrame([(t, 1.5) for t in [*ODD, "1 + 2 = 3", "the dog", "le chien"]], "text string, score double")
    found = [tuple(r) for r in language_id.identify(docs, model).select("lang_pred", "score").collect()]
    assert [found[i] for i in (0, 1, 2, 6, 10, 11)] == [("und", 0.0)] * 6
    assert [found[i][0] for i in (-2, -1)] == ["en", "fr"] and all(0 <= score <= 1 for _, score in found)
    nobody = language_id.fit(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert language_id.identify(docs, nobody).where("lang_pred <> 'und'").isEmpty()


def test_language_model_counts_every_labelled_text(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id < 20000, 'en', 'fr') AS lang", "if(id < 20000, 'the cat', 'le chat') AS text")
    model = language_id.fit(docs)
    assert model.languages == ("en", "fr") and np.exp(model.log_prior).round().tolist() == [20_000, 10_000]


def test_texts_in_unknown_languages_are_dropped(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rng = random.Random(4)
    strange = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心。",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)),
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=400)),
    ]
    short = docs.where("length(text) > 200").limit(200).withColumn("text", F.substring("text", 1, 40)).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    added = spark.createDataFrame([(-1 - i, text, None, "odd", len(text)) for i, text in enumerate(strange)], docs.schema)
    model = language_id.fit(docs)
    kept = [language_id.identify(x, model).where("fits").count() for x in (added, short, docs)]
    assert kept[0] == 0 and kept[1] >= 195 and kept[2] >= 0.97 * docs.count(), kept
    stage = corpus_pipeline.identify_language(spark, docs.unionByName(added), "")
    assert stage.where("doc_id < 0").isEmpty()


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.default_vocabulary()


def test_pieces_are_those_of_the_library(vocabulary):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder, rng = sentence_pieces.Encoder(vocabulary), random.Random(3)
    parts = ["  ", " ", "\n", "the", "The", "é", "日本", "①", "😀", "ab", "__", "...", "</s>", "1234", "ing", "tion", "====="]
    texts = [t for t in ODD if t is not None] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    texts.append("".join(rng.choices("abcdefghij", k=20_000)))  # no space to start anew from
    for text in texts:
        ids = encoder.encode(text)
        assert ids.tolist() == model.encode(text) and encoder.decode(ids) == text


def test_encode_and_decode_columns(spark, vocabulary):
    docs = spark.createDataFrame([(t, "keep") for t in ODD], "text string, decoded string")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, vocabulary), vocabulary).collect()
    assert [r["decoded"] for r in rows] == ODD and rows[0]["ids"] is None and rows[1]["ids"] == []


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None, "tiny"] if i % 50 == 0 else ["a", "a", "b", "c", None]), "w " * rng.randrange(60)) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, "a", None)], "doc_id long, source string, text string")
    first = [tuple(r) for r in mixing.mix(docs).orderBy("doc_id").select("doc_id", "source", "size", "target", "taken").collect()]
    again = mixing.mix(docs.repartition(7)).orderBy("doc_id").select("doc_id", "source", "size", "target", "taken").collect()
    assert first == [tuple(r) for r in again] and len(first) == 2001
    assert all(taken <= 3 * size for _, _, size, _, taken in first)
    total, targets = sum(r[2] for r in first), {r[1]: r[3] for r in first}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        size = sum(r[2] for r in first if r[1] == source)
        assert target <= 3 * size + 1e-6
        assert sum(r[4] for r in first if r[1] == source) == pytest.approx(target, abs=3)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_stretch_of_the_mix_has_the_target_mix(spark):
    rows = [(i, "abc"[i % 3], "w " * 20, i, "x", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, block long, turns string, source_no long")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = [r["source"] for r in mixed.collect()]  # 5 : 2 : 1
    for start in range(0, len(found) - 600, 600):
        stretch = found[start : start + 600]
        assert [stretch.count(s) / 600 for s in "abc"] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.04)
    assert [r["block"] for r in mixing.mix(docs).where("doc_id = 7").collect()] == [7]


def test_small_sources_beside_a_large_one(spark):
    large = spark.range(270).select(F.col("id").alias("doc_id"), F.lit("large").alias("source"), F.repeat(F.lit("w "), F.lit(100_000)).alias("text"))
    small = [(1000 + size * 10 + i, f"small{size}", "w " * size) for size in (5, 30, 200) for i in range(10)]
    docs = large.unionByName(spark.createDataFrame(small, "doc_id long, source string, text string"))
    mixed = mixing.mix(docs).groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(mixed) == 4
    for row in mixed:
        assert row["taken"] == pytest.approx(row["target"], rel=0.01)
        assert row["source"] == "large" or row["target"] == 3 * row["source_size"]


def test_fingerprints_and_similar_documents(spark):
    rng = random.Random(2)
    words = "the of and le der el house river stone light garden window mountain paper silver cloud".split()
    texts = [None, "", "the", "the the the", "The House!", "the house", "the " * 20_000]
    base = rng.choices(words, k=300)
    texts += [" ".join(base[: 300 - n] + rng.choices(words, k=n)) for n in (0, 0, 5, 10, 40, 150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", spot_signatures.signatures(F.coalesce("text", F.lit(""))).alias("s")).collect()
    sets = {r["doc_id"]: frozenset(r["s"]) for r in rows}
    assert not sets[0] and not sets[1] and len(sets[2]) == 1 and sets[4] == sets[5] and sets[7] == sets[8]
    kept = {}
    for i in sorted(sets):
        kept.setdefault(sets[i], i)
    ids = sorted(i for s, i in kept.items() if s)
    want = {(a, b) for a in ids for b in ids if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r["a"], r["b"]) for r in spot_signatures.similar_documents(docs).collect()} == want and want
