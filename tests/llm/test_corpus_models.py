"""Whitening, spelling variants and language-model scores against brute force. All rows are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import interpolated_lm, spelling_variants, whitening

# ------------------------------------------------------------------ whitening


def rotation(rng, dims):
    return np.linalg.qr(rng.normal(size=(dims, dims)))[0]


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5],
    [4, 4, 4, 1, 1],  # ties
    [2, 2 - 1e-9, 2 - 2e-9, 1, 1 - 1e-10],  # clusters that single precision cannot tell apart
    [1e9, 1, 1e-3, 0, 0],
    [0, 0, 0, 0, 0],
])
def test_refined_eigenvectors(values):
    q = rotation(np.random.default_rng(3), 5)
    matrix = q @ np.diag(np.array(values, float)) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    size = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * size, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size


def test_whitening_equals_dense_solution(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5]) @ rotation(rng, 6) + 1e6
    rows = [(i, "kept", [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, "null", None), (901, "gap", [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, "nan", [float("nan")] * 6),
           (903, "far", [float("inf")] * 6), (904, "short", [1.0, 2.0]), (905, "empty", [])]
    frame = spark.createDataFrame(rows + odd, "id long, whitened string, embedding array<double>").repartition(4)
    model = whitening.fit(frame, components=4)
    out = whitening.whiten(frame, model)
    got = {r["id"]: r["whitened"] for r in out.collect()}
    assert sorted(got) == list(range(300)) and model.rows == 300
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    dense = (points - points.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = np.array([got[i] for i in range(300)])
    assert np.abs(np.abs(own) - np.abs(dense)).max() < 1e-7
    assert whitening.identity_error(out, model) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [3.0, 4.0]), (2, [3.0, 4.0])], "id long, embedding array<float>")
    model = whitening.fit(same)
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[None, None]] * 2
    empty = same.where("id > 5")
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).count() == 0


# ------------------------------------------------------------------ spelling variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_brute_force(counts):
    form = {}
    for word, n in counts.items():
        others = sorted((v for v in counts if near(word, v)), key=lambda v: (-counts[v], v))
        best = others[0] if others and counts[others[0]] >= 2 * n else None
        form[word] = (best, len(others))
    out = {}
    for word, (best, n_near) in form.items():
        root = word
        while form[root][0]:
            root = form[root][0]
        out[word] = (best, root, counts[word], n_near, counts.get(best))
    return out


def test_spelling_variants(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aabé") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    words += ["hello", "hellos", "helllo", "helo", "jello", "Hello", "HELLO", "École", "école", "naïve"]
    texts = [None, "", " 12 -- "] + [" ".join(rng.choices(words, k=40)).replace("b ", "b-7 ") for _ in range(120)]
    texts += ["hello " * 40, "hellos, hellos; hellos"] + ["chain chainn chainnn"] * 3 + ["chain " * 30 + "chainn " * 9]
    frame = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    counts = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text or "").split():
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
           for r in spelling_variants.spelling_variants(frame).collect()}
    assert got == variants_by_brute_force(counts)
    assert got["chainnn"][1] == "chain"
    assert spelling_variants.spelling_variants(frame.where("n > 1")).count() == 0


# ------------------------------------------------------------------ language model


def tokens_of(text):
    return (text or "").encode().lower().split() + [None]


def made_up_texts():
    rng = random.Random(2)
    follow = {w: rng.sample(range(60), 4) for w in range(60)}
    texts = [None, "", "  ", "unheard of"]
    for _ in range(300):
        word, words = rng.randrange(60), []
        for _ in range(rng.randint(1, 60)):
            words.append(f"W{word}")
            word = rng.choice(follow[word])
        texts.append(" ".join(words))
    return texts + [" ".join("again and" for _ in range(3000))] + [texts[10]] * 20


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order):
    texts = made_up_texts()
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(5)
    model = interpolated_lm.fit(frame, order)
    got = {r["doc_id"]: r for r in interpolated_lm.score(frame, model).collect()}
    grams = [Counter() for _ in range(order + 1)]
    for _, text, train in rows:
        seq = ["<s>"] * (order - 1) + tokens_of(text)
        for t in range(order - 1, len(seq)) if train else ():
            for n in range(1, order + 1):
                grams[n][tuple(seq[t - n + 1 : t + 1])] += 1
                grams[0][tuple(seq[t - n + 1 : t]), n] += 1  # contexts
    total, distinct = sum(grams[1].values()), len(grams[1])
    assert (model.tokens, model.distinct, len(got)) == (total, distinct, len(texts))
    assert np.allclose(model.weights.sum(axis=1), 1)
    for i, text, _ in rows:
        seq, base, mixed, known = ["<s>"] * (order - 1) + tokens_of(text), 0.0, 0.0, 0
        for t in range(order - 1, len(seq)):
            c = grams[1][(seq[t],)]
            known += c > 0
            base += math.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
            found, bucket = [c / total], 0
            for n in range(2, order + 1):
                context = grams[0][tuple(seq[t - n + 1 : t]), n]
                found.insert(0, grams[n][tuple(seq[t - n + 1 : t + 1])] / context if context else 0.0)
                if context:
                    bucket = (n - 2) * interpolated_lm.FREQUENCIES + int(math.log2(context)) + 1
            mixed += math.log10(sum(w * p for w, p in zip(model.weights[bucket], found + [1 / (distinct + 1)])))
        row = got[i]
        assert (row["n_tokens"], row["n_known"]) == (len(seq) - order + 1, known)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(mixed)


def test_higher_orders_predict_held_out_texts_better(spark):
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(made_up_texts())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    held = [interpolated_lm.score(frame, interpolated_lm.fit(frame, n)).where("NOT train").agg(F.sum("score")).first()[0] for n in (1, 2)]
    assert held[1] > 0.6 * held[0]  # both are negative


def test_scores_without_training_texts(spark):
    frame = spark.createDataFrame([(1, "some words", False), (None, None, False)], "doc_id long, text string, train boolean")
    rows = interpolated_lm.score(frame, interpolated_lm.fit(frame)).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3] and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in rows)
    assert interpolated_lm.score(frame.where("doc_id > 5"), interpolated_lm.fit(frame.where("doc_id > 5"))).count() == 0
