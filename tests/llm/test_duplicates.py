"""Exact copies, near duplicates and repeated passages against brute force. All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.exact_dedup import mark_copies
from lodestar.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, n long, digest string"


def make(spark, texts):
    """Texts with ids from 0, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "ß", "a.b"]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", "  \n", "one", "One", "one two three", " ".join(base), " ".join(base), " ".join(base).upper()]
    for edits in (1, 2, 3, 5, 8, 13, 20, 60):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(80)) + "\t" + " ".join(base[:55]) for _ in range(6)]
    return texts + [" ".join(rng.choice(words) for _ in range(5000)), "same " * 300, "same " * 90]


def test_copies_with_any_digest(spark):
    texts = odd_texts()
    for digest in (lambda text: F.sha2(text, 256), lambda text: F.lit("all alike")):
        rows = {r["doc_id"]: r for r in mark_copies(make(spark, texts), digest).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
            assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (max(same), len(same), i == max(same))


def groups_by_brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), g) for i, g in enumerate(group)}


def test_near_duplicates(spark):
    texts = odd_texts()
    for size, percent in ((4, 85), (5, 80), (2, 50)):
        found = {r[0]: (r[1], r[2]) for r in near_duplicates(make(spark, texts), size, percent).collect()}
        assert found == groups_by_brute_force(texts, size, percent)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 501), (501, 500), (None, 3)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 500: 500, 501: 500}
