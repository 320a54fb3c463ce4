"""Score texts with an n-gram language model smoothed by deleted interpolation.

The model mixes the maximum-likelihood estimates of all orders with an even
distribution; how much each counts depends on how often the context was seen.

No table of n-grams is ever joined word by word. Documents are dealt into parts of
a bounded size. A part asks for the counts of its distinct n-grams, sorted and packed
by hash range; whoever holds a range adds up the counts that the parts sent along and
answers in the same order. A frequent n-gram is thus one entry in each part, however
often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import documents, store
from lodestar.llm.text import mix, word_hashes

#: Bytes of text in a part; what one task holds at a time, unless a single text is longer.
PART_BYTES = 8 << 20
#: With fewer parts too little would be left when one of them is held out.
LEAST_PARTS = 8
#: Rounds in which the weights are learned.
ROUNDS = 60
#: Estimates are told apart in steps of half a power of two when weights are learned; the last step is zero.
STEPS = 64
#: Context frequencies are told apart by powers of two.
FREQUENCIES = 48
#: Least weight of the even distribution, so that no text is impossible.
LEAST_WEIGHT = 1e-6
_START, _END = np.uint64(0x53), np.uint64(0x45)


@dataclass(frozen=True)
class Model:
    """Mixture ``weights``, by context bucket and component, and what the corpus counts add up to.

    ``answers`` holds, for each part and order, the counts of the part's n-grams in the
    order of their hashes. ``tokens`` and ``distinct`` are those of the training texts.
    """

    order: int
    parts: int
    tokens: int
    distinct: int
    weights: np.ndarray
    answers: DataFrame


class _Part:
    """The n-grams of some texts: ``codes[n]`` points from each token to its place in ``grams[n]``."""

    def __init__(self, texts: pa.Array, train: np.ndarray, order: int):
        words, offsets = word_hashes(texts, lower=True)
        counts = np.diff(offsets)
        rows = np.arange(len(counts))
        # Each text: its start, order - 1 times, its words, its end.
        tokens = np.full(len(words) + order * len(counts), _START)
        tokens[np.arange(len(words)) + np.repeat(rows * order + order - 1, counts)] = words
        tokens[offsets[1:] + (rows + 1) * order - 1] = _END
        self.row = np.repeat(rows, counts + 1)
        self.at = np.arange(len(self.row)) + (self.row + 1) * (order - 1)
        self.first = np.append(0, np.cumsum(counts + 1)[:-1]) if len(counts) else np.zeros(0, np.int64)
        self.lengths, self.train = counts + 1, train
        self.codes, self.grams = {}, {}
        keys = mix(tokens)
        for n in range(1, order + 1):
            if n > 1:
                keys = mix(np.append(_START, keys[:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens)
            found, grams = pd.factorize(keys[self.at])
            by_hash = np.argsort(grams)
            place = np.empty(len(grams), np.int64)
            place[by_hash] = np.arange(len(grams))
            self.codes[n], self.grams[n] = place[found], grams[by_hash]

    def own_counts(self, n: int) -> np.ndarray:
        """How often each n-gram occurs in the training texts of this part."""
        return np.bincount(self.codes[n][self.train[self.row]], minlength=len(self.grams[n]))

    def estimates(self, counts: dict[int, np.ndarray], total: int) -> tuple[np.ndarray, np.ndarray]:
        """Per token: the estimate of every order, the highest first, and the bucket of its context."""
        seen = counts[1][self.codes[1]]
        texts = seen[self.first + self.lengths - 1][:1]  # every text has one end, and one start
        found, bucket = [seen / max(1, total)], np.zeros(len(seen), np.int64)
        for n in range(2, len(counts) + 1):
            context = np.empty_like(seen)
            context[1:], context[self.first] = seen[:-1], texts
            seen = counts[n][self.codes[n]]
            found.append(seen / np.maximum(context, 1))
            common = np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64), FREQUENCIES - 1)
            bucket = np.where(context > 0, (n - 2) * FREQUENCIES + common + 1, bucket)
        return np.stack(found[::-1], axis=1), bucket


def _dealt(docs: DataFrame, parts: int) -> DataFrame:
    """Deal texts into parts by their content, so that every run deals them alike."""
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    return docs.withColumn("part", part).repartition(parts, "part")


def _questions(order: int, parts: int):
    """Per part, order and hash range: the n-grams, sorted, and how often the part trains on them."""

    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        data = _Part(table["text"].combine_chunks(), table["train"].to_numpy(), order)
        rows = []
        for n in range(1, order + 1):
            grams, own = data.grams[n], data.own_counts(n)
            ranges = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            edges = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(grams))
            rows += [(n, int(ranges[a]), part, grams[a:b].view(np.int64), own[a:b].astype(np.int32)) for a, b in zip(edges[:-1], edges[1:])]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["n", "range", "part", "grams", "own"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of a hash range and give every part those it asked for, in its order."""
    table = table.combine_chunks()
    grams, own = table["grams"].combine_chunks(), table["own"].combine_chunks()
    codes, distinct = pd.factorize(grams.flatten().to_numpy())
    totals = np.bincount(codes, weights=own.flatten().to_numpy(), minlength=len(distinct)).astype(np.int64)
    ends = pa.array(np.append(0, np.cumsum(grams.value_lengths().to_numpy())), pa.int32())
    first = np.arange(table.num_rows) == 0
    return pa.Table.from_arrays(
        [
            table["n"], table["range"], table["part"], pa.ListArray.from_arrays(ends, pa.array(totals[codes])),
            pa.array(first * (totals > 0).sum()), pa.array(first * totals.sum()),
        ],
        ["n", "range", "part", "counts", "distinct", "tokens"],
    )


def _counts(data: _Part, answers: pa.Table, order: int) -> dict[int, np.ndarray]:
    rows = answers.select(["n", "range", "counts"]).sort_by([("n", "ascending"), ("range", "ascending")])
    at = np.append(0, np.cumsum([len(data.grams[n]) for n in range(1, order + 1)]))
    every = rows["counts"].combine_chunks().flatten().to_numpy() if rows.num_rows else np.zeros(0, np.int64)
    return {n: every[at[n - 1] : at[n]] for n in range(1, order + 1)}


def _held_out(order: int, tokens: int):
    """Tokens of a part by context bucket and estimates, with the counts of all other parts."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        cells, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if texts.num_rows:
            data = _Part(texts["text"].combine_chunks(), texts["train"].to_numpy(), order)
            own = {n: data.own_counts(n) for n in range(1, order + 1)}
            others = {n: c - own[n] for n, c in _counts(data, answers, order).items()}
            found, cell = data.estimates(others, tokens - int(own[1].sum()))
            with np.errstate(divide="ignore"):
                steps = np.minimum(np.rint(-2 * np.log2(found)), STEPS - 1).astype(np.int64)
            for column in steps.T:
                cell = cell * STEPS + column
            cells, times = np.unique(cell[data.train[data.row]], return_counts=True)
        return pa.Table.from_arrays([pa.array(cells), pa.array(times)], ["cell", "times"])

    return run


def learn_weights(cells: np.ndarray, times: np.ndarray, order: int, distinct: int, rounds: int = ROUNDS) -> np.ndarray:
    """Expectation-maximisation of the mixture weights of every context bucket.

    ``cells`` encode a bucket and the steps of its estimates, ``times`` how many held-out
    tokens fell there. A bucket that none fell into takes the weights of the nearest one
    of its order, or of the order below.
    """
    steps = np.stack([cells // STEPS**i % STEPS for i in range(order)][::-1], axis=1)
    likely = np.where(steps == STEPS - 1, 0.0, 2.0 ** (-steps / 2))
    likely = np.column_stack([likely, np.full(len(cells), 1 / (distinct + 1))])
    bucket, size = cells // STEPS**order, (order - 1) * FREQUENCIES + 1
    weights = np.full((size, order + 1), 1 / (order + 1))
    held = np.bincount(bucket, weights=times, minlength=size)
    for _ in range(rounds):
        share = weights[bucket] * likely
        share *= (times / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, weights=c, minlength=size) for c in share.T], axis=1)
        weights = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], weights)
        weights[:, -1] = np.maximum(weights[:, -1], LEAST_WEIGHT)
        weights /= weights.sum(axis=1, keepdims=True)
    for n in range(1, order):
        own = np.arange((n - 1) * FREQUENCIES + 1, n * FREQUENCIES + 1)
        known = own[held[own] > 0]
        if not len(known):
            known = own[:1] - 1
        nearest = known[np.abs(own[:, None] - known[None, :]).argmin(axis=1)]
        weights[own] = weights[nearest]
    return weights


def fit(docs: DataFrame, order: int = 2) -> Model:
    """Fit on the rows of ``doc_id, text, train`` for which ``train`` is true.

    Counts cover all training texts. The weights are learned on the same texts: each part
    in turn is held out and judged by the counts of the others, so no text is set aside.
    Only sums over the ``STEPS`` of the estimates reach the driver, whatever the corpus.
    The answers also serve the rows that are not trained on; score the same ``docs``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, -(-size // PART_BYTES))
    asked = _dealt(docs, parts).groupBy("part").applyInArrow(
        _questions(order, parts), "n int, range int, part int, grams array<long>, own array<int>"
    )
    answers = asked.repartition(parts, "n", "range").groupBy("n", "range").applyInArrow(
        _answer, "n int, range int, part int, counts array<long>, distinct long, tokens long"
    )
    answers = store(answers, "ngram-counts")
    known = answers.where("n = 1").agg(F.sum("distinct"), F.sum("tokens")).first()
    distinct, tokens = known[0] or 0, known[1] or 0
    found = _with_answers(docs, answers, parts, _held_out(order, tokens), "cell long, times long")
    cells = found.groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["times"].to_numpy(float), order, distinct)
    return Model(order, parts, tokens, distinct, weights, answers)


def _with_answers(docs: DataFrame, answers: DataFrame, parts: int, function, schema: str) -> DataFrame:
    counts = answers.select("part", "n", "range", "counts").repartition(parts, "part")
    return _dealt(docs, parts).groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(function, schema)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of the texts that the model was fitted with.

    Returns ``doc_id, train, n_tokens, n_known, base_score, score``, one row per row of
    ``docs``. A text is its words, A to Z lower-cased, and one end; a text that is null or
    has no word is only an end. ``n_known`` counts the tokens met in training.
    ``base_score`` is that of single tokens with half a count added to each, ``score`` that
    of the mixture.
    """
    order, tokens, distinct, weights = model.order, model.tokens, model.distinct, model.weights

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        data = _Part(texts["text"].combine_chunks(), texts["train"].to_numpy(), order)
        counts = _counts(data, answers, order)
        found, bucket = data.estimates(counts, tokens)
        likely = (weights[bucket, :-1] * found).sum(axis=1) + weights[bucket, -1] / (distinct + 1)
        seen = counts[1][data.codes[1]]
        base = np.log10((seen + 0.5) / (tokens + 0.5 * (distinct + 1)))
        per_text = lambda values: np.add.reduceat(values, data.first) if len(data.first) else values
        columns = [data.lengths, per_text((seen > 0).astype(np.int64)), per_text(base), per_text(np.log10(likely))]
        return pa.Table.from_arrays(
            [texts["doc_id"], texts["train"], *map(pa.array, columns)],
            ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, train boolean, n_tokens long, n_known long, base_score double, score double"
    return _with_answers(docs, model.answers, model.parts, run, schema)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability under a bigram model that never saw the held-out fifth."""
    docs = documents(spark, source_dir).select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 != 1).alias("train"))
    model = fit(docs)
    return score(docs, model).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
