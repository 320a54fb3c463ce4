"""Language identification by multinomial naive Bayes over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import documents, store
from lodestar.llm.text import row_chunks

#: n-grams of one, two and three characters share this many counters.
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: A text fits if it is no further below its language's median than this many times the
#: distance that nine in ten labelled texts keep; one of ``SHORT`` n-grams may be sqrt(2) times as far.
SLACK = 5.0
SHORT = 150
#: The label of a text that is null or has no letter.
UNDETERMINED = "und"


def ngram_buckets(text: str) -> np.ndarray:
    """The counter of every n-gram of the lower-cased text, framed by spaces."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    parts = []
    for n in ORDERS:
        key = np.zeros(max(0, len(points) - n + 1), np.uint64)
        for i in range(n):
            key = (key + points[i : i + len(key)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        parts.append((key >> np.uint64(49)).astype(np.int64))
    return np.concatenate(parts)


@dataclass(frozen=True)
class Model:
    """Log-probabilities, one row per counter and one column per language.

    ``typical`` is the median of the mean log-probability per n-gram of a language's
    texts, and ``slack`` how far below it a long text may be.
    """

    languages: tuple[str, ...]
    log_probability: np.ndarray
    log_prior: np.ndarray
    typical: np.ndarray
    slack: np.ndarray


def _own_fit(text: str, smooth: np.ndarray, total: float) -> tuple[int, float]:
    """Number of n-grams, and their mean log-probability by the counts of all other texts."""
    grams = ngram_buckets(text)
    found, times = np.unique(grams, return_counts=True)
    return len(grams), float(times @ np.log(smooth[found] - times)) / len(grams) - float(np.log(total - len(grams)))


def _room(n: int) -> float:
    """How much further than a long text one of ``n`` n-grams may be from its language."""
    return float(np.sqrt(1 + SHORT / n))


def _by_language(fits: DataFrame, value: Column, share: float, languages: tuple[str, ...], default: float) -> np.ndarray:
    """The value that ``share`` of each language's texts do not exceed, over all of them; ``default`` without any.

    Values are told apart to a thousandth, so a language's table of them is short however many texts it has.
    """
    found = dict(fits.groupBy("lang").agg(F.percentile(F.round(value, 3), share)).collect())
    return np.array([found.get(lang, default) for lang in languages], float)


def _limits(fits: DataFrame, languages: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``typical`` and ``slack`` of each language from ``lang, n, fit`` of its texts; no limit without any."""
    typical = _by_language(fits, F.col("fit"), 0.5, languages, 0.0)
    medians = fits.sparkSession.createDataFrame([*zip(languages, typical.tolist())], "lang string, typical double")
    apart = F.abs(F.col("fit") - F.col("typical")) / F.sqrt(1 + SHORT / F.col("n"))
    far = _by_language(fits.join(F.broadcast(medians), "lang"), apart, 0.9, languages, np.inf)
    return typical, np.maximum(0.1, SLACK * far)


def _counts(batches):
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in found:
                found[lang] = np.zeros(BUCKETS + 1, np.int64)
            found[lang][:BUCKETS] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
            found[lang][BUCKETS] += 1
    for lang, counts in found.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])


def fit(labelled: DataFrame) -> Model:
    """Fit on ``text`` and ``lang`` of all rows that have both.

    Only the counters, whose number is languages times ``BUCKETS``, and two numbers
    for each language reach the driver.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    rows = usable.mapInArrow(_counts, "lang string, bucket long, n long")
    counted = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counted["lang"].unique()))
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[counted["bucket"], pd.Index(languages).get_indexer(counted["lang"])] = counted["n"]
    smooth = counts[:BUCKETS] + 0.5
    shared = labelled.sparkSession.sparkContext.broadcast((languages, smooth, smooth.sum(axis=0)))

    def compare(batches):
        names, table, totals = shared.value
        for batch in batches:
            langs = batch["lang"].to_pylist()
            places = map(names.index, langs)
            fits = [_own_fit(text, table[:, i], totals[i]) for i, text in zip(places, batch["text"].to_pylist())]
            n, fit = zip(*fits) if fits else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(n, pa.int64()), pa.array(fit, pa.float64())], ["lang", "n", "fit"])

    fits = store(usable.mapInArrow(compare, "lang string, n long, fit double"), "language-fits")
    log_prior = np.log(np.maximum(counts[BUCKETS], 1))
    return Model(languages, np.log(smooth / smooth.sum(axis=0)), log_prior, *_limits(fits, languages))


def _predict(text: str | None, model: Model) -> tuple[str, float, bool]:
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    grams = ngram_buckets(text)
    if len(grams) < BUCKETS:
        total = model.log_probability[grams].sum(axis=0)
    else:  # a long text: its counts are shorter than the text itself
        total = np.bincount(grams, minlength=BUCKETS) @ model.log_probability
    weighted = total + model.log_prior
    odds = np.exp(weighted - weighted.max())
    best = int(odds.argmax())
    fits = total[best] / len(grams) >= model.typical[best] - model.slack[best] * _room(len(grams))
    return model.languages[best], float(odds[best] / odds.sum()), bool(fits)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score``, the posterior probability of that language, and ``fits``.

    The score only compares the languages of the model, so a text in any other one can
    reach 1. ``fits`` says whether the text looks like labelled texts of its language.

    Only ``text`` is read. A text that is null or has no letter gets ``und``, 0 and false,
    as does every text if the model saw no labelled row. All other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, fits: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for chunk in row_chunks([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            found += [_predict(text, shared.value) for text in chunk["text"].to_pylist()]
        languages, scores, fits = zip(*found) if found else ((), (), ())
        columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "fits"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "fits")]
    # Spark would otherwise predict once for a filter on the result and once more for the rows it keeps.
    return docs.select(*kept, predict.asNondeterministic()("text").alias("_language")).select(*kept, "_language.*")


def held_out_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = documents(spark, source_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text", "fits")
