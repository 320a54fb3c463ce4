"""Near-duplicate documents: an exact Jaccard join on word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.storage import documents, store
from lodestar.llm.text import mix, row_chunks, shingle_hashes, word_hashes

#: Global token orders. The first proposes candidates, the others must agree.
ORDERS = (1, 2, 3)
#: A shingle is common once one task meets it in so many documents.
COMMON_DOCUMENTS = 16
#: Common shingles that are told to all tasks, the most frequent first. More of them
#: would only sharpen the order in which shingles are compared.
COMMON_SHINGLES = 1_000_000
_SLOT_BITS = 22
#: Size of the sketch that bounds the difference of two sets. Before sets are compared,
#: a second one is, which has a bit for every shingle.
PARITY_WORDS = 8
#: Up to this many ids, 8 bytes each, are broadcast to pick documents; more are joined.
BROADCAST_IDS = 1_000_000


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _shingle_sets(chunk: pa.RecordBatch, size: int) -> list[np.ndarray]:
    words, offsets = word_hashes(chunk["text"], lower=True)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(offsets[:-1], offsets[1:])]


def _set_key(shingles: np.ndarray) -> int:
    """Equal for equal sets: a hash that ignores order."""
    return int(_signed(mix(shingles, 99).sum(keepdims=True))[0])


def _parities(shingles: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Deal the shingles to ``64 * words`` bits; each bit says whether its share is odd.

    Where two sets differ in d shingles, their bits differ in d places at most.
    """
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities in at least as many bits as there are shingles; the number of words is a power of two."""
    return _parities(shingles, max(PARITY_WORDS, 1 << (len(shingles) // 64).bit_length()))


def _sketches_differ(a: str, b: str):
    """In how many bits two sketches differ. The larger one is folded to the size of the smaller."""

    def folded(long: str, short: str):
        half = F.size(short)
        fold = F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(long) > half, fold).otherwise(F.col(long))

    bits = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _summaries(size: int) -> Callable:
    """Per document: number, key, parities and sketch of its shingles. Per chunk: shingles that turned out common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, total = np.zeros(1 << _SLOT_BITS, np.int32), 0
        for chunk in row_chunks(batches, "text"):
            sets = _shingle_sets(chunk, size)
            every = np.concatenate(sets)
            if total > 2 << _SLOT_BITS:  # else unrelated shingles fill the counters
                met[:], total = 0, 0
            slots = (every >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            met += np.bincount(slots, minlength=len(met)).astype(np.int32)
            total += len(every)
            common = np.unique(every[met[slots] >= COMMON_DOCUMENTS])
            lists = [None] * (len(sets) - 1) + [_signed(common)]
            yield pa.RecordBatch.from_arrays(
                [
                    chunk["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(map(_parities, sets), pa.list_(pa.int64())),
                    pa.array(map(_sketch, sets), pa.list_(pa.int64())),
                    pa.array(lists, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "parities", "sketch", "common"],
            )

    return run


def _prefix(shingles: np.ndarray, common: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The shingles of a set that come first in a global order, rare ones before common ones.

    Two sets that are similar enough share one of these, in every order.
    """
    keep = len(shingles) - -(-percent * len(shingles) // 100) + 1
    rank = mix(shingles, order) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank |= (common[at] == shingles).astype(np.uint64) << np.uint64(63)
    return np.partition(rank, keep - 1)[:keep] if keep < len(rank) else rank


def _candidate_tokens(size: int, percent: int, common) -> Callable:
    """Rows ``token, set_key`` of the first order; equal sets in one task count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for chunk in row_chunks(batches, "text"):
            tokens, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in _shingle_sets(chunk, size):
                if not len(shingles) or (key := _set_key(shingles)) in done:
                    continue
                done.add(key)
                tokens.append(_prefix(shingles, common.value, ORDERS[0], percent))
                keys.append(np.full(len(tokens[-1]), key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(np.concatenate(tokens))), pa.array(np.concatenate(keys))], ["token", "set_key"]
            )

    return run


def _comparable_sets(size: int, percent: int, common) -> Callable:
    """Per document: its shingles, its prefixes in the other orders and where the second one ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs, half = pa.list_(pa.int64()), np.uint64(1 << 63)  # keeps the order in signed numbers
        for chunk in row_chunks(batches, "text"):
            sets = _shingle_sets(chunk, size)
            second, third = ([_signed(_prefix(s, common.value, o, percent) ^ half) for s in sets] for o in ORDERS[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    chunk["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([x.max() if len(x) else None for x in second], pa.int64()),
                    *(pa.array(x, longs) for x in (second, third, map(_signed, sets))),
                ],
                ["id", "n", "last", "second", "third", "shingles"],
            )

    return run


def _linked(pairs: DataFrame, rows: DataFrame, texts: DataFrame, size: int, percent: int, common) -> DataFrame:
    """The pairs ``(a, b)`` that agree in every order and are similar indeed.

    Sketches, a bit for each shingle, rule out pairs first. Only documents in one of the
    other pairs are read again; their ids are broadcast while they are few.
    Prefixes, a fraction of each set, rule out most pairs before whole sets travel: they
    have to overlap in every order, and as far as both second prefixes reach, they must
    not already differ in more shingles than such similar sets may.
    """
    for end in "ab":
        pairs = pairs.join(rows.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"{end}_n"), F.col("sketch").alias(f"{end}_sketch")), end)
    few = (100 + percent) * _sketches_differ("a_sketch", "b_sketch") <= (100 - percent) * (F.col("a_n") + F.col("b_n"))
    pairs = store(pairs.where(few).select("a", "b").distinct(), "close-pairs")
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    schema = "id long, n long, last long, second array<long>, third array<long>, shingles array<long>"
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_comparable_sets(size, percent, common), schema)
    sets = store(sets, "full-sets")

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in columns)), end)
        return pairs

    def only(one: str, other: str):
        return F.size(F.array_except(F.filter(one, lambda x: x <= F.least("a_last", "b_last")), other))

    agree = with_both(pairs, "n", "last", "second").where(F.arrays_overlap("a_second", "b_second"))
    differ = only("a_second", "b_second") + only("b_second", "a_second")
    agree = agree.where((100 + percent) * differ <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")
    agree = with_both(store(agree.distinct(), "agree"), "third", "shingles").where(F.arrays_overlap("a_third", "b_third"))
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    return agree.where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are ``percent`` % alike or more.

    Returns ``doc_id, n_shingles, component_id``: the number of distinct shingles and
    the smallest doc_id that can be reached over links. A to Z count as a to z. A text
    with fewer words than a shingle is one shingle; a text that is null or has no word
    is linked with nothing, not even its equals. Of several rows with one doc_id, each
    is compared.

    No pair that is similar enough is missed: two such sets share one of their first
    shingles under any global order, so documents that meet in the first order and
    also agree in two others are candidates, and only those are compared in full.
    Rare shingles come first in every order, so passages that many documents share
    seldom propose a pair. Equal sets count as one. A shingle's documents are first
    compared with one of them; what that has joined is not compared again.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    summary = "doc_id long, n_shingles long, set_key long, parities array<long>, sketch array<long>, common array<long>"
    rows = store(texts.mapInArrow(_summaries(size), summary), "shingle-sets")
    common = rows.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    common = common.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()["shingle"]
    common = spark.sparkContext.broadcast(np.sort(common.to_numpy(np.int64).view(np.uint64)))
    sets = store(
        rows.where("set_key IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id")), "sets"
    )

    tokens = store(texts.mapInArrow(_candidate_tokens(size, percent, common), "token long, set_key long"), "tokens")
    heads = tokens.groupBy("token").agg(F.min("set_key").alias("head"), F.max("set_key").alias("last"))
    heads = store(heads.where("head <> last").select("token", "head"), "heads")
    met = tokens.join(heads.select("token"), "token").join(sets, "set_key").select("token", "id", F.col("n_shingles").alias("n"))
    met = store(met.distinct(), "met")

    shared = met.groupBy("id").agg(F.count("*").alias("shared"))
    sketches = rows.select(F.col("doc_id").alias("id"), "parities").join(shared, "id")
    met = store(met.join(sketches, "id"), "met")

    # Pairs whose parities alone show too many differences are never formed.
    differ = " + ".join(f"bit_count(parities[{i}] ^ its_parities[{i}])" for i in range(PARITY_WORDS))
    near = F.expr(
        f"100 * least(n, m) >= {percent} * greatest(n, m) AND {100 + percent} * ({differ}) <= {100 - percent} * (n + m)"
    )
    ends = [F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")]
    other = [F.col("id").alias("b"), F.col("n").alias("m"), F.col("parities").alias("its_parities")]

    # First against the document that shares the most, which is close to most others.
    centre = met.groupBy("token").agg(F.max_by("id", "shared").alias("id"))
    centre = store(centre.join(met, ["token", "id"]).select("token", *other), "centres")
    stars = store(met.join(centre, "token").where(near).where("id <> b").select(*ends).distinct(), "pairs")
    links = store(_linked(stars, rows, texts, size, percent, common), "links")
    groups = connected_components(links)
    placed = met.join(groups, met["id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "id"))
    placed = store(placed.drop("node", "component"), "placed")
    rest = placed.join(placed.select("token", *other, F.col("group").alias("its_group")), "token")
    rest = rest.where(near).where("group > its_group").select(*ends).distinct()
    rest = store(rest.join(stars, ["a", "b"], "left_anti"), "pairs")
    groups = connected_components(links.unionByName(_linked(rest, rows, texts, size, percent, common)))

    component = sets.join(groups, sets["id"] == groups["node"], "left").select(
        "set_key", F.col("n_shingles").alias("_n"), F.coalesce("component", "id").alias("component_id")
    )
    component = store(component, "components")
    same = (rows["set_key"] == component["set_key"]) & (rows["n_shingles"] == component["_n"])
    return rows.join(component, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped where 85 % of their four-word shingles agree."""
    return near_duplicates(documents(spark, source_dir), size=4, percent=85)
