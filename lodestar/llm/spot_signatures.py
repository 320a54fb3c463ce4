"""Document fingerprints from the words that follow common words (SpotSigs)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import documents, store

#: Common words that anchor a signature: English, French, German, Spanish.
ANCHORS = (
    "a and in is of on that the to was "
    "de des et la le les un une "
    "das den der die ein ist und "
    "el en los que una y"
).split()
#: Signs that separate words, as white space does.
MARKS = ".,;:!?()[]{}\"'|/*#%&$-_\t\n\r"
#: Ranges of doc_id that are put in order apart from each other; their first rows are broadcast.
MAX_RANGES = 20_000
RANGE_IDS = 2_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in one expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spots(words: Column) -> Column:
    """Uncommon words, those after a common one together with it: the old dog ran -> the old, dog, ran."""

    def keep(word: Column, before: Column) -> Column:
        return F.when(word.isin(ANCHORS), None).when(before.isin(ANCHORS), F.concat(before, F.lit(" "), word)).otherwise(word)

    return F.filter(F.zip_with(words, F.concat(F.array(F.lit("")), words), keep), lambda word: word.isNotNull())


def _chains(spots: Column) -> Column:
    """Each anchored word with the next uncommon one, hashed: the old dog."""

    def chain(spot: Column, after: Column) -> Column:
        return F.when(F.contains(spot, F.lit(" ")), F.crc32(F.concat(spot, F.lit(" "), F.substring_index(after, " ", -1))))

    return F.filter(F.zip_with(spots, F.slice(spots, 2, F.greatest(F.size(spots), F.lit(1))), chain), lambda x: x.isNotNull())


def signatures(text: Column) -> Column:
    """The distinct signatures of a text, as an array of 32-bit numbers in order.

    Each common word that an uncommon one follows gives one: itself, that word and the
    next uncommon word. A text without any is one signature as a whole, and one without
    words has none.
    """
    words = F.array_remove(F.split(F.translate(F.lower(text), MARKS, " " * len(MARKS)), " "), "")

    def found(words: Column) -> Column:
        whole = F.when(F.size(words) > 0, F.array(F.crc32(F.array_join(words, " ")))).otherwise(F.array().cast("array<bigint>"))
        return _let(_let(_spots(words), _chains), lambda chains: F.when(F.size(chains) > 0, chains).otherwise(whole))

    return F.sort_array(F.array_distinct(_let(words, found)))


def fingerprint(spots: Column) -> Column:
    """Signatures as text; equal sets give equal texts."""
    return F.array_join(F.transform(spots, F.hex), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets; 0 if either is empty.

    Sets whose sizes alone keep them below ``at_least`` are not compared and give 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (F.size(a) + F.size(b) - shared)
    return F.when((small > 0) & (small >= at_least * large), exact).otherwise(F.lit(0.0))


def similar_documents(docs: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs ``a < b`` of documents whose signatures are at least so much alike, with ``likeness``.

    Documents with equal signatures count as one, the smallest doc_id. Such a pair
    differs little in set length and shares one of its rarest signatures, so sets
    meet by length class and rare signature and are compared in full only there.
    """
    sets = docs.select("doc_id", signatures(F.coalesce("text", F.lit(""))).alias("spots")).where(F.size("spots") > 0)
    sets = store(sets.groupBy("spots").agg(F.min("doc_id").alias("id")), "spots")
    spots = sets.select("id", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    frequent = spots.groupBy("spot").agg(F.count("*").alias("df")).where("df > 1")
    rarest = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("df", F.lit(1)), "spot"))
    first = spots.join(frequent, "spot", "left").withColumn("place", rarest)
    first = first.where(F.col("place") <= F.col("n") - F.ceil(at_least * F.col("n") - 1e-6) + 1).where("df IS NOT NULL")
    band = F.floor(F.log("n") / -F.log(F.lit(at_least)) + 1e-9)
    first = store(first.withColumn("band", band).select("spot", "id", "n", "place", "band"), "rarest")
    near = first.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    near = near.select("spot", "band", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "place")))
    # From the first shared signature on, only what follows in both sets can be shared.
    most = 1 + F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2"))
    pairs = first.join(near, ["spot", "band"]).where("id <> id2").where(most * (1 + at_least) >= at_least * (F.col("n") + F.col("n2")) - 1e-6)
    pairs = pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
    left, right = (sets.select(F.col("id").alias(k), F.col("spots").alias(f"{k}_spots")) for k in "ab")
    alike = pairs.join(left, "a").join(right, "b").withColumn("likeness", likeness(F.col("a_spots"), F.col("b_spots"), at_least - 1e-6))
    return alike.where(F.col("likeness") >= at_least).select("a", "b", "likeness")


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Deal documents to ranges of doc_id, and give each range the first document of the next one as a guest.

    In the returned window every document but a guest is followed by the next in order
    of doc_id, and the last by the first. Only the first row of each range is broadcast,
    ``MAX_RANGES`` rows at most.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(RANGE_IDS, -(-((high or 0) - (low or 0) + 1) // MAX_RANGES))
    number = F.floor((F.col("doc_id") - F.lit(low or 0)) / width)
    firsts = docs.groupBy(number.alias("range")).agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("range")
    ends = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = firsts.select("doc_id", F.coalesce(F.lag("range").over(order), F.last("range").over(ends)).alias("host"))
    dealt = docs.join(F.broadcast(store(hosts, "hosts")), "doc_id", "left")
    own = F.struct(F.lit(False).alias("guest"), number.alias("range"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("host").alias("range"))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))
    dealt = dealt.withColumn("_place", F.explode(places)).select(*docs.columns, "_place.guest", "_place.range")
    return dealt, Window.partitionBy("range").orderBy("guest", "doc_id", "text")


def edited_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edit replaces the last quarter of a text by the beginning of the next document,
    so its fingerprint should stay close, and that of the next document should not.
    """
    docs = documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, order = with_next(docs)
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("next", F.lead("text").over(order))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next", F.lit(1), cut))
    rows = rows.select("doc_id", "n_chars", "guest", "range", "text", edited.alias("edited"))
    rows = rows.withColumn("spots", signatures(F.col("text"))).withColumn("next_spots", F.lead("spots").over(order))
    rows = rows.where("NOT guest").withColumn("edited_spots", signatures(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
