"""Mix sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import documents, numbered, store

WEIGHTS = (5, 2, 1)
#: No text is taken more often than this.
MAX_REPEATS = 3
#: A block has at most this share of all words, and of the size and the target of its source.
BLOCK_OF_ALL = 1 / (1 << 18)
BLOCK_OF_SOURCE = 1 / (1 << 9)
#: Binary digits of a slot's number.
SLOT_BITS = 62
#: Rows that one task puts in order.
BUCKET_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source, given ``source`` and ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn and share all
    words by weight. None gets more than ``MAX_REPEATS`` times its size; what it
    cannot use is shared out again. One row per source is all that is sorted here.

    Adds ``source_no``, ``target`` and how the source delivers it: words a ``block``,
    number of ``blocks`` in the source, ``turns`` in which it delivers one, and
    ``turns_before``, the sum over earlier sources. A block is small beside its own
    source, so a source meets its target however large the others are.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no"), F.lit(len(weights))) + 1)
    rows = sizes.withColumn("source_no", F.row_number().over(order) - 1).withColumn("w", weight.cast("double"))
    rows = rows.withColumn("cap", (MAX_REPEATS * F.col("source_size")).cast("double"))
    # Sources fill up in order of cap / weight. ``level`` is the words per unit of
    # weight if all before this one are full; the first that holds it sets it for the rest.
    fill = Window.orderBy(F.col("cap") / F.col("w"), "source_no")
    everyone = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(everyone) - before
    rows = rows.withColumn("level", left / F.sum("w").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    level = F.first(F.when(F.col("cap") / F.col("w") > F.col("level"), F.col("level")), ignorenulls=True).over(everyone)
    rows = rows.withColumn("target", F.least("cap", F.coalesce(level * F.col("w"), F.col("cap"))))
    share = F.least(F.sum("source_size").over(everyone) * BLOCK_OF_ALL, F.least("source_size", "target") * BLOCK_OF_SOURCE)
    rows = rows.withColumn("block", F.greatest(F.ceil(share), F.lit(1)))
    rows = rows.withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
    # The last block is shorter, so whole passes are counted apart from the rest.
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round((F.col("target") - passes * F.col("source_size")) / F.col("block")).cast("long")
    rows = rows.withColumn("turns", passes * F.col("blocks") + rest)
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("turns_before", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))
    return rows.select("source", "source_no", "source_size", "target", "block", "blocks", "turns", "turns_before")


def schedule(targets: DataFrame) -> DataFrame:
    """The order in which sources deliver their blocks: ``slot, source_no, block_no``.

    The turns of all sources are numbered in one row. Turn c is served in slot
    reverse-bits(c), a van der Corput sequence, so every stretch of the schedule is
    close to the target mix. A source serves its blocks in turn and starts over when
    they are used up. Slots are in order but not dense.
    """
    numbers = F.sequence(F.col("turns_before"), F.col("turns_before") + F.col("turns") - 1)
    cells = targets.where("turns > 0").select("source_no", "blocks", F.explode(numbers).alias("cell"))
    slot = F.conv(F.reverse(F.lpad(F.bin("cell"), SLOT_BITS, "0")), 2, 10).cast("long")
    turn = F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1
    slots = cells.withColumn("slot", slot).withColumn("turn", turn)
    return slots.select("slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block_no"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Adds ``size``, ``source_size``, ``target``, ``taken`` and ``slots`` to the columns of
    ``docs`` other than ``text``, whatever their names; columns of these names are replaced.
    ``slots`` are the places of the schedule in which the document's first block is served,
    in order; null if none of it is taken. Within a source, documents are shuffled by a hash
    of ``doc_id`` and ``seed``, laid end to end and cut into blocks of equally many
    words, which the slots of the schedule then take. The same rows and seed give
    the same mix. Empty texts have size 0 and are not taken.
    """
    names = [c for c in docs.columns if c not in ("text", "size", "source_size", "target", "taken", "slots")]
    # A null source is a group of its own, so joins compare a text that is never null.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    sized = store(docs.select(F.struct(*names).alias("_own"), "doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("_key")), "sizes")
    totals = sized.groupBy("_key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = store(source_targets(totals.select("source", "source_size"), weights).withColumn("_key", key), "targets")
    buckets = max(1, (totals.agg(F.sum("rows")).first()[0] or 0) // BUCKET_ROWS)

    shuffled = sized.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id"))
    shuffled = shuffled.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shuffled.groupBy("_key", "_bucket").agg(F.sum("size").alias("_words"))
    offsets = offsets.select("_key", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_key", "_bucket").orderBy("_hash", "doc_id", "size")
    placed = shuffled.withColumn("_row", F.row_number().over(inside)).withColumn(
        "_end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    )
    placed = placed.join(offsets, ["_key", "_bucket"]).withColumn("_end", F.col("_end") + F.col("_offset"))
    placed = placed.withColumn("_start", F.col("_end") - F.col("size")).drop("_hash", "_offset")
    placed = placed.join(targets.drop("source", "blocks", "turns_before"), "_key")

    # A block is served ``MAX_REPEATS`` times at most, so its slots are few.
    taken = schedule(targets).groupBy("source_no", "block_no").agg(
        F.count("*").alias("times"), F.array_sort(F.collect_list("slot")).alias("slots")
    )
    block = F.col("block")
    # Blocks are served from the first on, so none after the number of turns is taken.
    first, last = F.floor(F.col("_start") / block), F.least(F.floor((F.col("_end") - 1) / block), F.col("turns") - 1)
    pieces = placed.where("size > 0").where(first < F.col("turns"))
    pieces = pieces.select("source_no", "_bucket", "_row", "_start", "_end", "block", F.explode(F.sequence(first, last)).alias("block_no"))
    part = F.least("_end", (F.col("block_no") + 1) * block) - F.greatest("_start", F.col("block_no") * block)
    pieces = pieces.join(taken, ["source_no", "block_no"]).withColumn("part", part * F.col("times"))
    per_row = pieces.groupBy("source_no", "_bucket", "_row").agg(F.sum("part").alias("taken"), F.min_by("slots", "block_no").alias("slots"))
    return placed.join(per_row, ["source_no", "_bucket", "_row"], "left").select(
        "_own.*", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "slots"
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix in the order of its schedule, so that every stretch has the target mix.

    Each comes as often as the schedule takes it, to the nearest whole copy, and its copies
    stand as far apart as the turns of its source. Partitions follow each other in that order.
    """
    rows = numbered(docs)
    plan = mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), weights).where("taken > 0")
    copies = plan.select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"), "slots").where("copies > 0")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    repeated = repeated.withColumn("slot", F.element_at("slots", F.least("copy", F.size("slots"))))
    return repeated.repartitionByRange("slot", "row").sortWithinPartitions("slot", "doc.doc_id", "row", "copy").select("doc.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1, repeating."""
    docs = documents(spark, source_dir).select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
