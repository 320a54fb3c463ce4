"""Group spelling variants: words that differ by one character from a much more frequent word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import store

#: A run of Latin letters; the accented ones stay as they are when A to Z are lower-cased.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks the end of a word inside its rotations; it is in no word.
END = "$"


def letter_runs(text):
    """All runs of letters of a text, as they stand."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: how often each word occurs in ``text``, over all rows.

    Words are runs of letters with A to Z lower-cased. Shorter and rarer ones are left
    out. Null and empty texts have no words.
    """
    found = docs.select(F.explode(letter_runs(F.col("text"))).alias("word")).where(F.length("word") >= least_length)
    # Spellings are counted first, so that few strings are lower-cased.
    spelt = found.groupBy("word").agg(F.count("*").alias("n"))
    words = spelt.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _prefixes(words: DataFrame) -> DataFrame:
    """The part of each rotation of each marked word that its neighbours share.

    The rotation of ``word$`` that ends in character i starts with everything after it and
    everything before it. Without that character, it is a prefix of the same rotation of
    every word in which another character stands there, and all of the rotation of the
    word in which none does. ``edited`` tells the two kinds apart. Where equal characters
    stand side by side, leaving out any of them gives one and the same word; ``first``
    marks the first of them, so that the pair can be counted once.
    """
    place, length = F.col("place"), F.length("word")
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("place"))
    before, character = F.substring("word", 1, place), F.substring("word", place + 1, 1)
    whole = F.concat(F.substring("word", place + 1, length), F.lit(END), before)
    skipped = F.concat(F.substring("word", place + 2, length), F.lit(END), before)
    first = (place == 0) | (character != F.substring("word", place, 1))
    kinds = F.array(
        F.struct(whole.alias("prefix"), F.lit(False).alias("edited"), F.lit(False).alias("first")),
        F.when(place < length, F.struct(skipped.alias("prefix"), F.lit(True).alias("edited"), first.alias("first"))),
    )
    return cut.select("word", "n", F.explode(kinds).alias("kind")).where("kind IS NOT NULL").select("word", "n", "kind.*")


def nearest_words(words: DataFrame) -> DataFrame:
    """For each of ``word, n`` that has one: its most frequent near word, and how many are near.

    Two words are near if one inserted, deleted or replaced character tells them apart.
    Returns ``word, n_near, near, near_n``; ties go to the smallest word. Words must be
    unique and contain no ``$``.

    Words that share a prefix are sorted side by side. All words of such a range are near
    each other, and there are at most as many as there are letters, and one. So each needs
    to see only the first two of its range, and the size of the range; pairs are never formed.
    """
    # The best two of a range, for everyone in it: the second is for the first itself.
    best = Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
    all_rows = best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = _prefixes(words).select(
        "word",
        "edited",
        "first",
        F.count_if("edited").over(all_rows).alias("replaced"),
        F.count_if("first").over(all_rows).alias("longer"),
        F.count_if(~F.col("edited")).over(all_rows).alias("shorter"),
        F.first(F.struct("n", "word")).over(all_rows).alias("top"),
        F.nth_value(F.struct("n", "word"), 2).over(all_rows).alias("second"),
    )
    near = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    # A word is whole in a range, or one character of it is skipped there.
    found = F.when(~F.col("edited"), F.col("longer")).otherwise(F.col("replaced") - 1 + F.when(F.col("first"), F.col("shorter")).otherwise(0))
    ranges = ranges.select("word", found.alias("found"), near.alias("near")).where("near IS NOT NULL")
    order = F.struct((-F.col("near.n")).alias("falling"), F.col("near.word").alias("word"))  # the least is the most frequent, then the smallest
    grouped = ranges.groupBy("word").agg(F.sum("found").alias("n_near"), F.min(order).alias("best"))
    return grouped.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.falling")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the end: ``word, root``. Each round doubles the steps taken."""
    paths = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onwards = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = paths.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = store(longer, "roots")
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        paths = longer.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Trace each word of ``text`` to the word that it is probably a variant of.

    Returns one row per word (see :func:`count_words`): ``word, form, root, n, n_near,
    form_n``. ``form`` is the most frequent near word if it is at least ``times`` as
    frequent, else null; ``root`` is where following forms from word to word ends, the
    word itself if it has none. An empty table gives no rows; repeated rows count again.
    """
    words = store(count_words(docs, least_length, least_count), "words")
    rows = words.join(nearest_words(words), "word", "left")
    known = F.col("near_n") >= times * F.col("n")
    rows = store(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n")), "forms")
    return rows.join(_roots(rows.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
