"""Find licence notices inside documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.spot_signatures import MARKS
from lodestar.llm.storage import documents

#: Notices by which texts state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_GNU = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or"
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Standard headers and passages of the licences themselves. Where licences share their
#: wording, a passage is cut so that the words in which they differ are in over a fifth of
#: its shingles. ``BSD`` in ``NOTICES`` is the sentence that all BSD licences begin with.
PASSAGES = {
    "AGPL-3.0": (_GNU.format("Affero General Public License", 3), "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004",),
    "BSD-2-Clause": ("materials provided with the distribution. This software is provided by",),
    "BSD-3-Clause": ("may be used to endorse or promote products derived from this software without specific prior written permission",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "CC0-1.0": ("has waived all copyright and related or neighboring rights to", "Creative Commons Legal Code CC0 1.0 Universal", "Licensed under CC0 1.0"),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v2.0"),
    "GPL-2.0": (
        _GNU.format("General Public License", 2),
        "GNU General Public License Version 2, June 1991",
        "under the GNU General Public License, version 2",
    ),
    "GPL-3.0": (_GNU.format("General Public License", 3), "GNU General Public License Version 3, 29 June"),
    "ISC": ("with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "LGPL-2.1": (_GNU.format("Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": (_GNU.format("Lesser General Public License", 3), "GNU Lesser General Public License Version 3, 29 June 2007"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": ("In no event will the authors be held liable for any damages arising from the use of this software",),
} | {
    f"CC-{code}-4.0": (
        f"licensed under a Creative Commons {name} 4.0 International License",
        f"Creative Commons {name} 4.0 International Public License",
        f"Licensed under CC {code} 4.0",
    )
    for code, name in _CREATIVE_COMMONS.items()
}
#: A window is two neighbouring shingles, each of five words. Neighbouring windows overlap.
SHINGLE_WORDS = 5
#: Bits that three orders flip: multiples of the golden ratio's, as signed 64-bit numbers.
#: Each order also runs backwards, so of two different shingles each is the least in one of
#: the pair, and no shingle is missed.
_FORWARD = [((i + 1) * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for i in range(3)]
FLIPS = [*_FORWARD, *(~flip for flip in _FORWARD)]


def _let(value: Column, use) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _after(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, F.greatest(F.size(values), F.lit(1)))


def _joined(a: Column, b: Column) -> Column:
    """Hash neighbours together, as far as ``b`` goes."""
    return F.zip_with(F.slice(a, 1, F.size(b)), b, lambda x, y: F.xxhash64(x, y))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; case and punctuation do not count."""
    words = F.array_remove(F.split(F.translate(F.lower(text), MARKS, " " * len(MARKS)), " "), "")

    def build(one: Column) -> Column:
        return _let(_joined(one, _after(one, 1)), lambda two: _joined(_joined(two, _after(two, 2)), _after(one, 4)))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), build)


def bands(runs: Column) -> Column:
    """The least shingle of each window in the orders of ``FLIPS``, which flip other bits of the hashes."""

    def minima(flip: int) -> Column:
        return F.zip_with(runs, _after(runs, 1), lambda x, y: F.least(x.bitwiseXOR(F.lit(flip)), y.bitwiseXOR(F.lit(flip))))

    return F.flatten(F.array(*map(minima, FLIPS)))


def scan_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]], at_least: float = 0.8) -> DataFrame:
    """Licences that documents state: ``doc_id, license, containment``, a row for each found.

    ``containment`` is the share of the notice's five-word shingles that the document
    has. Windows whose least hashes are those of a notice retrieve it, and the shingles
    themselves decide. Texts that are null or shorter than five words state nothing.
    A notice needs five words. A licence may have several, of which the best counts.
    """
    spark = docs.sparkSession
    pairs = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    names, texts = zip(*pairs) if pairs else ((), ())
    table = spark.createDataFrame(pa.table({"license": pa.array(names, pa.string()), "notice": pa.array(texts, pa.string())}))
    table = table.select("license", shingles(F.col("notice")).alias("wanted")).where("size(wanted) > 0")
    flips = F.array(*map(F.lit, FLIPS))
    keys = F.flatten(F.transform("wanted", lambda x: F.transform(flips, lambda flip: x.bitwiseXOR(flip))))
    table = table.select("license", "wanted", keys.alias("keys"))
    known = sorted({key for row in table.select("keys").collect() for key in row["keys"]})

    def retrieved(runs: Column) -> Column:
        hits = F.array_distinct(F.filter(bands(runs), lambda band: band.isin(known)))
        return F.filter(F.array(F.struct(hits.alias("hits"), runs.alias("runs"))), lambda found: F.size(found["hits"]) > 0)

    # One expression, as Spark would evaluate columns again for each condition on them.
    found = docs.select("doc_id", F.explode(_let(shingles(F.col("text")), retrieved)).alias("hit"))
    found = found.select("doc_id", "hit.*").join(F.broadcast(table), F.arrays_overlap("hits", "keys"))
    share = F.size(F.array_intersect("wanted", "runs")) / F.size(F.array_distinct("wanted"))
    found = found.select("doc_id", "license", share.alias("containment")).where(F.col("containment") >= at_least)
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def stated_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence that a document states, by a short notice, a standard header or the licence's own text."""
    every = {name: (*([NOTICES[name]] if name in NOTICES else []), *PASSAGES.get(name, ())) for name in NOTICES | PASSAGES}
    return scan_licenses(documents(spark, source_dir), every)
