"""URL rules, tool calls and licence notices. All pages, turns and texts are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from lodestar.llm.license_scans import FLIPS, NOTICES, bands, scan_licenses, stated_licenses
from lodestar.llm.tool_calls import argument_errors, link_tool_calls
from lodestar.llm.url_filters import Rule, declared_links, judge_urls

RULES = [Rule("com", "/", True), Rule("bad.com", "/x/", False), Rule("www.bad.com", "/x/", True), Rule("spam.net", "/", False)]


def test_urls_follow_rules_and_redirects(spark):
    urls = {
        1: ("https://BAD.com/x/1?q", "bad.com", "/x/1", "bad.com/x/", "block"),
        2: ("https://www.bad.com/x/1", "www.bad.com", "/x/1", "www.bad.com/x/", "allow"),
        3: ("http://notbad.com/x/1", "notbad.com", "/x/1", "com/", "allow"),
        4: ("http://alias.org/a#top", "alias.org", "/a", None, "block"),
        5: ("http://far.org/b", "far.org", "/b", None, "block"),
        6: ("http://clean.org", "clean.org", "", None, "allow"),
        7: (None, "", "", None, "allow"),
        8: ("no scheme", "", "", None, "allow"),
        9: ("http://good.com/from-spam", "good.com", "/from-spam", "com/", "allow"),
    }
    links = [("http://alias.org/a", "http://spam.net/z"), ("http://far.org/b", "http://alias.org/a"), ("http://good.com/from-spam", "http://spam.net/z"), (None, "http://clean.org")]
    pages = spark.createDataFrame([(i, u[0], "mine") for i, u in urls.items()] + [(1, urls[1][0], "again")], "page_id long, url string, rule string")
    rows = judge_urls(pages, RULES, spark.createDataFrame(links, "source string, target string")).collect()
    assert len(rows) == 10 and {r[0]: tuple(r)[1:] for r in rows} == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), RULES, spark.createDataFrame([], "source string, target string")).count() == 0


def test_links_in_html(spark):
    pages = [
        ("http://a/1", '<head><LINK rel="canonical" href="https://a/main"></head>'),
        ("http://a/2", '<meta http-equiv="refresh" content="0;url=https://a/new">'),
        ("http://a/3", '<link rel="canonical" href="/relative">'),
        ("http://a/4", None),
    ]
    found = declared_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {("http://a/1", "https://a/main"), ("http://a/2", "https://a/new"), ("http://a/3", "http://a/relative")}


def test_links_in_any_form(spark):
    forms = {
        '<link href="https://b/x" rel="canonical">': "https://b/x",
        "<link title='a > b' href=/y/ rel='nofollow CANONICAL'>": "http://a/y/",
        '<link rel="canonical" href="../z?q=1&amp;r">': "http://a/d/z?q=1&r",
        '<link rel="canonical" href="//c/x">': "http://c/x",
        '<base href="/other/"><link href="z" rel=canonical />': "http://a/other/z",
        """<meta content="0; URL='new.html'" http-equiv="Refresh">""": "http://a/d/e/new.html",
        '<meta content="5" http-equiv="refresh">': None,
        '<link rel="stylesheet" href="canonical.css"><link rel="canonical" href="mailto:x">': None,
        '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/js>"</script>': None,
    }
    pages = spark.createDataFrame([(f"http://a/d/e/{i}", html) for i, html in enumerate(forms)], "url string, html string")
    found = {r["source"]: r["target"] for r in declared_links(pages).collect()}
    assert found == {f"http://a/d/e/{i}": target for i, target in enumerate(forms.values()) if target}


def test_tool_calls(spark):
    schema = '{"properties": {"n": {"type": "integer"}, "q": {"type": "string"}}, "required": ["q"]}'
    good = '{"q": "x", "n": 1, "more": {"b": 1.50, "a": [null]}}'
    calls = [(1, f"c{i}", f"c{i - 1}", i, "find", good) for i in range(20)]
    calls += [(2, "a", "b", 0, "find", good), (2, "b", "a", 1, "find", good), (2, "c", "c", 2, "find", good)]
    calls += [(3, "a", None, 0, "find", '{"n": "1"}'), (3, "b", None, 1, "find", "[1]"), (3, "c", None, 2, "other", None)]
    calls += [(3, "d", "a", 3, "find", good), (3, "d", "a", 4, "find", good), (3, None, None, 5, "find", good)]
    results = [(1, f"c{i}", 99 - i, f"r{i}") for i in range(20)] + [(3, "x", 9, "lost"), (1, "c0", 1, "older")]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("find", schema)], "name string, schema string"),
    ).collect()
    found = {(r["conv_id"], r["call_id"]): r for r in rows}
    assert len(rows) == len(found) == 28
    for i in range(20):
        row = found[1, f"c{i}"]
        assert (row["step"], row["status"]) == (i, "ok")
        assert row["message"] == f'{{"arguments":{{"more":{{"a":[null],"b":1.5}},"n":1,"q":"x"}},"id":"c{i}","name":"find","result":"r{i}"}}'
        assert json.loads(row["message"])["arguments"] == json.loads(good)
    assert {found[2, c]["status"] for c in "abc"} == {"cycle"}
    assert found[3, "a"]["errors"] == ["missing: q", "wrong type: n"] and found[3, "b"]["errors"] == ["not an object"]
    assert [found[3, c]["status"] for c in "cdx"] == ["unknown tool", "no result", "no call"]


def test_licenses(spark):
    filler = "some words that say nothing about terms of use at all"
    texts = [f"{filler}\n{notice.upper()}.\n{filler}" for notice in NOTICES.values()]
    texts += [None, "", "MIT", filler * 50, "Licensed under the Apache Licence of another kind"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_licenses(docs, NOTICES).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == set(enumerate(NOTICES))
    assert all(r["containment"] == pytest.approx(1) for r in rows)
    assert scan_licenses(docs.limit(0), NOTICES).count() == 0


def test_license_texts(spark, tmp_path):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    texts = [
        ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction', {"MIT"}),
        (gnu.format("General Public License", 3), {"GPL-3.0"}),
        (gnu.format("General Public License", 2), {"GPL-2.0"}),
        (gnu.format("Lesser General Public License", 3), {"LGPL-3.0"}),
        (gnu.format("Lesser General Public License", "2.1"), {"LGPL-2.1"}),
        (gnu.format("Affero General Public License", 3), {"AGPL-3.0"}),
        ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", {"LGPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        (bsd.format(""), {"BSD", "BSD-2-Clause"}),
        (bsd.format(third), {"BSD", "BSD-3-Clause"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ]
    spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r["doc_id"], r["license"]) for r in stated_licenses(spark, str(tmp_path)).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(texts) for name in names}


def test_every_shingle_is_least_in_some_order(spark):
    pairs = [[7, 7 ^ (1 << bit)] for bit in range(63)]
    rows = spark.createDataFrame([(pair,) for pair in pairs], "runs array<long>").select("runs", bands(F.col("runs")).alias("bands")).collect()
    first = [{r["bands"][2 * i] ^ flip for i, flip in enumerate(FLIPS)} for r in rows]
    assert first == [set(pair) for pair in pairs]


@pytest.mark.parametrize("arguments, errors", [
    ('{"q": "x", "unit": "C"}', []),
    ('{"q": "x", "q": "y"}', ["not an object"]),  # a made-up call that says one thing twice
    ('{"q": "x", "unit": "K"}', ["not a listed value: unit"]),
    ('{"q": null, "n": "7"}', ["wrong type: n"]),
    ('{"q": 3, "more": 1}', ["unexpected: more", "wrong type: q"]),
    ('{"unit": null}', ["missing: q", "not a listed value: unit"]),
    ("[1]", ["not an object"]),
    (None, ["not an object"]),
])
def test_arguments_against_schema(spark, arguments, errors):
    schema = """{"properties": {"q": {"type": ["string", "null"]}, "n": {"type": "integer"}, "unit": {"enum": ["C", "F"]}},
                 "required": ["q"], "additionalProperties": false}"""
    row = spark.createDataFrame([(arguments, schema)], "a string, s string")
    assert row.select(argument_errors(F.col("a"), F.col("s"))).first()[0] == errors
