"""Block and allow lists for URLs that also reach the aliases of a page."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.storage import store

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Comments and scripts, which are passed over, or a whole tag that can name an address.
_TAGS = (
    r"""(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"""
    r"""|(<(?:link|meta|base)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>)"""
)
_ATTRIBUTE = r"""(?s)([^\s"'<>/=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
#: Seconds, then an address with or without ``url=`` and quotes.
_REFRESH = r"""(?is)^[\d.\s]*[;,\s]*(?:url\s*=\s*)?(?:(["'])(.*?)(?:\1.*|\z)|(.*))$"""


@dataclass(frozen=True)
class Rule:
    """Decides a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _LETTERS, _LETTERS.lower()), path


def _rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """Rules in order of precedence: the longest first; of equal length, allow before block."""
    ranked = sorted(set(rules), key=lambda r: (len(r.host + r.path), r.allow, r.host))
    return spark.createDataFrame(
        pa.table(
            {
                "rule_host": pa.array([r.host for r in ranked], pa.string()),
                "rule_path": pa.array([r.path for r in ranked], pa.string()),
                "rule": pa.array([r.host + r.path for r in ranked], pa.string()),
                "allow": pa.array([r.allow for r in ranked], pa.bool_()),
                "rank": pa.array(range(len(ranked)), pa.int64()),
            }
        )
    )


def _attribute(tag: Column, name: str) -> Column:
    """Value of an attribute of an HTML tag without its quotes; null if the tag does not have it."""
    names, values = (F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(i)) for i in (1, 2))
    place = F.array_position(F.transform(names, F.lower), F.lit(name)).cast("int")
    value = F.regexp_replace(F.get(values, place - 1), r"""(?s)^(["'])(.*)\1$""", "$2")
    return F.trim(F.replace(value, F.lit("&amp;"), F.lit("&")), F.lit(" \t\r\n\f"))


def resolve(address: Column, base: Column) -> Column:
    """The absolute URL that ``address`` means on a page at ``base``; null if it has no host, as ``mailto:``."""
    scheme, host, path = (F.regexp_extract(base, r"(?s)^([^:/?#]+:)(//[^/?#]*)([^?#]*)", i) for i in (1, 2, 3))
    own = F.regexp_extract(address, r"(?s)^[^?#]*", 0)
    rest = F.substr(address, F.length(own) + 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)?", 1))
    full = F.when(own == "", path).when(F.startswith(own, F.lit("/")), own).otherwise(F.concat(folder, own))
    # "." stays in its folder and ".." leaves it; at the end of a path they name the folder itself.
    parts = F.split(F.regexp_replace(full, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    clean = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return (
        F.when(F.regexp_like(address, F.lit("(?i)^[a-z][a-z0-9+.-]*://")), address)
        .when(F.regexp_like(address, F.lit("(?i)^[a-z][a-z0-9+.-]*:")) | (host == ""), None)
        .when(F.startswith(address, F.lit("//")), F.concat(scheme, address))
        .otherwise(F.concat(scheme, host, clean, rest))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """Links ``(source, target)`` from pages to the address that their HTML names as theirs.

    That is a canonical link or a refresh. Attributes may stand in any order, and
    relative addresses start from the page's ``base`` or else its URL. Tags inside
    comments and scripts do not count.
    """
    tags = F.regexp_extract_all("html", F.lit(_TAGS), F.lit(1))

    def telling(tags: Column) -> Column:
        base = F.get(F.filter(tags, lambda tag: F.regexp_like(tag, F.lit("(?i)^<base"))), F.lit(0))
        named = F.filter(tags, lambda tag: F.regexp_like(tag, F.lit("(?is)^<(link.*canonical|meta.*refresh)")))
        return F.transform(named, lambda tag: F.struct(tag.alias("tag"), base.alias("base")))

    found = pages.select(F.col("url").alias("source"), F.explode(F.element_at(F.transform(F.array(tags), telling), 1)).alias("found"))
    tag, base = F.col("found.tag"), F.col("found.base")
    canonical = F.when(F.array_contains(F.split(F.lower(_attribute(tag, "rel")), r"\s+"), "canonical"), _attribute(tag, "href"))
    content = F.when(F.lower(_attribute(tag, "http-equiv")) == "refresh", _attribute(tag, "content"))
    refresh = F.concat(*(F.regexp_extract(content, _REFRESH, i) for i in (2, 3)))
    address = F.when(F.regexp_like(tag, F.lit("(?i)^<link")), canonical).otherwise(refresh)
    start = F.coalesce(resolve(_attribute(base, "href"), F.col("source")), F.col("source"))
    return found.select("source", resolve(address, start).alias("target")).where("target IS NOT NULL AND target <> source")


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id, url`` and ``links`` has ``source, target``, URLs of which
    one redirects to the other or names it as canonical. A page's own rule decides, the
    longest that fits. A page without one is blocked if any address that it is linked
    with, over any number of links and in either direction, is blocked by a rule, and
    allowed otherwise; so an explicit allow always holds, and only for its own page.

    Returns ``page_id, host, path, rule, verdict``, one row per row of ``pages``. A null
    URL has an empty host and path. Addresses are compared by a 64-bit hash.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("node", F.xxhash64("host", "path"))
    ends = links.where("source IS NOT NULL AND target IS NOT NULL").select(
        *(F.struct(*(c.alias(n) for c, n in zip(host_and_path(F.col(end)), ("host", "path")))).alias(end) for end in ("source", "target"))
    )
    edges = ends.select(F.xxhash64("source.host", "source.path").alias("a"), F.xxhash64("target.host", "target.path").alias("b"))
    linked = ends.select(F.explode(F.array("source", "target")).alias("end")).select("end.host", "end.path")

    addresses = placed.select("host", "path").unionByName(linked).distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    table = _rule_table(pages.sparkSession, rules)
    fitting = addresses.withColumn("rule_host", F.explode(suffixes)).join(table, "rule_host")
    best = fitting.where(F.startswith("path", "rule_path")).groupBy("host", "path").agg(F.max("rank").alias("rank"))
    ruled = best.join(table, "rank").select(F.xxhash64("host", "path").alias("node"), "rule", "allow")
    ruled = store(ruled, "ruled")

    groups = connected_components(edges)
    bad = groups.join(ruled.where("NOT allow"), "node").select("component").distinct()
    tainted = store(groups.join(bad, "component").select("node", F.lit(True).alias("tainted")), "tainted")
    allowed = F.coalesce("allow", F.col("tainted").isNull())
    return placed.join(ruled, "node", "left").join(tainted, "node", "left").select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict")
    )
