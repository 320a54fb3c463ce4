"""Bring tool calls and their results together as canonical JSON messages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import store

#: Types of JSON Schema, as patterns for Spark's names of what a value is.
TYPES = {
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
    "null": "VOID",
}
_SCHEMA = "struct<properties: map<string, struct<type: variant, enum: array<variant>>>, required: array<string>, additionalProperties: variant>"


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``: how many calls have to come before each.

    ``parent_id`` names the call whose result a call builds on. One whose parent is
    null or unknown is step 0, and every other comes after its parent, so ordering by
    step is a topological order; calls on a cycle, or behind one, have no step. Each
    round looks twice as far ahead, so a chain of n calls takes about log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id")).distinct().withColumn("known", F.lit(True))
    links = calls.groupBy("conv_id", "call_id").agg(F.min("parent_id").alias("parent_id"))
    links = links.join(known, ["conv_id", "parent_id"], "left")
    ahead = F.when(F.col("known"), F.col("parent_id"))
    now = store(links.select("conv_id", "call_id", ahead.alias("ahead"), F.when(ahead.isNull(), 0).otherwise(1).cast("long").alias("step")), "steps")
    total, reach = now.count(), 1
    while reach <= total and not now.where("ahead IS NOT NULL").isEmpty():
        further = now.select("conv_id", F.col("call_id").alias("ahead"), F.col("ahead").alias("next"), F.col("step").alias("more"))
        moved = now.where("ahead IS NOT NULL").join(further, ["conv_id", "ahead"])
        moved = moved.select("conv_id", "call_id", F.col("next").alias("ahead"), (F.col("step") + F.col("more")).alias("step"))
        now, reach = store(now.where("ahead IS NULL").unionByName(moved), "steps"), 2 * reach
    return now.select("conv_id", "call_id", F.when(F.col("ahead").isNull(), F.col("step")).alias("step"))


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with the JSON text ``arguments`` under a JSON Schema text, as an array of texts.

    Required names have to be there, and values have to be of a type and among the values
    (``enum``) that the schema gives; names that it does not mention may hold anything,
    unless ``additionalProperties`` is false. What a schema says of the inside of objects
    and arrays, of patterns and of ranges is not checked. Null, text that is not a JSON
    object and an object with a repeated name are ``not an object``.
    """
    given, wanted = F.from_json(arguments, "map<string, variant>"), F.from_json(schema, _SCHEMA)
    missing = F.transform(
        F.filter(wanted["required"], lambda name: ~F.map_contains_key(given, name)), lambda name: F.concat(F.lit("missing: "), name)
    )

    def wrong(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        named = wanted["properties"][entry["key"]]["type"]
        expected = F.coalesce(F.try_variant_get(named, "$", "array<string>"), F.array(F.try_variant_get(named, "$", "string")))
        fits = [F.array_contains(expected, name) & F.regexp_like(kind, F.lit(f"^(?:{pattern})$")) for name, pattern in TYPES.items()]
        known = F.arrays_overlap(expected, F.array(*map(F.lit, TYPES)))
        return F.coalesce(known, F.lit(False)) & ~reduce(or_, fits)

    def unlisted(entry: Column) -> Column:
        listed = wanted["properties"][entry["key"]]["enum"]
        return ~F.coalesce(F.exists(listed, lambda value: F.to_json(value) == F.to_json(entry["value"])), F.lit(True))

    def unexpected(entry: Column) -> Column:
        closed = F.try_variant_get(wanted["additionalProperties"], "$", "boolean") == F.lit(False)
        mentioned = F.coalesce(F.map_contains_key(wanted["properties"], entry["key"]), F.lit(False))
        return F.coalesce(closed, F.lit(False)) & ~mentioned

    def named(label: str, test) -> Column:
        found = F.transform(F.filter(F.map_entries(given), test), lambda entry: F.concat(F.lit(label), entry["key"]))
        return F.coalesce(found, none)

    none = F.array().cast("array<string>")
    found = F.array_sort(F.concat(
        F.coalesce(missing, none), named("wrong type: ", wrong), named("not a listed value: ", unlisted), named("unexpected: ", unexpected)
    ))
    return F.when(given.isNull() | F.try_parse_json(arguments).isNull(), F.array(F.lit("not an object"))).otherwise(found)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its result, its place in the order and a canonical JSON message.

    Takes calls ``conv_id, call_id, parent_id, turn, name, arguments``, results
    ``conv_id, call_id, turn, content`` and tools ``name, schema``, one row each.
    Returns ``conv_id, call_id, step, turn, name, status, errors, message``; order a
    conversation by ``step, turn, call_id``. Of several calls or results with one id,
    the latest counts. ``status`` is the first that applies of ``no call`` (a result
    without one), ``cycle``, ``unknown tool``, ``invalid arguments``, ``no result``, ``ok``.
    In ``message`` keys are sorted at every level and numbers are in their shortest form.
    Rows without a ``conv_id`` or ``call_id`` cannot be linked and are left out.
    """
    key = ["conv_id", "call_id"]
    calls, results = (x.dropna(subset=key) for x in (calls, results))
    call = F.struct("turn", "name", "arguments", "parent_id")
    calls = store(calls.groupBy(*key).agg(F.max(call).alias("call")).select(*key, "call.*"), "calls")
    latest = results.groupBy(*key).agg(F.max(F.struct("turn", "content")).alias("result")).select(*key, "result")
    rows = calls.join(steps(calls), key).join(latest, key, "full").join(tools.dropDuplicates(["name"]), "name", "left")

    rows = rows.withColumn("errors", F.when(F.col("schema").isNotNull(), argument_errors(F.col("arguments"), F.col("schema"))))
    status = (
        F.when(F.col("name").isNull() & F.col("turn").isNull(), "no call")
        .when(F.col("step").isNull(), "cycle")
        .when(F.col("schema").isNull(), "unknown tool")
        .when(F.size("errors") > 0, "invalid arguments")
        .when(F.col("result").isNull(), "no result")
        .otherwise("ok")
    )
    message = F.to_json(
        F.struct(
            F.try_parse_json("arguments").alias("arguments"),
            F.col("call_id").alias("id"),
            F.col("name"),
            F.col("result.content").alias("result"),
        )
    )
    turn = F.coalesce("turn", "result.turn")
    return rows.select(*key, "step", turn.alias("turn"), "name", status.alias("status"), "errors", message.alias("message"))
