"""Tool calls of chats: linked to their results, ordered, checked and written as canonical JSON.

Everything is DataFrame operations on variants, so no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.indexing import with_row_index
from farebox.session import stored


def call_depths(calls: DataFrame) -> DataFrame:
    """``conversation``, ``call_id`` and ``depth``: how many calls have to come before, one after another.

    ``after`` names the calls whose results a call uses, one as text or several as an array.  A call comes after the longest chain
    before it.  Calls on or behind a circle have a null depth.  A call that is not there is not waited for.

    First every call that waits for one other looks past it, twice as far with each round, up to the call that begins its chain.  So a chain of n calls takes
    log n rounds.  Then those that wait for several are placed, as soon as all of these are.  That takes a round for each
    such call on the longest way.
    """
    key = ["conversation", "call_id"]
    ids = stored(calls.filter("call_id IS NOT NULL").select(*key).distinct())
    after = F.array("after") if isinstance(calls.schema["after"].dataType, T.StringType) else F.col("after")
    named = calls.select(*key, F.explode(after).alias("after")).distinct()
    links = stored(named.join(ids.withColumnRenamed("call_id", "after"), ["conversation", "after"], "left_semi"))
    waits = links.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("after").alias("after"))
    # head: the call that a chain has been followed to; open: it may go on behind that.
    one = F.coalesce(F.col("n") == 1, F.lit(False))
    nodes = stored(ids.join(waits, key, "left").select(
        *key, F.when(one, F.col("after")).otherwise(F.col("call_id")).alias("head"), one.cast("long").alias("hops"), one.alias("open"), F.col("n").isNull().alias("free")))
    waiting, before = nodes.filter("open").count(), None
    while waiting and waiting != before:
        further = nodes.select("conversation", F.col("call_id").alias("head"), F.col("head").alias("next"), F.col("hops").alias("more"), F.col("open").alias("goes_on"))
        nodes = stored(nodes.join(further, ["conversation", "head"], "left").select(
            *key, F.coalesce("next", "head").alias("head"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.coalesce("goes_on", F.lit(False)).alias("open"), "free"))
        waiting, before = nodes.filter("open").count(), waiting

    free = nodes.filter("free").select("conversation", F.col("call_id").alias("head"), F.lit(0).cast("long").alias("depth"))
    several = links.join(waits.filter("n > 1").select(*key), key, "left_semi").withColumnRenamed("call_id", "waiting")
    several = stored(several.join(nodes.withColumnRenamed("call_id", "after"), ["conversation", "after"]).select("conversation", "waiting", "head", "hops", "open"))
    placed, count, before = free, 0, None
    while count != before and not several.isEmpty():
        ready = several.join(placed, ["conversation", "head"], "left").groupBy("conversation", F.col("waiting").alias("head")).agg(
            F.max(F.col("depth") + F.col("hops") + 1).alias("depth"), F.count_if(F.col("open") | F.col("depth").isNull()).alias("_missing"))
        ready = stored(ready.filter("_missing = 0").drop("_missing"))
        placed, count, before = free.unionByName(ready), ready.count(), count
    return nodes.join(placed, ["conversation", "head"], "left").select(*key, F.when(~F.col("open"), F.col("depth") + F.col("hops")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result that no call has asked for.

    ``calls`` have ``conversation``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON) and ``after`` (see :func:`call_depths`);
    ``results`` have ``conversation``, ``turn``, ``call_id`` and ``content``; ``tools`` have ``name`` and
    ``parameters``, an array of ``name``, ``type`` (as of a variant's schema) and ``required``.

    ``position`` is the call's place in its conversation, gapless from 0, in an order that puts
    calls after those whose results they use, and else goes by turn and id.  ``problems`` lists what is wrong:
    ``no_result``, ``no_call``, ``circular``, ``unknown_tool``, ``invalid_json``, ``not_an_object``,
    and ``missing:``, ``unexpected:`` or ``wrong_type:`` with a parameter.  ``record`` is JSON with the keys
    of every object sorted, so equal calls are equal texts.  Of several results for a call the first by turn counts.
    Repeated calls are repeated rows; null ids link with nothing.  A tool that is listed more than once counts once, by its smallest list of parameters.
    """
    key = ["conversation", "call_id"]
    first = results.groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"))
    depths = call_depths(calls)
    linked = calls.select("conversation", "turn", "call_id", "name", "arguments").join(first, key, "left").join(depths, key, "left")
    asked = calls.select(*key).distinct()
    alone = first.join(asked, key, "left_anti").select(*key, "result")
    linked = linked.withColumn("is_call", F.lit(True)).unionByName(alone.withColumn("is_call", F.lit(False)), allowMissingColumns=True)
    linked = linked.join(tools.groupBy("name").agg(F.min("parameters").alias("parameters")), "name", "left")

    parsed = linked.withColumn("value", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("kind", F.schema_of_variant("value"))
    is_object = F.col("kind").startswith("OBJECT")
    parsed = parsed.withColumn("given", F.when(is_object, F.col("value").cast("map<string,variant>")))
    names = F.transform("parameters", lambda p: p["name"])
    missing = F.filter("parameters", lambda p: p["required"] & ~F.map_contains_key("given", p["name"]))
    typed = F.filter("parameters", lambda p: F.map_contains_key("given", p["name"]) & (F.schema_of_variant(F.col("given")[p["name"]]) != p["type"]))
    label = lambda prefix, values: F.transform(values, lambda v: F.concat(F.lit(prefix), v))
    one = lambda condition, text: F.when(condition, F.array(F.lit(text)))
    is_call = F.col("is_call")
    problems = [
        one(~is_call, "no_call"),
        one(is_call & F.col("result").isNull(), "no_result"),
        one(is_call & F.col("call_id").isNotNull() & F.col("conversation").isNotNull() & F.col("depth").isNull(), "circular"),
        one(is_call & F.col("parameters").isNull(), "unknown_tool"),
        one(is_call & F.col("value").isNull(), "invalid_json"),
        one(is_call & F.col("value").isNotNull() & ~is_object, "not_an_object"),
        label("missing:", F.transform(missing, lambda p: p["name"])),
        label("unexpected:", F.array_sort(F.array_except(F.map_keys("given"), names))),
        label("wrong_type:", F.transform(typed, lambda p: p["name"])),
    ]
    checked = parsed.withColumn("problems", F.flatten(F.array(*[F.coalesce(p, F.array().cast("array<string>")) for p in problems])))
    # The fields stand in alphabetical order, as a variant's keys do.
    record = F.to_json(F.struct(
        F.coalesce(F.to_json("value"), F.to_json(F.struct(F.col("arguments").alias("text")))).alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")))
    ready = checked.select(
        "conversation", "call_id", "name", "turn", "depth", "problems", F.when(is_call, F.to_json(F.parse_json(record))).alias("record"),
        F.struct("conversation", F.col("depth").isNull().alias("late"), "depth", "turn", "call_id").alias("_order"))
    placed = with_row_index(ready, "_order", "_place")
    start = placed.groupBy("conversation").agg(F.min("_place").alias("_first")).withColumnRenamed("conversation", "_conversation")
    return placed.join(start, F.col("conversation").eqNullSafe(F.col("_conversation"))).select(
        "conversation", "call_id", "name", "turn", "depth", (F.col("_place") - F.col("_first")).alias("position"), "problems", "record")
