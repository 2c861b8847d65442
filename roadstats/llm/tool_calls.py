"""Tool calls of conversations: linked to results, ordered, checked and written as canonical JSON.

Everything is a join, an aggregate or a built-in function.  Calls find their
results by a hash join on their identifier.  A call may use the result of an
earlier one; its level, one more than that of the call it uses, gives an order in
which every call follows what it depends on.  Levels are found by doubling: each
round looks twice as far back, so a chain of a million calls takes 20 rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

# JSON types of a schema, and the stored types that are allowed for each.
_FITS = """CASE wanted WHEN 'string' THEN found = 'STRING' WHEN 'boolean' THEN found = 'BOOLEAN' WHEN 'integer' THEN found = 'BIGINT'
    WHEN 'number' THEN found = 'BIGINT' OR found LIKE 'DECIMAL%' OR found = 'DOUBLE' WHEN 'array' THEN found LIKE 'ARRAY%'
    WHEN 'object' THEN found LIKE 'OBJECT%' ELSE true END"""


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of every call that has an id: 0 if it uses no known call, null if it waits for itself."""
    known = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min("uses").alias("uses"))
    ids = known.select("conv_id", F.col("call_id").alias("uses"), F.lit(True).alias("there"))
    state = stage(known.join(ids, ["conv_id", "uses"], "left").select(
        "conv_id", "call_id", F.when(F.col("there"), F.col("uses")).alias("back"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("level")), "levels")
    reach, rows = 1, state.count()
    while reach <= rows and not state.where("back IS NOT NULL").isEmpty():
        earlier = state.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("level").alias("more"))
        state = stage(state.join(earlier, ["conv_id", "back"], "left").select(
            "conv_id", "call_id", F.col("further").alias("back"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "levels")
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, sorted by conversation and so that every call follows the one it uses.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (a
    JSON object as text) and ``uses`` (the call whose result it needs, or null);
    ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``;
    ``schemas`` has ``name``, ``argument``, ``type`` (a JSON type) and ``required``.

    Returns ``conv_id``, ``turn``, ``call_id``, ``level``, ``result_turn``,
    ``errors`` and ``record``, the call and its result as JSON with sorted keys
    and no spaces.  Errors name what is wrong: an unknown tool, arguments that
    are no JSON object, missing, unknown or mistyped arguments, no result, a
    result before its call, and calls that wait for each other.

    Of several results the earliest counts.  A call without an id has no result.
    Repeated calls stay, each with the same findings.  Other columns are ignored.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "uses")
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("result"))
    rules = schemas.where("argument IS NOT NULL").groupBy("name").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("argument", F.struct("type", "required"))))).alias("rules"))
    tools = schemas.select("name").distinct().join(rules, "name", "left").withColumn("known", F.lit(True))
    linked = (calls.join(first, ["conv_id", "call_id"], "left").join(call_levels(calls), ["conv_id", "call_id"], "left").join(tools, "name", "left")
              .withColumn("given", F.expr("from_json(arguments, 'map<string,variant>')"))
              .withColumn("rules", F.expr("coalesce(rules, map())")))
    mistyped = _FITS.replace("wanted", "rules[k].type").replace("found", "schema_of_variant(v)")
    errors = f"""array_compact(concat(
        array(CASE WHEN known IS NULL THEN 'unknown tool' END,
              CASE WHEN given IS NULL THEN 'arguments are no JSON object' END,
              CASE WHEN result IS NULL THEN 'no result' WHEN result.turn < turn THEN 'result before call' END,
              CASE WHEN call_id IS NOT NULL AND conv_id IS NOT NULL AND level IS NULL THEN 'waits for itself' END),
        CASE WHEN known AND given IS NOT NULL THEN concat(
            transform(array_sort(filter(map_keys(rules), k -> rules[k].required AND NOT map_contains_key(given, k))), k -> concat('missing: ', k)),
            transform(array_sort(filter(map_keys(given), k -> NOT map_contains_key(rules, k))), k -> concat('unknown: ', k)),
            transform(array_sort(map_keys(map_filter(given, (k, v) -> map_contains_key(rules, k) AND NOT ({mistyped})))), k -> concat('mistyped: ', k)))
        ELSE array() END))"""
    # Parsing into a variant sorts the keys at every depth, and numbers get one spelling.
    record = F.expr("""to_json(parse_json(to_json(named_struct(
        'arguments', try_parse_json(arguments), 'call_id', call_id, 'name', name, 'result', result.content))))""")
    return linked.select("conv_id", "turn", "call_id", "level", F.col("result.turn").alias("result_turn"), F.expr(errors).alias("errors"),
                         record.alias("record")).orderBy("conv_id", "level", "turn", "call_id")
