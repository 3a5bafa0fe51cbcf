"""Tool calls of chats linked to their results, put in order, checked and written as canonical JSON.

Calls and results are joined on conversation and call id, wherever the messages stand; where a chat
uses an id again, its first call gets the first result and so on.  All other messages are kept.  A call may
use the result of another one; its level is the number of calls that must come before it, so level
and position give an order in which every call follows what it depends on.  Arguments are checked
against the tools' parameters and written with sorted keys and without needless blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle

CALLS = "array<struct<id: string, name: string, arguments: string, after: string>>"

# How a parameter's declared type reads in the types of JSON values.
TYPE_NAMES = {"string": "STRING", "integer": "BIGINT", "number": "DECIMAL", "boolean": "BOOLEAN", "array": "ARRAY",
              "object": "OBJECT"}


def _levels(calls: DataFrame) -> DataFrame:
    """``conversation_id, call, level``: links to earlier calls are followed in doubling steps.

    ``level`` is NULL for calls that depend on each other in a circle.
    """
    key = ["conversation_id", "call"]
    known = calls.select("conversation_id", F.col("call").alias("after"))
    state = settle(calls.join(known, ["conversation_id", "after"], "left_semi").select(*key, "after", F.lit(1).alias("steps"))
                   .unionByName(calls.join(known, ["conversation_id", "after"], "left_anti")
                                .select(*key, F.lit(None).cast("long").alias("after"), F.lit(0).alias("steps"))))
    left, total = state.where("after is not null").count(), 1
    limit = state.count()
    while left and total <= limit:
        ahead = state.select("conversation_id", F.col("call").alias("after"), F.col("after").alias("next"),
                             F.col("steps").alias("more"))
        linked = state.where("after is not null").join(ahead, ["conversation_id", "after"])
        state = settle(linked.select(*key, F.col("next").alias("after"), (F.col("steps") + F.col("more")).alias("steps"))
                       .unionByName(state.where("after is null")))
        left, total = state.where("after is not null").count(), total * 2
    return state.select(*key, F.when(F.col("after").isNull(), F.col("steps")).alias("level"))


def _argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conversation_id, call, errors`` for calls whose arguments break their tool's schema."""
    key = ["conversation_id", "call"]
    kinds = F.create_map(*[F.lit(x) for kv in TYPE_NAMES.items() for x in kv])
    wanted = (parameters.where("tool is not null and parameter is not null").groupBy("tool", "parameter")
              .agg(F.min(F.try_element_at(kinds, "type")).alias("kind"), F.max("required").alias("required")))
    tools = wanted.select("tool").distinct().withColumn("known_tool", F.lit(True))
    calls = calls.select(*key, F.col("name").alias("tool"), "arguments").join(tools, "tool", "left")
    unknown = calls.where("known_tool is null").select(*key, F.lit("unknown tool").alias("error"))
    unread = calls.where("known_tool and arguments is null").select(*key, F.lit("arguments are no JSON object").alias("error"))
    readable = calls.where("known_tool and arguments is not null")
    given = readable.lateralJoin(readable.sparkSession.tvf.variant_explode(F.col("arguments").outer())).select(
        *key, "tool", F.col("key").alias("parameter"), F.schema_of_variant("value").alias("found"))
    whole = F.regexp_extract("found", r"^[A-Z]+", 0)
    fits = (whole == F.col("kind")) | ((F.col("kind") == "DECIMAL") & whole.isin("BIGINT", "DOUBLE", "FLOAT"))
    wrong = given.join(wanted, ["tool", "parameter"], "left").select(*key, F.when(
        F.col("required").isNull(), F.concat(F.lit("unknown parameter "), "parameter")).when(
        ~fits, F.concat(F.lit("wrong type of "), "parameter")).alias("error")).where("error is not null")
    due = readable.select(*key, "tool").join(wanted.where("required"), "tool")
    missing = due.join(given.select(*key, "parameter"), [*key, "parameter"], "left_anti").select(
        *key, F.concat(F.lit("missing parameter "), "parameter").alias("error"))
    return (unknown.unionByName(unread).unionByName(wrong).unionByName(missing)
            .groupBy(*key).agg(F.sort_array(F.collect_set("error")).alias("errors")))


def _with_dependencies(made: DataFrame) -> DataFrame:
    """``made`` with ``after``, the call that each one uses: the last earlier call of that id, else the first."""
    place = ["conversation_id", "position", "i", "call"]
    named = (made.select(*place, F.col("c.id").alias("id"), F.lit(1).alias("defines"))
             .unionByName(made.where("c.after is not null").select(*place, F.col("c.after").alias("id"), F.lit(0).alias("defines"))))
    order = Window.partitionBy("conversation_id", "id").orderBy("position", "i", "defines", "call")
    defined = F.when(F.col("defines") == 1, F.col("call"))
    earlier = F.last(defined, True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first(defined, True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    used = named.withColumn("after", F.coalesce(earlier, first)).where("defines = 0").select("call", "after")
    return made.join(used, "call", "left")


def linked_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """The tool calls of ``messages`` with their results, order and errors, and all other messages.

    ``messages (conversation_id, position, content, tool_calls, tool_call_id)`` hold calls in
    ``tool_calls`` (type :data:`CALLS`; ``after`` names a call whose result this one uses) and
    results as messages with a ``tool_call_id``; a ``role`` is taken over where there is one.
    ``parameters (tool, parameter, type, required)`` describes the tools with JSON type names.

    Returns ``kind, conversation_id, call_id, name, level, position, arguments`` (canonical JSON),
    ``result, errors`` (sorted, empty if all is well) and ``line``, the whole as canonical JSON.
    ``kind`` is ``call``; ``result`` for a result without a call, which is an error; or ``message``
    for any other text, also one that comes with calls.  ``position`` gives the order of a chat.
    The n-th call of an id belongs to its n-th result.  A missing result, an unknown dependency and
    a circle are errors, as are arguments that break the schema.  Calls without conversation or id
    cannot be linked and are left out.  Other columns are ignored; an empty table gives an empty
    result.
    """
    key, same_id = ["conversation_id", "call"], ["conversation_id", "call_id", "nth"]
    role = F.col("role") if "role" in messages.columns else F.lit(None)
    messages = messages.select("conversation_id", "position", "content", F.col("tool_calls").cast(CALLS).alias("tool_calls"),
                               "tool_call_id", role.cast("string").alias("role"))
    made = settle(messages.select("conversation_id", "position", F.posexplode("tool_calls").alias("i", "c"))
                  .where("conversation_id is not null and c.id is not null").withColumn("call", F.monotonically_increasing_id()))
    parsed = F.try_parse_json("c.arguments")
    shape = F.schema_of_variant(parsed).startswith("OBJECT")
    nth_call = F.row_number().over(Window.partitionBy("conversation_id", "c.id").orderBy("position", "i", "c.name", "c.arguments", "call"))
    calls = settle(_with_dependencies(made).select(
        *key, F.col("c.id").alias("call_id"), nth_call.alias("nth"), "c.name", "after", "position",
        (F.col("c.after").isNotNull() & F.col("after").isNull()).alias("after_unknown"),
        F.when(shape, F.to_json(parsed)).alias("json")))
    nth_result = F.row_number().over(Window.partitionBy("conversation_id", "tool_call_id").orderBy("position", "content"))
    results = messages.where("tool_call_id is not null").select(
        "conversation_id", F.col("tool_call_id").alias("call_id"), nth_result.alias("nth"), "position", "role",
        F.coalesce("content", F.lit("")).alias("result"))
    schema_errors = _argument_errors(calls.withColumn("arguments", F.parse_json("json")), parameters)
    joined = (calls.join(results.select(*same_id, "result"), same_id, "left").join(_levels(calls), key, "left")
              .join(schema_errors, key, "left"))
    errors = F.sort_array(F.concat(F.coalesce("errors", F.array().cast("array<string>")), F.array_compact(F.array(
        F.when(F.col("result").isNull(), "no result"),
        F.when(F.col("after_unknown"), "unknown dependency"),
        F.when(F.col("level").isNull(), "circular dependency")))))
    out = joined.select(F.lit("call").alias("kind"), "conversation_id", "call_id", "name", "level", "position",
                        F.col("json").alias("arguments"), "result", errors.alias("errors"))
    # Keys stand in alphabetical order.
    line = F.to_json(F.struct(F.parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    stray = results.join(calls.select(*same_id), same_id, "left_anti").select(
        F.lit("result").alias("kind"), "conversation_id", "call_id", "position", "result", F.array(F.lit("no call")).alias("errors"),
        F.to_json(F.struct(F.col("call_id").alias("id"), "result", "role")).alias("line"))
    plain = (messages.where("tool_call_id is null and (content is not null or coalesce(size(tool_calls), 0) <= 0)")
             .select(F.lit("message").alias("kind"), "conversation_id", "position", F.array().cast("array<string>").alias("errors"),
                     F.to_json(F.struct("content", "role")).alias("line")))
    return (out.withColumn("line", line).unionByName(stray, allowMissingColumns=True)
            .unionByName(plain, allowMissingColumns=True))
