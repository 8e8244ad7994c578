"""Chat transcripts with tool calls as canonical JSON, one line per message.

Calls are joined with their results by identifier, put in an order in which every call comes after those
whose results it needs, and checked against the parameters that their tool declares. Everything is a
DataFrame operation, and a line is a row: a conversation of any length stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.text import stored, with_row_id

#: JSON types and the beginnings of the names that Spark gives them.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
              "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls each call (conv_id, call_id, needs) waits for, one after the other: column depth.

    ``needs`` names the call whose result a call uses. Pointers are doubled, so chains of any length take few
    rounds. A call that waits for itself in the end has depth NULL; an unknown ``needs`` counts as none.
    """
    key = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    state = calls.select(*key, F.col("needs").alias("up")).join(
        known.withColumn("depth", F.lit(1)), ["conv_id", "up"], "left").select(
        *key, F.when(F.col("depth") == 1, F.col("up")).alias("up"), F.coalesce("depth", F.lit(0)).alias("depth"))
    state = stored(state, "call-depths")
    reach, total = 1, state.count()
    while reach <= total and not state.filter("up IS NOT NULL").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"))
        state = stored(state.join(above, ["conv_id", "up"], "left").select(
            *key, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "call-depths")
        reach *= 2
    return state.select(*key, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (VARIANT) by its tool's parameters.

    ``parameters`` is an array of (name, type, required), NULL for an unknown tool.
    """
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    types = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def wrong(p: Column) -> Column:
        value = given[p["name"]]
        return (F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["name"]))
                .when(value.isNotNull() & ~F.array_contains(F.split(types[p["type"]], "[|]"), kind(value)),
                      F.concat(F.lit("type of "), p["name"])))

    extra = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))
    errors = F.concat(F.filter(F.transform(parameters, wrong), lambda e: e.isNotNull()),
                      F.transform(F.array_sort(extra), lambda name: F.concat(F.lit("unknown "), name)))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(errors))


def _json(**fields: Column) -> Column:
    """Canonical JSON of an object: names in order, no blanks, NULL fields left out."""
    return F.to_json(F.struct(*(fields[name].alias(name) for name in sorted(fields))))


def chat_lines(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Transcript lines of conversations with tool calls.

    ``messages``: conv_id, turn, role, text. ``calls``: conv_id, turn, call_id, needs, tool, arguments (JSON
    text). ``results``: conv_id, call_id, content. ``tools``: tool, parameters (array of name, type, required),
    a table of fixed size. Returns conv_id, turn, depth, call_id, kind (message, call or result), errors and
    json. Lines of a conversation are in order by turn, depth, call_id and kind.

    Every message, call and result has its line. Of calls with one identifier in a conversation the first is
    linked, and so is the first of several results; the others have the error "repeated identifier", and those
    whose conv_id or call_id is NULL "no identifier". A call without a result and a result without a call have
    an error that says so. Calls in a circle come last in their turn (depth NULL) with an error.
    """
    key = ["conv_id", "call_id"]
    calls = with_row_id(calls.select(*key, "turn", "tool", "arguments", "needs"), "tool-calls", "_row")
    results = with_row_id(results.select(*key, "content"), "tool-results", "_row")
    first = lambda df, *cols: df.filter("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(
        F.min(F.struct(*cols, "_row")).alias("first")).select(*key, "first.*")
    linked_calls = stored(first(calls, "turn", "tool", "arguments", "needs"), "tool-calls-linked")
    answers = stored(first(results, "content"), "tool-results-linked")
    depths = stored(call_depths(linked_calls), "tool-depths")
    texts = lambda *errors: F.filter(F.array(*errors), lambda e: e.isNotNull())
    unlinked = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no identifier").otherwise(
        "repeated identifier")
    known = F.broadcast(tools.dropDuplicates(["tool"]))
    parsed = F.try_parse_json("arguments")
    wrong = argument_errors(parsed, F.col("parameters"))
    circle = F.when(F.col("depth").isNull(), "waits for itself")
    call = _json(arguments=F.coalesce(parsed, F.col("arguments").cast("variant")), id=F.col("call_id"), name=F.col("tool"),
                 role=F.lit("tool_call"))
    result = _json(content=F.col("content"), id=F.col("call_id"), role=F.lit("tool_result"))
    line = lambda df, kind, errors, json: df.select(
        "conv_id", "turn", "depth", "call_id", F.lit(kind).alias("kind"), errors.alias("errors"), json.alias("json"))

    linked = (linked_calls.drop("_row").withColumn("called", F.lit(True))
              .join(answers.drop("_row").withColumn("answered", F.lit(True)), key, "full")
              .join(depths, key, "left").join(known, "tool", "left"))
    errors = F.when(F.col("called").isNull(), F.array(F.lit("result without a call"))).otherwise(
        F.concat(wrong, texts(F.when(F.col("answered").isNull(), "no result"), circle)))
    lines = F.array(F.when(F.col("called"), F.struct(F.lit("call").alias("kind"), call.alias("json"))),
                    F.when(F.col("answered"), F.struct(F.lit("result").alias("kind"), result.alias("json"))))
    tool_lines = (linked.select("conv_id", "turn", "depth", "call_id", errors.alias("errors"),
                                F.explode(lines).alias("line")).filter("line IS NOT NULL")
                  .select("conv_id", "turn", "depth", "call_id", "line.kind", "errors", "line.json"))

    # The others come after the call that they need, or with the call that they answer.
    needed = depths.select("conv_id", F.col("call_id").alias("needs"), F.col("depth").alias("above"),
                           F.lit(True).alias("waits"))
    other_calls = (calls.join(linked_calls.select("_row"), "_row", "left_anti").join(needed, ["conv_id", "needs"], "left")
                   .withColumn("depth", F.when(F.col("waits"), F.col("above") + 1).otherwise(0))
                   .join(known, "tool", "left"))
    places = linked_calls.select(*key, "turn").join(depths, key)
    other_results = results.join(answers.select("_row"), "_row", "left_anti").join(places, key, "left")
    others = line(other_calls, "call", F.concat(wrong, texts(unlinked, circle)), call).unionByName(
        line(other_results, "result", texts(unlinked), result))

    none = lambda kind: F.lit(None).cast(kind)
    plain = messages.select(
        "conv_id", "turn", F.lit(-1).alias("depth"), none("string").alias("call_id"),
        F.lit("message").alias("kind"), F.array().cast("array<string>").alias("errors"),
        _json(content=F.col("text"), role=F.col("role")).alias("json"))
    return plain.unionByName(others).unionByName(tool_lines)
