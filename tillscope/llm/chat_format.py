"""Chats with tool calls as training lines.

Calls and their results arrive as separate records. They are linked by a join on the
conversation and the call's identifier, put in an order in which every call comes after the
calls whose results it uses, checked against the tools' schemas, and written as canonical
JSON: keys sorted, no spaces. There is one line per message, so a conversation of any
length spreads over many tasks; sorted by ``turn``, ``step`` and ``part``, lines make up the chat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tillscope.session import checkpoint_root

#: An argument {"$result": "<call id>"} stands for the result of an earlier call.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
_REFERENCE_TYPE = "OBJECT<`$result`: STRING>"
#: JSON schema types by the types that parsed values have.
_TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "object": "OBJECT", "array": "ARRAY",
          "number": "BIGINT|DECIMAL|DOUBLE"}


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys and no spaces; NULL if ``text`` is not JSON."""
    return F.to_json(F.try_parse_json(text))


def _listed(*checks: Column) -> Column:
    return F.array_compact(F.array(*checks)).cast("array<string>")


def _value_errors(value: Column, rule: dict, name: str) -> Column:
    """How a value breaks its ``rule``, in all its depth. A value that is not there, or that is a
    reference to a result, breaks none."""
    kind = F.schema_of_variant(value)
    found = []
    if "type" in rule:
        found.append(F.when(~kind.rlike(f"^({_TYPES[rule['type']]})"), f"{name} is not of type {rule['type']}"))
    if "enum" in rule:
        found.append(F.when(~F.to_json(value).isin([_quoted(v) for v in rule["enum"]]), f"{name} is not allowed"))
    number = F.try_variant_get(value, "$", "double")
    for bound, beyond in (("minimum", lambda x, b: x < b), ("maximum", lambda x, b: x > b)):
        if bound in rule:
            found.append(F.when(beyond(number, float(rule[bound])), f"{name} is beyond its {bound}"))
    inner = [_listed(*found)]
    if "items" in rule:
        each = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda item: _value_errors(item, rule["items"], f"{name}[]"))
        inner.append(F.coalesce(F.array_distinct(F.flatten(each)), _listed()))
    inner.append(_object_errors(value, rule, f"{name}."))
    return F.when(value.isNotNull() & (kind != _REFERENCE_TYPE), F.concat(*inner)).otherwise(_listed())


def _object_errors(value: Column, schema: dict, prefix: str = "") -> Column:
    """What the properties of an object lack or break; nothing for other values."""
    known, required = schema.get("properties", {}), schema.get("required", [])
    errors = []
    for key in dict.fromkeys([*known, *required]):
        item = F.try_variant_get(value, f"$['{key}']", "variant")
        if key in required:
            errors.append(_listed(F.when(item.isNull(), f"missing {prefix}{key}")))
        if known.get(key):
            errors.append(_value_errors(item, known[key], f"{prefix}{key}"))
    if schema.get("additionalProperties") is False:
        others = F.array_except(F.json_object_keys(F.to_json(value)), F.array(*map(F.lit, known)).cast("array<string>"))
        names = F.array_join(F.transform(F.array_sort(others), lambda key: F.concat(F.lit(prefix), key)), ", ")
        errors.append(_listed(F.when(F.size(others) > 0, F.concat(F.lit("unknown argument "), names))))
    if not errors:
        return _listed()
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.concat(*errors)).otherwise(_listed())


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """What is wrong with a call, as an array of strings. ``tools`` has a JSON schema for each
    tool's arguments, of which types, required and additional properties, enum, minimum and
    maximum are checked, also inside objects and the items of arrays; a reference to a result
    fits any schema, but what stands beside it is checked."""
    value = F.try_parse_json(arguments)
    checks = _listed(F.when(~name.isin(list(tools)) | name.isNull(), "unknown tool"),
                     F.when(~F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False)), "arguments are not an object"))
    by_tool = [F.when(name == tool, _object_errors(value, schema)) for tool, schema in tools.items()]
    return F.concat(checks, F.coalesce(*by_tool, _listed()))


def _quoted(value: object) -> str:
    return f'"{value}"' if isinstance(value, str) else str(value).lower()


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that use no other call's result, else one more
    than the last one they use. Calls that wait for themselves, directly or in a circle, have no step."""
    waits = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE)))).alias("needs"))
    known = calls.select("conv_id", F.col("call_id").alias("needs"))
    edges = waits.join(known, ["conv_id", "needs"]).checkpoint()
    steps = calls.select("conv_id", "call_id").join(edges.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "anti") \
        .withColumn("step", F.lit(0)).checkpoint()
    ready, step = steps, 0
    while not edges.isEmpty():
        step += 1
        done = ready.select("conv_id", F.col("call_id").alias("needs"))
        left = edges.join(done, ["conv_id", "needs"], "anti").checkpoint()
        ready = edges.select("conv_id", "call_id").distinct() \
            .join(left.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "anti") \
            .withColumn("step", F.lit(step)).checkpoint()
        if ready.isEmpty():
            break
        steps, edges = steps.union(ready), left
    return steps


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """(conv_id, turn, step, part, role, line, errors): every message, call and result as a JSON line.

    ``messages`` has conv_id, turn, role and text; ``calls`` conv_id, turn, call_id, name and
    arguments (JSON); ``results`` conv_id, call_id and content. A call's result follows it
    directly. If an identifier occurs twice in a conversation, the earliest call and the
    smallest result count and the line says so in ``errors``. A call without a result and a
    result without a call stay, with an error; so do calls that wait for one another, at the
    end of their turn. Calls and results without an identifier are never linked. NULL texts
    are written as empty ones. Extra columns are left out.
    """
    checkpoint_root(messages.sparkSession)
    identified = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "name", "arguments")).alias("call"), F.count("*").alias("n_calls"))
    first = identified.select("conv_id", "call_id", "call.*", "n_calls").checkpoint()
    answers = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.coalesce("content", F.lit(""))).alias("content"), F.count("*").alias("n_results"))
    linked = first.join(answers, ["conv_id", "call_id"], "full").join(call_steps(first), ["conv_id", "call_id"], "left")
    loose = calls.where("call_id is null").select("conv_id", "call_id", "turn", "name", "arguments", F.lit(1).alias("n_calls"))
    lost = results.where("call_id is null").select("conv_id", "call_id", F.coalesce("content", F.lit("")).alias("content"),
                                                   F.lit(1).alias("n_results"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [linked, loose, lost]) \
        .withColumn("is_call", F.col("n_calls").isNotNull())
    last = F.lit(2 ** 31 - 1)
    call_errors = F.concat(argument_errors(F.col("name"), F.col("arguments"), tools), F.array_compact(F.array(
        F.when(F.col("n_calls") > 1, "repeated identifier"), F.when(F.col("n_results").isNull(), "no result"),
        F.when(F.col("step").isNull() & F.col("call_id").isNotNull(), "waits for itself"))))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.to_json(F.struct(F.col("arguments").alias("text")))))
    call_line = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("call").alias("role")))
    result_line = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    result_errors = F.array_compact(F.array(F.when(F.col("n_results") > 1, "repeated identifier"), F.when(~F.col("is_call"), "no call")))
    part = F.coalesce("call_id", F.lit(""))
    place = [F.col("conv_id"), F.coalesce("turn", last).alias("turn"), F.coalesce(F.col("step") + 1, last).alias("step")]
    events = F.explode(F.array_compact(F.array(
        F.when(F.col("is_call"), F.struct(F.concat(part, F.lit(" 0")).alias("part"), F.lit("call").alias("role"),
                                          call_line.alias("line"), call_errors.alias("errors"))),
        F.when(F.col("n_results").isNotNull(), F.struct(F.concat(part, F.lit(" 1")).alias("part"), F.lit("tool").alias("role"),
                                                        result_line.alias("line"), result_errors.alias("errors"))))))
    said = messages.select(
        "conv_id", F.coalesce("turn", last).alias("turn"), F.lit(0).alias("step"), F.lit("").alias("part"), "role",
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("line"),
        F.array().cast("array<string>").alias("errors"))
    return said.unionByName(every.select(*place, events.alias("event")).select("conv_id", "turn", "step", "event.*"))
