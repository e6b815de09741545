"""Format tool-use chats: match calls to results, sort and validate them, and emit canonical JSON.

Only Spark's built-in functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.json_schema import Schema, schema_violations
from lakemarts.llm.runtime import materialize

MESSAGE_SCHEMA = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
# A call depends on another call's result by referencing its id in an argument, e.g. "${call_1}".
DEPENDENCY_PATTERN = r"\$\{([^}]+)\}"


def format_tool_chats(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per distinct message, with tool results merged into the calling message.

    ``messages`` follows :data:`MESSAGE_SCHEMA`, and ``tools`` maps tool names to JSON Schemas.
    Calls and results are hash-joined on conversation and call id. Each message's calls are sorted
    topologically: by dependency depth, then by original position. ``json`` has sorted keys, no
    spaces, no null fields and normalised numbers, including in the arguments. Ordering a
    conversation's rows by ``turn`` gives its transcript; they are never collected into a single
    value, so conversation length is unbounded.

    Invalid records are kept, and ``problems`` lists the validation errors per call. If several
    calls or results share an id, the earliest is matched, with ties broken by content. A result
    with no earlier matching call remains a separate message. Duplicate rows are deduplicated and
    counted in ``copies``. All columns are nullable, but matching requires a conversation, turn and
    id. Texts are never truncated, extra columns are ignored, and empty input gives empty output.
    """
    df = messages.select(
        *(F.col(name).cast(dtype) for name, dtype in MESSAGE_SCHEMA.items())
    )
    df = df.withColumn("key", F.unhex(F.md5(F.to_json(F.struct(*MESSAGE_SCHEMA)))))
    calls = df.select(
        "key", "conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")
    )
    calls = materialize(
        calls.select("key", "conv_id", "turn", "place", "call.*").distinct()
    )
    matches = materialize(_match_calls_to_results(df, calls))
    matched_result_keys = matches.select(F.col("result.key").alias("key")).dropna()
    # Deduplication and both joins share a single shuffle of the texts.
    message_aggs = (F.first(name).alias(name) for name in MESSAGE_SCHEMA)
    with_calls = (
        df.groupBy("key")
        .agg(F.count("*").alias("copies"), *message_aggs)
        .join(matched_result_keys, "key", "left_anti")
        .join(_calls_by_message(calls, matches, tools), "key", "left")
    )

    call_errors = F.flatten(F.transform("calls", lambda call: call.problems))
    message_errors = F.array(
        F.when(F.col("role") == "tool", "result without a call"),
        F.when(F.col("role").isNull(), "no role"),
    )
    errors = F.concat(
        F.array_compact(message_errors), F.coalesce(call_errors, F.array())
    )
    calls_json = F.concat(F.lit("["), F.array_join("calls.json", ","), F.lit("]"))
    return with_calls.select(
        "conv_id",
        "turn",
        "role",
        "copies",
        F.coalesce("calls.id", F.array()).alias("call_ids"),
        errors.alias("problems"),
        _json_object(
            content=_json_string("text"),
            role=_json_string("role"),
            tool_call_id=_json_string("tool_call_id"),
            tool_calls=calls_json,
        ).alias("json"),
    )


def _match_calls_to_results(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the earliest ``call`` and earliest ``result`` per conversation and call id.

    ``result`` is null unless it is in a later turn than the call.
    """

    def earliest_per_id(df: DataFrame, alias: str, *fields: str) -> DataFrame:
        grouped = df.dropna(subset=["conv_id", "turn", "id"]).groupBy("conv_id", "id")
        return grouped.agg(F.min(F.struct("turn", "key", *fields)).alias(alias))

    results = messages.filter("role = 'tool'").withColumnRenamed("tool_call_id", "id")
    # Build the hash table on the narrower side. Both sides are unique on the join key.
    joined = (
        earliest_per_id(calls, "call", "place")
        .hint("shuffle_hash")
        .join(earliest_per_id(results, "result", "text"), ["conv_id", "id"], "left")
    )
    return joined.withColumn(
        "result", F.when(F.expr("result.turn > call.turn"), F.col("result"))
    )


def _calls_by_message(
    calls: DataFrame, matches: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Collect each message's calls (``id``, ``json``, ``problems``) in topological order."""
    dep_ids = F.regexp_extract_all(
        F.coalesce("arguments", F.lit("")), F.lit(DEPENDENCY_PATTERN)
    )
    calls = calls.withColumn("needs", F.array_distinct(dep_ids))
    unmet_deps = (
        calls.select("key", "place", "conv_id", "turn", F.explode("needs").alias("id"))
        .join(matches, ["conv_id", "id"], "left")
        .filter("call IS NULL OR call.turn > turn")
        .groupBy("key")
        .agg(F.collect_set("place").alias("unmet"))
    )

    is_first = F.expr("call.key = key AND call.place = place")
    has_result = F.coalesce(is_first & F.col("result").isNotNull(), F.lit(False))
    parsed = F.col("parsed")
    match_error = (
        F.when(F.col("id").isNull(), "no id")
        .when(~is_first, "repeated id")
        .when(~has_result, "no result")
    )
    schema_errors = (
        F.when(F.col("name") == name, schema_violations(parsed, tools[name]))
        for name in tools
    )
    errors = F.concat(
        F.array(match_error, F.when(parsed.isNull(), "malformed arguments")),
        F.coalesce(*schema_errors, F.array(F.lit("unknown tool"))),
    )
    call_struct = F.struct(
        "place",
        "id",
        "needs",
        errors.alias("problems"),
        _json_object(
            arguments=F.coalesce(F.to_json(parsed), _json_string("arguments")),
            id=_json_string("id"),
            name=_json_string("name"),
            result=F.when(
                has_result, F.coalesce(_json_string("result.text"), F.lit('""'))
            ),
        ).alias("json"),
    )
    # collect_list is bounded here because each message's calls came from a single input row.
    message_calls = (
        calls.join(matches, ["conv_id", "id"], "left")
        .withColumn("parsed", F.try_parse_json(F.coalesce("arguments", F.lit("{}"))))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(call_struct)).alias("calls"))
    )
    sorted_calls = _topological_sort("calls", "unmet").alias("calls")
    return message_calls.join(unmet_deps, "key", "left").select("key", sorted_calls)


def _topological_sort(calls_col: str, unmet_col: str) -> Column:
    """Sort calls with Kahn's algorithm. Calls blocked by a cycle are flagged and placed last."""

    def move_ready_calls(state: Column, _: Column) -> Column:
        pending = state.waiting
        pending_ids = F.array_compact(state.waiting.id)
        ready = F.filter(
            pending, lambda call: ~F.arrays_overlap(call.needs, pending_ids)
        )
        blocked = F.array_except(pending, ready)
        return F.struct(
            F.concat(state.done, ready).alias("done"), blocked.alias("waiting")
        )

    def with_errors(calls: Column, *extra_errors: str) -> Column:
        def annotate_call(call: Column) -> Column:
            dep_error = F.when(
                F.array_contains(unmet_col, call.place), "unknown dependency"
            )
            errors = F.array_compact(
                F.concat(call.problems, F.array(dep_error, *map(F.lit, extra_errors)))
            )
            prefixed = F.transform(
                errors, lambda error: F.concat_ws(": ", call.id, error)
            )
            return F.struct(
                call.id.alias("id"), call.json.alias("json"), prefixed.alias("problems")
            )

        return F.transform(calls, annotate_call)

    initial_state = F.struct(
        F.slice(calls_col, 1, 0).alias("done"), F.col(calls_col).alias("waiting")
    )
    return F.aggregate(
        calls_col,
        initial_state,
        move_ready_calls,
        lambda state: F.concat(
            with_errors(state.done), with_errors(state.waiting, "cyclic dependency")
        ),
    )


def _json_string(col_name: str) -> Column:
    return F.to_json(F.col(col_name).cast("variant"))


def _json_object(**values: Column) -> Column:
    """Build a JSON object from JSON-encoded values, sorting keys and omitting nulls."""
    fields = (F.concat(F.lit(f'"{name}":'), values[name]) for name in sorted(values))
    return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
