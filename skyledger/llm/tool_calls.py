"""Link tool calls to their results, then order, validate and serialize conversations as JSON.

Only built-in Spark expressions are used. The inputs are three tables::

    turns    conv_id, turn, role, text
    calls    conv_id, turn, call_id, name, arguments (JSON text), depends_on (array of call ids)
    results  conv_id, call_id, content

Links, ordering and parts are computed from ids and hashes, so text is shuffled at most twice: once
to join calls and results to the call lookup, and once to group messages by conversation part.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_values import parse_object
from skyledger.llm.frames import broadcast_if_small, join_group_aggregates
from skyledger.llm.json_schema import to_canonical_json, find_schema_violations
from skyledger.operators.keys import join_null_safe
from skyledger.operators.row_ids import with_positions
from skyledger.session import configure
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize, create_session_temp_folder

# Sentinel steps that sort after all topologically ordered calls within a turn.
_CYCLIC_CALL_STEP = 2**31 - 2
_TEXT_MESSAGE_STEP = 2**31 - 1

_MESSAGE_SORT_COLUMNS = ("lacks_turn", "turn", "step", "call_id", "is_result", "digest")


def link_tool_calls(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Mapping],
    part_messages: int = 256,
) -> DataFrame:
    """Combine turns, tool calls and results into ordered, validated messages.

    Returns ``conv_id``, ``part``, ``position``, ``turn``, ``call_id``, ``message`` (canonical JSON)
    and ``problems``. ``tools`` maps each tool name to the JSON Schema of its arguments.

    A turn's calls precede its text in dependency order, each followed by its result; calls of equal
    depth are ordered by id. Conversations are split into parts of ``part_messages`` messages, and
    no task holds more than one part of a conversation at a time.

    Invalid rows are flagged, not dropped. ``problems`` lists schema violations, ``unknown_tool``,
    ``invalid_arguments`` (the raw text is preserved), ``missing_id``, ``reused_id``,
    ``missing_result``, ``conflicting_results``, ``unknown_dependency``, ``later_dependency``,
    ``cyclic_dependency``, ``orphan_result``, ``missing_role`` and ``missing_turn``.

    Messages without a turn sort last. Null text becomes JSON null, and text is never truncated.
    Identical rows are deduplicated, and remaining ties are broken by hash. Rows with a null
    ``conv_id`` form one conversation. Empty inputs produce no rows, and other columns are ignored.
    """
    scratch = create_session_temp_folder(configure(turns.sparkSession), "tool-calls")
    turns = turns.select("conv_id", "turn", "role", "text")
    calls = calls.select(
        "conv_id", "turn", "call_id", "name", "arguments", "depends_on"
    )
    results = results.select("conv_id", "call_id", "content")
    calls, results = (
        df.withColumn("link", _call_join_key("call_id")) for df in (calls, results)
    )
    call_lookup = materialize(
        _build_call_lookup(calls, results, scratch), scratch
    ).hint("shuffle_hash")

    tables = (turns, calls, results)
    by_conv = reduce(DataFrame.union, [df.select("conv_id") for df in tables]).groupBy(
        "conv_id"
    )
    long_convs = materialize(
        by_conv.count().filter(F.col("count") > part_messages), scratch
    )
    long_convs = broadcast_if_small(long_convs)
    long_conv_tables = [
        join_null_safe(df, long_convs, ["conv_id"], "left_semi") for df in tables
    ]
    overflow_parts = _assign_overflow_parts(
        _build_messages(*long_conv_tables, call_lookup, tools), part_messages, scratch
    )
    messages = _build_messages(*tables, call_lookup, tools).join(
        overflow_parts, ["chat", "digest"], "left"
    )

    content = F.array_sort(
        F.collect_set(F.struct(*_MESSAGE_SORT_COLUMNS, "message", "problems"))
    ).alias("content")
    parts = messages.groupBy("conv_id", F.zeroifnull("part").alias("part"))
    exploded = parts.agg(content).select(
        "conv_id", "part", F.posexplode("content").alias("at", "it")
    )
    position = (F.col("part") * part_messages + F.col("at")).alias("position")
    return exploded.select(
        "conv_id",
        "part",
        position,
        "it.turn",
        "it.call_id",
        "it.message",
        "it.problems",
    )


def serialize_conversations(messages: DataFrame) -> DataFrame:
    """Serialize linked messages as one JSON document per conversation part.

    Returns ``conv_id``, ``part``, ``n_messages``, ``problems`` and ``json``.
    """
    parts = messages.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("position", "message", "problems"))).alias(
            "rows"
        )
    )
    part_json = F.concat(
        F.lit('{"messages":['), F.array_join("rows.message", ","), F.lit("]}")
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_size("rows").alias("n_messages"),
        F.array_sort(F.array_distinct(F.flatten("rows.problems"))).alias("problems"),
        part_json.alias("json"),
    )


def _assign_overflow_parts(
    messages: DataFrame, part_size: int, scratch: Location
) -> DataFrame:
    """Return the ``part`` of each message that overflows its conversation's first part.

    Parts are derived from global row numbers over sorted range partitions.
    """
    keys = messages.select("chat", *_MESSAGE_SORT_COLUMNS).distinct()
    numbered = with_positions(keys, keys.columns, scratch)
    starts = numbered.groupBy("chat").agg(F.min("position").alias("start"))
    parts = join_group_aggregates(numbered, starts, "chat", scratch)
    parts = parts.selectExpr(
        "chat", "digest", f"(position - start) div {part_size:d} AS part"
    )
    return broadcast_if_small(materialize(parts.filter("part > 0"), scratch))


def _row_hash() -> Column:
    """Hash the whole row, treating null as distinct from every other value."""
    return F.xxhash64(F.to_json(F.struct("*"))).alias("digest")


def _call_join_key(id_column: str) -> Column:
    """Build a composite join key, since call ids are unique only within a conversation."""
    return F.when(
        F.col(id_column).isNotNull(),
        F.struct("conv_id", F.col(id_column).alias("call_id")),
    )


def _build_call_lookup(
    calls: DataFrame, results: DataFrame, scratch: Location
) -> DataFrame:
    """Return each call's turn, step and problems, with one row per key to avoid join fan-out."""
    calls = calls.dropna(subset="link").select(
        "link", "turn", "depends_on", _row_hash()
    )
    calls = materialize(calls, scratch)
    has_conflict = F.min("digest") != F.max("digest")
    lookup = calls.groupBy("link").agg(
        F.min("turn").alias("turn"), has_conflict.alias("is_reused")
    )
    result_flags = (
        results.select("link", _row_hash())
        .groupBy("link")
        .agg(has_conflict.alias("conflict"))
    )

    calls = calls.withColumn("conv_id", F.col("link.conv_id"))
    edges = calls.withColumn("needed_id", F.explode("depends_on"))
    edges = edges.select("link", "turn", _call_join_key("needed_id").alias("needed"))
    targets = lookup.selectExpr(
        "link AS needed", "turn AS needed_turn", "true AS is_made"
    )
    edges = materialize(
        join_group_aggregates(edges, targets, "needed", scratch, "left"), scratch
    )
    dependency_flags = edges.groupBy("link").agg(
        F.bool_or(F.col("is_made").isNull()).alias("is_unknown"),
        F.bool_or(F.col("needed_turn") > F.col("turn")).alias("is_later"),
    )
    same_turn_edges = edges.filter(
        F.col("is_made") & F.col("turn").eqNullSafe(F.col("needed_turn"))
    )

    for attributes in (
        result_flags,
        dependency_flags,
        _compute_dependency_depths(same_turn_edges.select("link", "needed"), scratch),
    ):
        lookup = lookup.join(attributes.hint("shuffle_hash"), "link", "left")
    problems = _collect_problems(
        reused_id=F.col("is_reused"),
        missing_result=F.col("conflict").isNull(),
        conflicting_results=F.col("conflict"),
        unknown_dependency=F.col("is_unknown"),
        later_dependency=F.col("is_later"),
        cyclic_dependency=F.col("step") == _CYCLIC_CALL_STEP,
    )
    return lookup.select("link", "turn", F.zeroifnull("step").alias("step"), problems)


def _compute_dependency_depths(edges: DataFrame, scratch: Location) -> DataFrame:
    """Return the length of the longest dependency chain for each call that has dependencies.

    Runs Kahn's algorithm on all turns at once: each iteration removes the edges to calls with no
    remaining dependencies. Calls that are never resolved are in a cycle or depend on one.
    """
    levels, edge_count = [], edges.count()
    while edge_count:
        levels.append(edges.withColumn("step", F.lit(len(levels) + 1)))
        blocked = edges.select(F.col("link").alias("needed"))
        edges = materialize(edges.join(blocked, "needed", "left_semi"), scratch)
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count == previous_count:
            break
    cyclic = edges.withColumn("step", F.lit(_CYCLIC_CALL_STEP))
    steps = reduce(DataFrame.unionByName, levels, cyclic)
    return steps.groupBy("link").agg(F.max("step").alias("step"))


def _build_messages(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    call_lookup: DataFrame,
    tools: Mapping,
) -> DataFrame:
    message_dfs = (
        _build_text_messages(turns),
        _build_call_messages(
            calls.join(call_lookup.drop("turn"), "link", "left"), tools
        ),
        _build_result_messages(results.join(call_lookup, "link", "left")),
    )
    conv_key = F.struct("conv_id").alias("chat")
    lacks_turn = F.isnull("turn").alias("lacks_turn")
    return reduce(DataFrame.unionByName, message_dfs).select(
        "*", conv_key, lacks_turn, _row_hash()
    )


def _build_text_messages(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        F.lit(_TEXT_MESSAGE_STEP).alias("step"),
        F.lit(None).alias("call_id"),
        F.lit(False).alias("is_result"),
        _to_json_object(
            content=_to_json_string("text"), role=_to_json_string("role")
        ).alias("message"),
        _collect_problems(
            missing_role=F.col("role").isNull(), missing_turn=F.col("turn").isNull()
        ),
    )


def _build_call_messages(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    parsed = F.col("parsed")
    tool_checks = [
        F.when(F.col("name") == name, find_schema_violations(parsed, tools[name]))
        for name in tools
    ]
    row_problems = _collect_problems(
        invalid_arguments=parsed.isNull(),
        missing_id=F.col("call_id").isNull(),
        missing_turn=F.col("turn").isNull(),
    )
    schema_violations = F.coalesce(*tool_checks, F.lit(["unknown_tool"]))
    problems = F.concat(
        schema_violations, row_problems, F.coalesce("problems", F.array())
    )
    arguments = F.coalesce(to_canonical_json(parsed), _to_json_string("arguments"))
    call = _to_json_object(
        function=_to_json_object(arguments=arguments, name=_to_json_string("name")),
        id=_to_json_string("call_id"),
        type=F.lit('"function"'),
    )
    message = _to_json_object(
        role=F.lit('"assistant"'), tool_calls=F.concat(F.lit("["), call, F.lit("]"))
    )
    return calls.withColumn("parsed", parse_object(F.col("arguments"))).select(
        "conv_id",
        "turn",
        F.zeroifnull("step").alias("step"),
        "call_id",
        F.lit(False).alias("is_result"),
        message.alias("message"),
        problems.alias("problems"),
    )


def _build_result_messages(results: DataFrame) -> DataFrame:
    message = _to_json_object(
        content=_to_json_string("content"),
        role=F.lit('"tool"'),
        tool_call_id=_to_json_string("call_id"),
    )
    return results.select(
        "conv_id",
        "turn",
        F.zeroifnull("step").alias("step"),
        "call_id",
        F.lit(True).alias("is_result"),
        message.alias("message"),
        _collect_problems(orphan_result=F.col("problems").isNull()),
    )


def _collect_problems(**conditions: Column) -> Column:
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names)).alias("problems")


def _to_json_string(column: str) -> Column:
    json_array = F.to_json(F.array(F.col(column).cast("string")))
    return F.btrim(json_array, F.lit("[]"))


def _to_json_object(**members: Column) -> Column:
    """Build a JSON object with sorted keys from values that are already JSON-encoded."""
    pairs = [F.concat(F.lit(f'"{key}":'), members[key]) for key in sorted(members)]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))
