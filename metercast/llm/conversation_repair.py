"""Detect faults in conversations and repair their structure with minimum-cost edits.

Text stays in the JVM; only a conversation's shape, one character per turn, is sent to Python. Long
conversations are split into segments that are processed in parallel. Only a small summary of each
segment is aggregated to choose the boundary states, and the resulting edits match those of the
unsplit conversation.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    inline,
    lit,
    regexp_count,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    translate,
    when,
)

from metercast.functions.numbers import ceil_div, floor_div
from metercast.llm import turn_edits
from metercast.llm.tables import broadcast_if_small, checkpoint_and_cleanup
from metercast.operators.arrow_output import arrow_schema
from metercast.operators.joins import skew_aware_join
from metercast.operators.ordering import with_row_number
from metercast.session import spread

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_EDITS_TYPE = (
    "struct<cost: long, audit: string, turns: array<struct<index: int, role: string>>>"
)
_PREVIOUS_TURN_TYPE = "struct<turn: long, initial: string>"


def repair_conversations(turns: DataFrame, segment_turns: int = 1024) -> DataFrame:
    """Repair conversations given as (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Each row is flagged with the first matching fault: ``blank``, ``duplicate`` (same role and text
    as an earlier row) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
    rows are dropped. The rest are edited so that their role initials match ``(s?(ua)+)?``, using
    the edit costs in :mod:`turn_edits`.

    Rows are ordered by ``turn`` (nulls first), role and text. A null role or text is treated as
    empty, rows with a null id form one conversation, and repeated rows count as duplicates. Texts
    are compared in full. Other columns are ignored, and empty input produces no rows.

    Returns:
        One row per ``segment`` of up to ``segment_turns`` input rows, with ``n_segments``, the
        repaired ``turns``, the ``audit`` and the ``COUNT_COLUMNS``. ``gaps`` counts missing turn
        numbers and ``illegal`` counts invalid role transitions, both measured before the repair.
    """
    rows = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = rows.groupBy("key").count()
    long_keys = broadcast_if_small(
        turn_counts.where(col("count") > segment_turns).select("key")
    )
    segments = _segment_short_conversations(rows.join(long_keys, "key", "left_anti"))
    if not long_keys.isEmpty():
        long_segments = _segment_long_conversations(
            rows.join(long_keys, "key", "left_semi"), segment_turns
        )
        segments = segments.unionByName(long_segments)
    return _apply_edits(segments)


def report(segments: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` into one row per conversation.

    Each row has the counts, the audit and ``repaired_sha256``, a digest of the ``role:text`` lines.
    Partial SHA-256 digests can't be merged, so the segments of a long conversation are hashed
    sequentially. A count that overflows 64 bits is null.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    columns = ["conv_id", *COUNT_COLUMNS, "audit"]
    texts = segments.withColumn("text", array_join(lines, "\n"))
    digest = sha2("text", 256).alias("repaired_sha256")
    single_segment = texts.where("n_segments = 1").select(*columns, digest)
    multi_segment = (
        texts.where("n_segments > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .select(*columns, "text")
        .mapInArrow(_merge_segments, single_segment.schema.toNullable())
    )
    return single_segment.union(multi_segment).withColumn(
        "gaps", col("gaps").try_cast("long")
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for conv_id, segment_rows in groupby(rows, lambda row: row["conv_id"][0].as_py()):
        digest = hashlib.sha256()
        separator = b""
        audits = []
        totals = [0] * len(COUNT_COLUMNS)
        for row in segment_rows:
            (segment,) = row.to_pylist()
            totals = list(map(sum, zip(totals, itemgetter(*COUNT_COLUMNS)(segment))))
            audits.append(segment["audit"])
            if segment["text"]:
                digest.update(separator + segment["text"].encode())
                separator = b"\n"
        values = conv_id, *totals, "".join(audits), digest.hexdigest()
        yield pa.record_batch([[value] for value in values], row.schema)


def _memoized_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF that calls it once per distinct row in each batch."""
    arrow_type = arrow_schema(f"result {result_type}").field(0).type

    @arrow_udf(result_type)
    def apply(arguments: pa.Array) -> pa.Array:
        row_to_index = {}
        rows = zip(*(column.to_pylist() for column in arguments.flatten()))
        indices = [row_to_index.setdefault(row, len(row_to_index)) for row in rows]
        return pa.array([function(*row) for row in row_to_index], arrow_type).take(
            indices
        )

    return lambda *columns: apply(struct(*columns))


def _collect_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's sorted ``rows``, flag their faults and derive the group's ``shape``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    first_char = substring("role", 1, 1)
    initial = when(first_char.isin("s", "u", "a"), first_char).otherwise("o")
    derived_cols = fault.alias("fault"), initial.alias("initial")
    row = struct("turn", "role", "text", "repeated", *derived_cols)

    def to_shape_char(turn: Column) -> Column:
        return (
            when(turn["fault"].isNull(), turn["initial"])
            .when(
                turn["fault"] == "truncated", translate(turn["initial"], "suao", "SUAO")
            )
            .otherwise("x")
        )

    return (
        rows.groupBy(*keys)
        .agg(sort_array(collect_list(row)).alias("rows"))
        .withColumn("shape", array_join(transform("rows", to_shape_char), ""))
    )


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per short conversation, using a single shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    )
    return _collect_turns(
        spread(rows, ["key"]).withColumn("repeated", is_duplicate), "key"
    ).withColumns(
        {
            "shape": concat("shape", lit("$")),
            "segment": lit(0).cast("long"),
            "n_segments": lit(1).cast("long"),
            "entry": lit(turn_edits.START),
            "goal": lit(turn_edits.END),
            "before": lit(None).cast(_PREVIOUS_TURN_TYPE),
        }
    )


def _segment_long_conversations(rows: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments with boundary states and previous row (``before``)."""
    # Duplicate rows are interchangeable, so break ties by partition id to avoid skew when ranking.
    tagged = rows.withColumn("task", spark_partition_id())
    dedup_keys = ["key", "role", "text"]
    numbered = with_row_number(
        tagged, ["key"], ["turn", "role", "text", "task"], "place"
    )
    first_occurrences = numbered.groupBy(*dedup_keys).agg(F.min("place").alias("first"))
    segmented = skew_aware_join(numbered, first_occurrences, dedup_keys).withColumns(
        {
            "repeated": col("place") > col("first"),
            "segment": floor_div(col("place") - 1, segment_turns),
            "n_segments": ceil_div("place_total", segment_turns),
        }
    )
    terminated_shape = expr("concat(shape, if(segment = n_segments - 1, '$', ''))")
    segments = _collect_turns(
        spread(segmented, ["key", "segment"]), "key", "segment", "n_segments"
    )
    segments = checkpoint_and_cleanup(segments.withColumn("shape", terminated_shape))

    @arrow_udf("array<int>")
    def find_boundary_states(crossings: pa.Array) -> pa.Array:
        return pa.array(
            map(turn_edits.states_between, crossings.to_pylist()), pa.list_(pa.int32())
        )

    def get_boundaries(_: Column, i: Column) -> Column:
        return struct(
            i.cast("long").alias("segment"),
            get("states", i).alias("entry"),
            get("states", i + 1).alias("goal"),
            get("parts", i - 1)["last"].alias("before"),
        )

    last_row = element_at("rows", -1)
    summary = struct(
        "segment",
        _memoized_udf(turn_edits.crossings, "array<array<int>>")("shape").alias(
            "crossings"
        ),
        struct(last_row["turn"], last_row["initial"])
        .cast(_PREVIOUS_TURN_TYPE)
        .alias("last"),
    )
    boundaries = (
        segments.select("key", summary.alias("part"))
        .groupBy("key")
        .agg(sort_array(collect_list("part")).alias("parts"))
        .withColumn("states", find_boundary_states("parts.crossings"))
        .select("key", inline(transform("parts", get_boundaries)))
    )
    return spread(segments, ["key", "segment"]).join(
        boundaries, ["key", "segment"], "left"
    )


def _apply_edits(segments: DataFrame) -> DataFrame:
    def build_repaired_turn(edit: Column) -> Column:
        original = get("rows", edit["index"])
        return struct(
            original["turn"].alias("turn"),
            coalesce(edit["role"], original["role"]).alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
        )

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("rows.fault", lambda x: x == fault)).cast("long").alias(fault)
        )

    turn_numbers = array_compact(array_union(array("before.turn"), "rows.turn"))
    span = array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
    initials = concat_ws("", "before.initial", "rows.initial")
    edits = _memoized_udf(turn_edits.best_edits, _EDITS_TYPE)("shape", "entry", "goal")
    return segments.withColumn("edits", edits).select(
        "key.conv_id",
        "segment",
        "n_segments",
        transform("edits.turns", build_repaired_turn).alias("turns"),
        "edits.audit",
        coalesce(span - size(turn_numbers), lit(0)).alias("gaps"),
        *map(count_faults, FAULTS),
        regexp_count(initials, lit("(?!su|ua|au).(?=.)")).cast("long").alias("illegal"),
        "edits.cost",
    )
