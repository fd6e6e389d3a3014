"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is the prompt, which is rendered and tokenized once. The remaining turns
on each side form a completion, with a loss mask that selects the assistant's tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from tokenizers import Tokenizer

from metercast.functions.numbers import floor_div
from metercast.llm.arrays import lengths_to_offsets, ranges, run_sums, slice_by_size
from metercast.llm.tables import broadcast_if_small, checkpoint_and_cleanup
from metercast.llm.tokenizer import encode_texts
from metercast.operators.joins import skew_aware_join
from metercast.operators.ordering import with_row_number

_SIDES = ("chosen", "rejected")
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``start``, role, newline, text, ``end``, newline.

    The two special tokens are appended to the vocabulary unless already present.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 8192,
) -> DataFrame:
    """Build tokenized preference pairs by matching conversations on ``conv_id``.

    Both inputs need ``conv_id``, ``turn``, ``role`` and ``text`` columns. Returns ``prompt``,
    ``chosen`` and ``rejected``, each as text and as ``_ids``, plus a ``_mask`` for each completion.
    The mask is 1 for the assistant's text and its end token. ``trainable`` is true if both
    completions have such a token. Special tokens inside a text are encoded as plain text.

    Turns are compared by position, regardless of their numbering. Each pair produces one row unless
    a side has more than ``turns_per_row`` turns. Such pairs are split into ``n_parts`` rows,
    ordered by ``part``, so that no task has to hold the whole pair. These rows are never marked
    trainable.

    Identical conversations have empty completions, and unmatched ones have an empty prompt.
    Duplicate rows count once; distinct rows with the same turn number are ordered by role and text.
    A null turn sorts before turn 0, a null text becomes empty, and a null role becomes
    ``missing_role``. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty
    inputs return no rows.
    """
    turn = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    chosen_turns, rejected_turns = (
        df.select("conv_id", lit(name).alias("side"), turn.alias("turn"))
        for name, df in zip(_SIDES, (chosen, rejected))
    )
    turns = chosen_turns.union(rejected_turns).where("conv_id IS NOT NULL")

    long_sides = (
        turns.groupBy("conv_id", "side").count().where(col("count") > turns_per_row)
    )
    long_conv_ids = broadcast_if_small(long_sides.select("conv_id"))
    short_conv_turns = turns.join(long_conv_ids, "conv_id", "left_anti").selectExpr(
        "*", "0L AS part"
    )
    pairs = _align_turns(short_conv_turns).selectExpr("*", "1L AS n_parts")
    if not long_conv_ids.isEmpty():
        split_pairs = _align_long_pairs(
            turns.join(long_conv_ids, "conv_id", "left_semi"), turns_per_row
        )
        pairs = pairs.unionByName(split_pairs)

    n_prompt = col("n_common")
    sections = {"prompt": F.slice("chosen", 1, n_prompt)}
    sections |= {name: F.slice(name, n_prompt + 1, size(name)) for name in _SIDES}
    tokenize = _make_turn_tokenizer(tokenizer, template)
    tokens = {
        name: tokenize(section["role"], section["text"])
        for name, section in sections.items()
    }
    has_trained_role = [
        array_contains(sections[name]["role"], template.trained_role) for name in _SIDES
    ]
    return pairs.select(
        "conv_id",
        "part",
        "n_parts",
        n_prompt.alias("n_prompt_turns"),
        *(_render(section, template).alias(name) for name, section in sections.items()),
        *(encoded["ids"].alias(f"{name}_ids") for name, encoded in tokens.items()),
        *(tokens[name]["mask"].alias(f"{name}_mask") for name in _SIDES),
        (has_trained_role[0] & has_trained_role[1] & (col("n_parts") == 1)).alias(
            "trainable"
        ),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns and their common prefix length for each part of a pair."""
    turn_sets = (collect_set(when(col("side") == name, col("turn"))) for name in _SIDES)
    turns_equal = zip_with(
        *_SIDES, lambda a, b: a.dropFields("turn").eqNullSafe(b.dropFields("turn"))
    )
    first_difference = array_position(array_append(turns_equal, False), False).cast(
        "int"
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(
            *(
                sort_array(turn_set).alias(name)
                for name, turn_set in zip(_SIDES, turn_sets)
            )
        )
        .withColumn("n_common", first_difference - 1)
    )


def _align_long_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split long pairs into aligned parts. Parts after the first mismatch have ``n_common`` = 0."""
    numbered = with_row_number(turns.distinct(), ["conv_id", "side"], ["turn"], "place")
    parts = checkpoint_and_cleanup(
        _align_turns(
            numbered.withColumn("part", floor_div(col("place") - 1, turns_per_row))
        )
    )
    first_divergent_part = expr(
        "min(IF(n_common < greatest(size(chosen), size(rejected)), part, NULL))"
    )
    pair_stats = parts.groupBy("conv_id").agg(
        first_divergent_part.alias("parting"), count("*").alias("n_parts")
    )
    joined = skew_aware_join(parts, pair_stats, ["conv_id"], "left")
    return joined.withColumn("n_common", expr("IF(part > parting, 0, n_common)")).drop(
        "parting"
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    start = lit(template.start)
    newline = lit("\n")
    end = lit(f"{template.end}\n")
    rendered_turns = transform(
        turns, lambda t: concat(start, t["role"], newline, t["text"], end)
    )
    return array_join(rendered_turns, "")


def with_special_tokens(
    tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> Tokenizer:
    """Copy the tokenizer and add the template's special tokens so it can decode formatted ids."""
    extended = Tokenizer.from_str(tokenizer.to_str())
    extended.add_special_tokens([template.start, template.end])
    return extended


def _make_turn_tokenizer(tokenizer: Tokenizer, template: ChatTemplate):
    """Build an Arrow UDF that maps arrays of roles and texts to token ids and a loss mask."""
    tokenizer = with_special_tokens(tokenizer, template)
    start, end = (
        [tokenizer.token_to_id(token)] for token in (template.start, template.end)
    )
    newline = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(strings: pa.Array) -> pa.ListArray:
        chunks = list(encode_texts(tokenizer, strings))
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def tokenize(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turn_offsets, roles = (
            lengths_to_offsets(roles.value_lengths().to_numpy()),
            roles.flatten(),
        )
        delimiters = pa.array([start, newline, end], pa.list_(pa.int32()))
        start_ids, newline_ids, end_ids = (
            delimiters.take(np.full(len(roles), n)) for n in range(3)
        )
        role_ids = encode(roles)
        text_ids = encode(texts.flatten())
        segments = [start_ids, role_ids, newline_ids, text_ids, end_ids, newline_ids]
        lengths = np.column_stack(
            [segment.value_lengths().to_numpy() for segment in segments]
        )
        offsets = lengths_to_offsets(lengths.ravel())
        ids = np.zeros(offsets[-1], np.int32)
        for segment, starts, sizes in zip(
            segments, offsets[:-1].reshape(lengths.shape).T, lengths.T
        ):
            ids[ranges(starts, sizes)] = segment.values.to_numpy()
        is_trained_role = roles.to_numpy(zero_copy_only=False) == template.trained_role
        segment_mask = np.outer(
            is_trained_role,
            [segment is text_ids or segment is end_ids for segment in segments],
        )
        mask = np.repeat(segment_mask.ravel(), lengths.ravel()).astype(np.int8)
        row_offsets = offsets[turn_offsets * len(segments)]
        list_arrays = [
            pa.ListArray.from_arrays(row_offsets, values) for values in (ids, mask)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])

    @arrow_udf("ids array<int>, mask array<tinyint>")
    def tokenize_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        # Set this on the executor because it is lost when the tokenizer is serialized.
        tokenizer.encode_special_tokens = True
        n_bytes = pc.binary_length(texts.flatten())
        n_turns = texts.value_lengths()
        row_slices = slice_by_size(
            run_sums(n_bytes.to_numpy(), lengths_to_offsets(n_turns.to_numpy())),
            _BYTES_PER_BATCH,
        )
        return pa.concat_arrays(
            [tokenize(roles[row_slice], texts[row_slice]) for row_slice in row_slices]
        )

    return tokenize_batch
