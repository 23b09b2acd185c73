"""Format conversation pairs for preference training, using only built-in Spark functions.

The common prefix of the chosen and rejected conversations is rendered once as the prompt. The remaining turns on each
side form its completion, with a character-level loss mask covering the assistant's text and end-of-turn token. The
prompt is excluded from the loss.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    replace,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from basketwise.llm.rows import join_narrow
from basketwise.sources.scratch import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start`` + role + ``after_role`` + text + ``end`` + ``after_turn``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs from two (``conv_id``, ``turn``, ``role``, ``text``) tables, matched on ``conv_id``.

    Returns ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``,
    ``rejected_mask`` and ``usable``. Each mask lists zero-based, end-exclusive character ranges in its completion.
    A pair is ``usable`` if both completions have a non-empty loss mask. Identical and unmatched conversations are
    returned with ``usable`` set to false.

    Each pair produces one row (``part`` 0) unless a side has more than ``turns_per_part`` turns. Longer pairs are
    split across rows to bound row size and task memory; concatenate their texts in ``part`` order. Turn numbers are
    used only for ordering: they may have gaps and ties, and may differ between sides.

    Duplicate rows are dropped, and ties on turn number are broken by role and text. A null turn number defaults to 0,
    a null role to ``unknown`` and null text to an empty string. Rows with a null ``conv_id`` are dropped, other columns
    are ignored, and empty input produces no rows. The template's special tokens are escaped in roles and texts with a
    zero-width space to prevent turn injection.
    """
    turns = _assign_parts(
        _extract_turns(chosen, "chosen").union(_extract_turns(rejected, "rejected")),
        turns_per_part,
    )
    parts = turns.groupBy("conv_id", "part").agg(
        *(_collect_sorted_turns(side).alias(side) for side in SIDES)
    )
    parts = parts.withColumn("n_common", _common_prefix_length())

    n_prompt_turns = when(col("parted"), 0).otherwise(col("n_common"))
    pairs = parts.join(
        _compute_cross_part_flags(parts, template), ["conv_id", "part"]
    ).withColumn("n_prompt_turns", n_prompt_turns)
    pairs = pairs.withColumn(
        "prompt", _render_turns(F.slice("chosen", 1, col("n_prompt_turns")), template)
    )
    pairs = pairs.withColumns(
        {
            side: _render_turns(_turns_after(side, "n_prompt_turns"), template)
            for side in SIDES
        }
    )
    return pairs.select(
        "conv_id",
        "part",
        "n_prompt_turns",
        _concat_turns("prompt", template),
        *(
            column
            for side in SIDES
            for column in (
                _concat_turns(side, template),
                _build_loss_mask(side, template),
            )
        ),
        "usable",
    )


def _extract_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = struct(
        zeroifnull(col("turn").cast("bigint")).alias("number"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    valid_rows = conversations.filter(col("conv_id").isNotNull())
    return valid_rows.select("conv_id", lit(side).alias("side"), turn.alias("turn"))


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part``. Only conversations that exceed one part need to be sorted."""
    turn_counts = turns.groupBy("conv_id", "side").count()
    oversized_ids = materialize(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id").distinct()
    )
    default_part = lit(0).cast("bigint")
    if oversized_ids.isEmpty():
        return turns.withColumn("part", default_part)
    regular, oversized = (
        join_narrow(turns, oversized_ids, "conv_id", how, spread_by=["turn"])
        for how in ("anti", "semi")
    )
    # Non-nullable join keys avoid an extra null filter on one side of the later join, so both sides reuse one shuffle.
    part = zeroifnull(floor(col("place") / turns_per_part))
    return regular.withColumn("part", default_part).union(
        _add_turn_positions(oversized).select(*turns.columns, part)
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add ``place``, a zero-based index per side. Each task numbers one range partition."""
    partitioned = turns.distinct().repartitionByRange("conv_id", "side", "turn")
    materialized = materialize(partitioned.withColumn("stretch", spark_partition_id()))
    keys = ["conv_id", "side", "stretch"]
    running_total = F.sum("count").over(
        Window.partitionBy("conv_id", "side").orderBy("stretch")
    )
    offsets = (
        materialized.groupBy(keys)
        .count()
        .select(*keys, (running_total - col("count")).alias("start"))
    )
    local_index = row_number().over(Window.partitionBy(keys).orderBy("turn")) - 1
    return materialized.join(offsets, keys).withColumn(
        "place", col("start") + local_index
    )


def _collect_sorted_turns(side: str) -> Column:
    """Aggregate one side's distinct turns into a sorted array, dropping the turn numbers."""
    turns = sort_array(collect_set(when(col("side") == side, col("turn"))))
    return transform(turns, lambda turn: turn.dropFields("number"))


def _common_prefix_length() -> Column:
    matches = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _compute_cross_part_flags(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Derive ``parted`` (the sides diverged in an earlier part) and ``usable`` from per-part flags."""
    flags = parts.select(
        "conv_id",
        "part",
        (col("n_common") < greatest(*map(size, SIDES))).alias("differs"),
        *(
            _has_learned_role(col(side), template).alias(f"{side}_teaches")
            for side in SIDES
        ),
        *(
            _has_learned_role(_turns_after(side, "n_common"), template).alias(
                f"{side}_rest_teaches"
            )
            for side in SIDES
        ),
    )
    conv_window = Window.partitionBy("conv_id")
    first_divergent_part = F.min(when(col("differs"), col("part"))).over(conv_window)
    flags = flags.withColumn(
        "parted", coalesce(first_divergent_part < col("part"), lit(False))
    )
    chosen_has_target, rejected_has_target = (
        bool_or(
            col(f"{side}_rest_teaches") | col("parted") & col(f"{side}_teaches")
        ).over(conv_window)
        for side in SIDES
    )
    return flags.select(
        "conv_id",
        "part",
        "parted",
        (chosen_has_target & rejected_has_target).alias("usable"),
    )


def _turns_after(side: str, n_turns_col: str) -> Column:
    return F.slice(side, col(n_turns_col) + 1, size(side))


def _has_learned_role(turns: Column, template: ChatTemplate) -> Column:
    return array_contains(turns["role"], template.learned_role)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render each turn as ``head``, ``body`` (with the end token) and ``learned`` (true if included in the loss)."""
    return transform(
        turns,
        lambda turn: struct(
            concat(
                lit(template.start),
                _escape_special_tokens(turn["role"], template),
                lit(template.after_role),
            ).alias("head"),
            concat(
                _escape_special_tokens(turn["text"], template), lit(template.end)
            ).alias("body"),
            (turn["role"] == template.learned_role).alias("learned"),
        ),
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.start.strip(), template.end.strip()):
        if len(token) > 1:
            text = replace(
                text, lit(token), lit(f"{token[0]}\N{ZERO WIDTH SPACE}{token[1:]}")
            )
    return text


def _concat_turns(turns_col: str, template: ChatTemplate) -> Column:
    turns = transform(
        turns_col,
        lambda turn: concat(turn["head"], turn["body"], lit(template.after_turn)),
    )
    return array_join(turns, "").alias(turns_col)


def _build_loss_mask(turns_col: str, template: ChatTemplate) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["ranges"], struct(start.alias("start"), end.alias("end"))
        )
        ranges = when(turn["learned"], appended).otherwise(acc["ranges"])
        return struct(
            (end + len(template.after_turn)).alias("length"), ranges.alias("ranges")
        )

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("ranges"),
    )
    return aggregate(turns_col, initial, merge_turn)["ranges"].alias(
        f"{turns_col}_mask"
    )
