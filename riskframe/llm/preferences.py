"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side form its
completion, with a character-level loss mask. The text is shuffled once; only conversations too long for one row first
have their turns numbered across tasks and are split into parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from riskframe.functions.expressions import column, aliased_columns, text
from riskframe.llm.frames import attach
from riskframe.llm.spans import let, running
from riskframe.operators.ordering import with_position
from riskframe.runtime import materialize

SIDES = ("chosen", "rejected")

_ORDER = ("turn", "said.role", "xxhash64(said.text)")
# Turn position statistics: name -> (per-part SQL expression, aggregate function that combines a pair's parts).
_PAIR_STATS = {
    "parting": (
        "start + nullif(array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false), 0) - 1",
        "min",
    ),
    "end": ("start + size(chosen)", "max"),
    "last_start": ("start", "max"),
    **{
        f"{side}_answer": (
            f"array_max(array(-1) || transform({side}, (a, n) -> IF(a.trained, start + n, -1)))",
            "max",
        )
        for side in SIDES
    },
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    Each turn concatenates ``before_role``, its role, ``after_role``, its text, ``end`` and ``separator``. The loss mask
    covers the text and ``end`` of turns by ``trained_role``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: str) -> str:
        """Return SQL that renders an array of turns as a single string."""
        return f"array_join({self._each(turns)}, '')"

    def mask(self, turns: str) -> str:
        """Return SQL for the loss mask spans of the rendered turns, as zero-based, end-exclusive code point offsets."""
        end = f"ends[number] - {len(self.separator)}"
        span = f"named_struct('start', {end} - {len(self.end)} - length(said.text), 'end', {end})"
        return let(
            f"array_compact(transform(given, (said, number) -> IF(said.trained, {span}, NULL)))",
            given=turns,
            ends=running(
                f"transform({self._each('given')}, rendered -> length(rendered))",
                "{} + {}",
            ),
        )

    def _each(self, turns: str) -> str:
        parts = (
            text(self.before_role),
            "one.role",
            text(self.after_role),
            "one.text",
            text(self.end + self.separator),
        )
        return f"transform({turns}, one -> concat({', '.join(parts)}))"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    conv_id: str = "conv_id",
) -> DataFrame:
    """Match conversations by id across two tables of ``turn``, ``role`` and ``text`` and render them as training pairs.

    Returns the id, ``part``, ``n_parts``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask``,
    ``rejected_mask`` and ``usable`` (whether both completions have a turn to train on). A pair is one row, part 0 of 1,
    unless it has more than ``turns_per_part`` turns. Longer pairs are split into parts, each with its own masks, to
    bound the row size. ``n_prompt_turns`` and ``usable`` describe the whole pair, so a row is a standalone training
    example only if it is usable and ``n_parts`` is 1.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and a hash of the text. Duplicate rows are kept
    as separate turns. Two turns are equal if their role and text match. Null text is treated as empty and a null role
    as ``unknown``. Rows with a null id form one pair. Identical conversations have empty completions. A conversation
    found in only one table has an empty prompt and an empty completion on the missing side. Other columns are ignored,
    and empty inputs produce an empty result.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}")
    role = "coalesce(STRING(role), 'unknown')"
    content = "coalesce(STRING(text), '')"
    message = expr(
        f"struct({role} AS role, {content} AS text, {role} = {text(template.trained_role)} AS trained) AS said"
    )
    chosen_turns, rejected_turns = (
        turns.select(
            column(conv_id).alias("id"), lit(side).alias("side"), "turn", message
        )
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    turns = chosen_turns.union(rejected_turns)
    long_turn_counts = (
        turns.groupBy("id", "side").count().where(f"count > {turns_per_part}")
    )
    long_ids = materialize(
        long_turn_counts.selectExpr("id", "true AS is_long").distinct()
    )
    if long_ids.isEmpty():
        parts = _collect_turns(turns.withColumn("start", lit(0).cast("bigint")))
    else:
        flagged_turns = attach(
            turns, long_ids, ["id"], extra_bytes="coalesce(octet_length(STRING(id)), 0)"
        )
        short_pairs = _collect_turns(
            flagged_turns.where("is_long IS NULL").withColumn(
                "start", lit(0).cast("bigint")
            )
        )
        parts = short_pairs.unionByName(
            _collect_multipart_turns(flagged_turns.where("is_long"), turns_per_part)
        )
    prompt_length = f"INT(least(greatest(n_prompt_turns - start, 0), {turns_per_part}))"
    sections = {"prompt": f"slice(chosen, 1, {prompt_length})"}
    sections |= {
        side: f"slice({side}, {prompt_length} + 1, {turns_per_part})" for side in SIDES
    }
    return parts.withColumn("n_prompt_turns", coalesce("parting", "end")).select(
        column("id").alias(conv_id),
        expr(f"start DIV {turns_per_part} AS part"),
        expr(f"last_start DIV {turns_per_part} + 1 AS n_parts"),
        "n_prompt_turns",
        *aliased_columns(
            {name: template.render(turns_sql) for name, turns_sql in sections.items()}
        ),
        *aliased_columns(
            {f"{side}_mask": template.mask(sections[side]) for side in SIDES}
        ),
        expr("least(chosen_answer, rejected_answer) >= n_prompt_turns AS usable"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part, keyed by id and ``start`` position, and add its ``_PAIR_STATS``."""
    sortable_turn = f"struct(isnull(turn), {', '.join(_ORDER)}, said)"
    side_aggs = {
        side: f"sort_array(collect_list(IF(side = '{side}', {sortable_turn}, NULL))).said"
        for side in SIDES
    }
    parts = (
        turns.repartition("id", "start")
        .groupBy("id", "start")
        .agg(*aliased_columns(side_aggs))
    )
    return parts.select(
        "*",
        *aliased_columns(
            {name: part_sql for name, (part_sql, _) in _PAIR_STATS.items()}
        ),
    )


def _collect_multipart_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long pairs into parts, apply :func:`_collect_turns`, and join the pair-level statistics to every part."""
    numbered_turns = with_position(materialize(turns), _ORDER, ["id", "side"])
    parts = materialize(
        _collect_turns(
            numbered_turns.withColumn(
                "start", expr(f"position - position % {turns_per_part}")
            )
        )
    )
    pair_stats = parts.groupBy("id").agg(
        *aliased_columns(
            {name: f"{agg_func}({name})" for name, (_, agg_func) in _PAIR_STATS.items()}
        )
    )
    return attach(
        parts.drop(*_PAIR_STATS),
        pair_stats,
        ["id"],
        extra_bytes="coalesce(octet_length(STRING(id)), 0)",
    )
