"""Convert multi-speaker conversations into chat training examples.

Each conversation is rendered once per participant, with that participant as the assistant and the
others as named users. Only the assistant's turns contribute to the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, materialize, union_all
from hemarisk.llm.columns import or_empty
from hemarisk.operators.ordered import RangePartitionedRows

_TURN_SORT_COLUMNS = ("turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Headers and delimiters that wrap each turn's text. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    before_name: str = "<|im_start|>user name="
    after_name: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    system_role: str = "system"
    unknown_name: str = "unknown"

    def header(self, speaker: Column) -> Column:
        """Build the header for a non-assistant turn, escaping the name to keep it on one line."""
        escaped = F.replace(speaker, F.lit("\\"), F.lit("\\\\"))
        name = F.coalesce(
            F.replace(escaped, F.lit("\n"), F.lit("\\n")), F.lit(self.unknown_name)
        )
        user_header = F.concat(F.lit(self.before_name), name, F.lit(self.after_name))
        return F.when(speaker == self.system_role, self.system).otherwise(user_header)

    def render(self, header: Column, text: Column) -> Column:
        return F.concat(header, text, F.lit(self.end_of_turn + self.separator))


def _split_long_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Assign each turn a `part`, which is 0 unless its conversation exceeds `part_chars`.

    Each part of a split conversation also gets a placeholder row with null text for every speaker
    in the conversation, so speakers with no turns in that part are still included.
    """
    key = F.struct("conv_id").alias("key")
    totals = turns.groupBy(key).agg(F.sum("length").alias("total"))
    oversized_keys = materialize(
        totals.where(F.col("total") > part_chars).select("key")
    )
    n_oversized = oversized_keys.count()
    if not n_oversized:
        return turns

    oversized_keys = broadcast_if_small(oversized_keys, n_oversized)
    turns = turns.select("*", key)
    ordered = RangePartitionedRows.by(
        turns.join(oversized_keys, "key", "semi"), "conv_id", *_TURN_SORT_COLUMNS
    )
    split_turns = ordered.running_sums({"end": "length"}, ["conv_id"]).rows
    split_turns = split_turns.withColumn(
        "part", F.expr(f"(end - length) div {part_chars}")
    ).drop("end")
    unsplit_turns = turns.join(oversized_keys, "key", "anti")
    speakers = ordered.rows.select("key", "speaker").distinct()
    placeholders = (
        split_turns.select("key", "conv_id", "part").distinct().join(speakers, "key")
    )
    return union_all([unsplit_turns, split_turns, placeholders]).drop("key")


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Build one example per conversation and `participant` from `conv_id`, `turn` and `text`.

    Each example has the rendered `text`, `n_turns`, a `turn_mask` flagging the participant's turns,
    and `loss_spans`: the [`start`, `end`) code point range of each such turn's text and end marker.
    Spans are computed from lengths, so markers embedded in the text cannot shift them.

    System turns keep their role, and a null speaker becomes a user with an unknown name; neither is
    ever the assistant. A conversation with no other speakers yields one example with a null
    participant. Null text is treated as empty, and null ids form one conversation. Turns are sorted
    by turn number (nulls first), speaker and text. Duplicate rows are all rendered, other columns
    are ignored, and empty input produces no examples.

    By default, each example holds the entire conversation as `part` 0. If conversations may be too
    large for one row, pass `part_chars` to split them at turn boundaries. Every part is rendered
    for every participant, with no loss spans if they have no turns in it. Each participant's parts
    therefore cover the full conversation, and turns are only collected one part at a time.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        F.col(speaker).alias("speaker"),
        or_empty("text").alias("text"),
    )
    non_assistant_text = template.render(
        template.header(F.col("speaker")), F.col("text")
    )
    turns = turns.withColumns(
        {"length": F.length(non_assistant_text), "part": F.lit(0).cast("long")}
    )
    if part_chars is not None:
        turns = _split_long_conversations(turns, part_chars)

    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_struct = F.when(F.isnotnull("text"), F.struct("offset", "speaker", "text"))
    conversations = (
        turns.withColumn(
            "offset", F.sum("length").over(cumulative_window) - F.col("length")
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.collect_set(F.nullif("speaker", F.lit(template.system_role))).alias(
                "speakers"
            ),
        )
    )
    participant = F.col("participant")

    def is_assistant_turn(turn: Column) -> Column:
        return F.coalesce(turn["speaker"] == participant, F.lit(False))

    def render_turn(turn: Column) -> Column:
        header = F.when(is_assistant_turn(turn), template.assistant)
        return template.render(
            header.otherwise(template.header(turn["speaker"])), turn["text"]
        )

    def compute_loss_span(turn: Column, n_preceding: Column) -> Column:
        # Offsets assume user headers, so adjust for each preceding assistant turn's header length.
        header_delta = len(template.assistant) - F.length(template.header(participant))
        start = turn["offset"] + n_preceding * header_delta + len(template.assistant)
        end = start + F.length(turn["text"]) + len(template.end_of_turn)
        return F.struct(start.alias("start"), end.alias("end"))

    return conversations.withColumn("participant", F.explode_outer("speakers")).select(
        "conv_id",
        "part",
        "participant",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.size("turns").alias("n_turns"),
        F.transform("turns", is_assistant_turn).alias("turn_mask"),
        F.transform(F.filter("turns", is_assistant_turn), compute_loss_span).alias(
            "loss_spans"
        ),
    )
