r"""Chat template rendering and parsing. A turn is `<|im_start|>role`, a line break, the text, and `<|im_end|>`.

Text is escaped to prevent special token injection: wherever it contains `<|`, or `<` and `|` separated only by
backslashes, one backslash is inserted. Other text is unchanged, and unescaping removes that backslash. Roles are
percent-encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def render_conversations(
    turns_df: DataFrame,
    key_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """Return one row per conversation with `key_cols`, `passthrough_cols`, the rendered `text` and `loss_spans`.

    `turns_df` must have the key and passthrough columns, constant within a conversation, plus a unique `position`,
    `role` and `text`. A null role or text is treated as empty. Each loss span gives the 0-based `start` and `length`,
    in code points, of a `trained_role` message, excluding the surrounding special tokens. Each aggregation group
    collects only the turns of a single conversation.
    """
    role = F.coalesce("role", F.lit(""))
    header, body = F.col("heading"), F.col("body")
    key_aliases = [f"key_{i}" for i in range(len(key_cols))]
    formatted_df = turns_df.select(
        *(F.col(name).alias(alias) for name, alias in zip(key_cols, key_aliases)),
        *passthrough_cols,
        "position",
        (role == trained_role).alias("trained"),
        F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("heading"),
        escape_special_tokens(F.coalesce("text", F.lit(""))).alias("body"),
    )
    running_window = (
        Window.partitionBy(key_aliases)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_end = F.sum(F.length(header) + F.length(body) + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)
    span = F.struct(
        (body_end - F.length(body)).alias("start"),
        F.length(body).cast("bigint").alias("length"),
    )
    turn = F.struct("position", F.concat(header, body, F.lit(TURN_END)).alias("text"))
    return (
        formatted_df.select(
            *key_aliases,
            *passthrough_cols,
            turn.alias("turn"),
            F.when(F.col("trained"), span).alias("span"),
        )
        .groupBy(key_aliases)
        .agg(
            *(F.any_value(name).alias(name) for name in passthrough_cols),
            F.array_join(F.sort_array(F.collect_list("turn"))["text"], "").alias(
                "text"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .toDF(*key_cols, *passthrough_cols, "text", "loss_spans")
    )


def parse_turns(rendered_text: Column) -> Column:
    """Parse a rendered conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        line_end = F.instr(turn, "\n")
        role = F.url_decode(
            F.substring(turn, len(TURN_START) + 1, line_end - len(TURN_START) - 1)
        )
        return F.struct(
            role.alias("role"),
            unescape_special_tokens(F.substr(turn, line_end + 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(rendered_text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_trained_texts(rendered_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape_special_tokens(
            F.substr(
                rendered_text,
                (span["start"] + 1).cast("int"),
                span["length"].cast("int"),
            )
        ),
    )
