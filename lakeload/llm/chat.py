"""Format conversations as training text with a loss mask.

A conversation becomes one text. Turns of one role that follow each other
share a block::

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>

Control strings inside a text or role are escaped: wherever ``<`` and ``|``
stand together, or apart by backslashes only, one more backslash is put
between them. The bare ``<|`` therefore opens a control string wherever it
occurs, and taking one backslash away restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One formatted text per conversation.

    Returns ``conv_id``, ``formatted`` and ``segments``: the same text cut into
    pieces ``{text, loss}``, where ``loss`` marks what a model learns to write,
    the texts of ``learned_role`` without any markup.

    Turns are taken in the order of their number, NULL first; turns with the
    same number are ordered by role and text, so that repeated rows and ties
    come out alike in every run. A NULL role or text counts as empty. Rows
    without a conversation id form one conversation. Empty in, empty out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    grouped = (turns.groupBy(F.col(conv_col).alias("conv_id"))
               .agg(F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))))
                    .alias("turns")))

    def piece(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    def turn_pieces(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.col("turns")[i - 1]["role"])
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), escape(turn["role"]), F.lit(SEP))
        markup = F.when(before == turn["role"], F.lit(SEP)).otherwise(opening)
        return F.array(piece(markup, F.lit(False)), piece(escape(turn["text"]), turn["role"] == learned_role))

    pieces = F.concat(F.flatten(F.transform("turns", turn_pieces)), F.array(piece(F.lit(END), F.lit(False))))
    return (grouped.select("conv_id", pieces.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns ``{role, text}`` of a formatted conversation, as they were before merging and escaping."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(parts: Column) -> Column:
        return F.transform(F.slice(parts, 2, 1 << 30),
                           lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    split_blocks = F.transform(blocks, lambda b: F.split(F.substring_index(b, END, 1), r"<\|im_sep\|>"))
    return F.flatten(F.transform(split_blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to compare with what went in.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each followed by a newline), ``loss_chars`` and ``loss_sha256`` (the
    text under the loss mask) and ``formatted_chars``.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                             learned_text(F.col("segments")).alias("learned"), F.length("formatted").alias("chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
