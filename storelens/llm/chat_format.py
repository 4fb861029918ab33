"""Chat transcripts as training text, with the parts that a model learns marked.

A template states which roles may follow each role, which roles' texts are
learned, and the control strings around role and text. The roles are the states
of a machine that reads a conversation's turns in order: a turn whose role may
not follow the one before is reported, and written all the same. All work is
done by built-in Spark expressions.

Control strings begin with ``<|``. A text or role that holds ``<|`` itself gets
a backslash in between, one more than it may have there already, so no text can
open or close a turn and reading restores every text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = "<|"
START = ""  # the machine's state before the first turn


class ChatTemplate(NamedTuple):
    """How turns are written, which of them may follow each other, and which are learned."""

    open: str                           # before a role
    between: str                        # between role and text
    close: str                          # after a text
    moves: dict[str, tuple[str, ...]]   # roles that may follow each role, and START
    last: tuple[str, ...]               # roles that may end a conversation
    learned: tuple[str, ...]            # roles whose texts count for the loss


CHAT = ChatTemplate(
    open="<|im_start|>", between="<|im_sep|>", close="<|im_end|>",
    moves={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",), learned=("assistant",))


def escaped(text: Column) -> Column:
    """``text`` without any control string; ``unescaped`` restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``conv``, ``segments``, ``misplaced`` and ``complete``: one row for each conversation.

    ``segments`` is an array of (text, loss); its texts joined are the training
    text, and a model learns those with ``loss``. ``misplaced`` lists the turns
    (from 1) whose role may not follow the one before, and ``complete`` tells
    whether the last role may end a conversation.

    Turns are ordered by ``turn``, a null first, and then by role and text;
    repeated rows are turns of their own. A null role or text counts as empty,
    and rows without a ``conv`` form a conversation of their own. Other columns
    are ignored. A conversation becomes one row, so it must stay below 2 GB.
    """
    if not all(mark.startswith(CONTROL) for mark in (template.open, template.between, template.close)):
        raise ValueError(f"control strings must begin with {CONTROL}")
    empty = F.lit("")
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"),
                    F.coalesce(text, empty).alias("text"))
    rows = turns.select(F.col(conv).alias("conv"), said.alias("said")).groupBy("conv").agg(
        F.sort_array(F.collect_list("said")).alias("said"))

    def segments(t: Column) -> Column:
        part = lambda piece, loss: F.struct(piece.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), escaped(t["role"]), F.lit(template.between))
        return F.array(part(head, F.lit(False)), part(escaped(t["text"]), t["role"].isin(*template.learned)),
                       part(F.lit(template.close), F.lit(False)))

    def misplaced(t: Column, i: Column) -> Column:
        before = F.get("said", i - 1)["role"]
        legal = (i == 0) & t["role"].isin(*template.moves[START])
        for state, following in template.moves.items():
            if state != START:
                legal |= (i > 0) & (before == state) & t["role"].isin(*following)
        return F.when(~legal, i + 1)

    return rows.select(
        F.col("conv").alias(conv), F.flatten(F.transform("said", segments)).alias("segments"),
        F.array_compact(F.transform("said", misplaced)).alias("misplaced"),
        F.element_at("said", -1)["role"].isin(*template.last).alias("complete"))


def training_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What a model learns of a formatted conversation, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a training text, as an array of (role, text)."""
    quoted = lambda mark: rf"\Q{mark}\E"

    def turn(piece: Column) -> Column:
        parts = F.split(piece, quoted(template.between))
        role = F.substring(F.get(parts, F.lit(0)), len(template.open) + 1, 1 << 30)
        return F.struct(unescaped(role).alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text"))

    pieces = F.split(text, quoted(template.close))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def digests(formatted: DataFrame, template: ChatTemplate = CHAT, conv: str = "conv_id") -> DataFrame:
    """Lengths and checksums of formatted conversations, taken from what reading them gives back.

    ``turns_sha256`` covers each turn's role and text, a line end after both;
    ``loss_sha256`` and ``loss_chars`` cover the learned texts.
    """
    texts = formatted.select(conv, training_text(F.col("segments")).alias("text"),
                             learned_text(F.col("segments")).alias("learned"), "misplaced", "complete")
    read = texts.withColumn("turns", read_turns(F.col("text"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conv, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"), F.size("misplaced").alias("n_misplaced"), "complete")
