"""Formatting conversations as training text.

Each run of turns by one role becomes a block:

    <turn assistant>
    first message<turn/>second message</turn>

Inside a message, whatever could be read as one of these marks gets a backslash after its
``<`` (one more if it has some already), so that formatting can be undone. Only what an
assistant says is learned; ``mask`` gives the lengths of the stretches of text that are
skipped and learned in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
BETWEEN, CLOSE = "<turn/>", "</turn>\n"

_BLOCK = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*/?turn)")


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``mask``, an array of lengths in characters: skipped,
    learned, skipped, learned and so on. Turns stand in order of ``turn``, those without one
    first, ties by role and text. A null text or role counts as empty; a null conv_id is a
    conversation of its own. Repeated rows are turns of their own; other columns are ignored.
    A conversation is one value, so its turns have to fit in one row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    roles = talks.withColumn("roles", F.col("turns.role"))

    def part(turn: Column, at: Column) -> Column:
        # get() gives null before the first and after the last turn
        starts = ~F.get("roles", at - 1).eqNullSafe(turn["role"])
        ends = ~F.get("roles", at + 1).eqNullSafe(turn["role"])
        return F.struct(
            F.when(starts, F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">\n")))
            .otherwise(BETWEEN).alias("before"),
            _escaped(turn["text"]).alias("text"),
            F.when(ends, CLOSE).otherwise("").alias("after"),
            (turn["role"] == LEARNED_ROLE).alias("learned"))

    parts = roles.select("conv_id", F.transform("turns", part).alias("parts"))
    lengths = F.transform("parts", lambda p: F.when(p["learned"], F.array(
        F.length(p["before"]), F.length(p["text"]), F.length(p["after"]), F.lit(0)))
        .otherwise(F.array(F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"]), F.lit(0))))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
        .alias("formatted"),
        F.flatten(lengths).alias("mask"))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    for role, messages in _BLOCK.findall(formatted):
        for message in messages.split(BETWEEN):
            yield unquote_plus(role), unescape(message)


def learned_text(formatted: str, mask: list[int]) -> Iterator[str]:
    """The unescaped stretches of text that ``mask`` marks as learned."""
    at = 0
    for i, length in enumerate(mask):
        if i % 2 and length:
            yield unescape(formatted[at:at + length])
        at += length


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)
