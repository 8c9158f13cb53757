"""Conversations as training text, with the places of all turns, found from outside the
template: it renders one more turn each time, and what is new is that turn."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (role, text) of each turn to formatted text.
Template = Callable[[list[tuple[str, str]]], str]

PLACES = "array<struct<start: int, text_start: int, text_end: int, end: int>>"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Control strings begin with "<|".  Inside texts a backslash parts the two, after those that already do.
_MARK = re.compile(r"<(\\*)\|")


def escape(text: str) -> str:
    return _MARK.sub(r"<\1\\|", text)


def unescape(text: Column) -> Column:
    """Undoes ``escape`` in a text column."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """A template with a mark around each turn, its role on the first line."""
    return "".join(f"{OPEN}{escape(role)}\n{escape(text)}{CLOSE}\n" for role, text in turns)


def locate(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple] | None, int | None]:
    """The formatted conversation, the places of each turn and its text in it (start,
    text_start, text_end, end), and the first turn at which the template changed what it
    had written before; then there are no places.

    Rendering the turn with two other texts, of one letter each, shows where the text lies
    in it.  All of this costs three renderings a turn."""
    places, before = [], ""
    for n, (role, _) in enumerate(turns, 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return template(turns), None, n
        one, two = (template([*turns[:n - 1], (role, x)])[len(before):] for x in "ab")
        # Without a difference the template leaves this turn's text out.
        head = next((i for i, (x, y) in enumerate(zip(one, two)) if x != y), None)
        start, end = len(before), len(now)
        places.append((start, start + head, end - len(one) + head + 1, end) if head is not None else (start, end, end, end))
        before = now
    return before, places, None


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """(conv_id, formatted, places, rewritten_at) for each conversation of ``turns``
    (conv_id, turn, role, text).

    Places count characters.  ``rewritten_at`` is the number of the turn that made the
    template change earlier text; such a conversation has null places, since no mask fits
    both what it showed then and shows now.  Turns without a number come first; turns of
    one number are ordered by role and text, and repeated rows are repeated turns.  Null
    roles and texts are empty.  Rows without a conv_id belong to no conversation and are
    left out.  A conversation is put together in one task, like any text."""
    @F.pandas_udf(f"formatted string, places {PLACES}, rewritten_at int")
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [locate([(x["role"], x["text"]) for x in conversation], template) for conversation in batch]
            yield pd.DataFrame({"formatted": [x[0] for x in found],
                                "places": [x[1] and [dict(zip(("start", "text_start", "text_end", "end"), p)) for p in x[1]] for x in found],
                                "rewritten_at": pd.Series([x[2] for x in found], dtype="Int32")})

    row = F.struct("turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
            .select("conv_id", formatted.asNondeterministic()("turns").alias("f")).select("conv_id", "f.*"))


def _between(start: str, end: str) -> Callable[[Column], Column]:
    return lambda place: F.substring("formatted", place[start] + 1, place[end] - place[start])


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with a column ``turns`` of (role, text), read back from what
    ``marked_turns`` wrote."""
    role, text = _between("start", "text_start"), _between("text_start", "text_end")
    return formatted.withColumn("turns", F.transform("places", lambda p: F.struct(
        unescape(F.substring(role(p), F.lit(len(OPEN) + 1), F.length(role(p)) - len(OPEN) - 1)).alias("role"),
        unescape(text(p)).alias("text"))))


def training_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what a trainer reads from the formatted text: all turns, and
    the assistant's texts, which alone count for the loss."""
    read = read_turns(format_conversations(turns))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
