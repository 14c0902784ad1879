"""Chat conversations as training text, with the place of every turn.

A template is any function from a list of turns (``{"role": ..., "text": ...}``)
to text, and nothing else is known about it.  Successive prefixes of a
conversation are rendered, and each output is compared with the one before it:
what is new belongs to the new turn.  Rendering the turn with two different
one-letter texts shows where its own text lies.  A template that changes the
text of earlier turns when one is added is detected, because places found
before would then be wrong.

Long conversations are rendered in pieces of bounded length.  All but the first
stand behind a short made-up exchange, whose output is cut off again, so that
the template does not take them for a beginning.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict]], str]

#: Turns in a piece of a conversation.
TURNS = 64
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that mark turns here or in other common templates.
CONTROLS = [START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]


def escaping(controls: list[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that break control strings in a text by a backslash after their first character, and mend them."""
    first, rest = "".join({re.escape(c[0]) for c in controls}), "|".join(re.escape(c[1:]) for c in controls)
    if any(c[0] in other[1:] for c in controls for other in controls):
        raise ValueError("a control string may not begin within another one")
    whole, broken = re.compile(rf"([{first}])(?=\\*(?:{rest}))"), re.compile(rf"([{first}])\\(?=\\*(?:{rest}))")
    return lambda text: whole.sub(r"\1\\", text), lambda text: broken.sub(r"\1", text)


def marked_turns(turns: list[dict]) -> str:
    """Each turn as start mark, role, middle mark, text and end mark; marks inside roles and texts are escaped."""
    escape, _ = escaping(CONTROLS)
    return "".join(f"{START}{escape(turn['role'])}{MIDDLE}{escape(turn['text'])}{END}" for turn in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`marked_turns` wrote."""
    _, mend = escaping(CONTROLS)
    return [(mend(role), mend(text)) for role, text in (turn.removeprefix(START).split(MIDDLE) for turn in formatted.split(END)[:-1])]


def common_prefix(a: str, b: str) -> int:
    """How many characters two texts share from their start."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def render_turns(turns: list[dict], render: Template, begins: bool = True) -> tuple[str, str, list[tuple[str, int, int]] | None]:
    """The turns as text, what the template puts after a last turn, and role,
    start and end of each turn's own text; None if the template changes
    earlier turns or doesn't write a text in one piece."""
    history = [] if begins else [{"role": r, "text": "0"} for r in (["user"] if turns[0]["role"] == "assistant" else ["user", "assistant"])]
    before, cut, ended, places = render(history) if history else "", 0, 0, []
    for number, turn in enumerate(turns):
        after = render([*history, turn])
        same = common_prefix(before, after)
        if not number and not begins:
            cut = same
        one, other = (render([*history, {**turn, "text": text}]) for text in "01")
        start = common_prefix(one, other)
        rest = one[start + 1:]
        found = rest == other[start + 1:] and after.startswith(one[:start]) and after.endswith(rest) and len(after) >= start + len(rest)
        if places is not None:
            places = [*places, (turn["role"], start - cut, len(after) - len(rest) - cut)] if found and same >= ended else None
        before, ended = after, len(after) - len(rest)
        history.append(turn)
    text = common_prefix(before, render([*history, {"role": "assistant" if turns[-1]["role"] == "user" else "user", "text": "0"}]))
    return before[cut:text], before[text:], places


def format_conversations(turns: DataFrame, render: Template = marked_turns) -> DataFrame:
    """``conv_id, piece, n_turns, formatted, tail, places, whole``: every conversation in pieces.

    ``turns`` holds ``conv_id, turn, role, text``.  The texts of a
    conversation's pieces in order, with the ``tail`` of the last, are its
    formatted text; ``whole`` marks conversations of one piece.  ``places``
    gives role, start and end of each turn's text in ``formatted``.  It is null
    for a template that changes earlier turns.

    Turns are sorted by number, then role, then text.  Null roles and texts
    count as empty, null numbers come first, repeated rows count each, and
    turns from number 64 on continue a conversation even if its start is
    missing.  An empty table gives no rows."""
    part = F.greatest(F.lit(0), F.floor(F.coalesce("turn", F.lit(0)) / TURNS)).cast("long")
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), part.alias("part"), F.lit(1).alias("is_turn"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    goes_on = rows.where("part > 0").select("conv_id").distinct().selectExpr("conv_id", "0L AS part", "0 AS is_turn")
    order = ["conv_id", "part", "is_turn", "turn", "role", "text"]
    work = rows.unionByName(goes_on, allowMissingColumns=True).repartition("conv_id", "part").sortWithinPartitions(*order)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key, number, longer = [], None, 0, False

        def piece(last: bool) -> tuple:
            text, tail, places = render_turns(held, render, begins=key[1] == 0 and number == 0)
            return *key, number, len(held), text, tail, places, last and key[1] == 0 and number == 0 and not longer

        names = ["conv_id", "part", "block", "n_turns", "formatted", "tail", "places", "whole"]
        for batch in batches:
            done = []
            for conv, part, is_turn, role, text in zip(batch["conv_id"], batch["part"], batch["is_turn"], batch["role"], batch["text"]):
                if (conv, part) != key:
                    if held:
                        done.append(piece(last=True))
                    held, key, number, longer = [], (conv, part), 0, False
                if not is_turn:
                    longer = True
                    continue
                if len(held) == TURNS:
                    done.append(piece(last=False))
                    held, number = [], number + 1
                held.append({"role": role, "text": text})
            yield pd.DataFrame(done, columns=names)
        if held:
            yield pd.DataFrame([piece(last=True)], columns=names)

    out = work.mapInPandas(pieces, "conv_id string, part long, block long, n_turns long, formatted string, tail string, "
                                   "places array<struct<role: string, start: long, end: long>>, whole boolean")
    return out.select(F.col("conv_id").cast(turns.schema["conv_id"].dataType).alias("conv_id"), F.struct("part", "block").alias("piece"), "n_turns", "formatted", "tail", "places", "whole")


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`format_conversations` in the
    default template, read back from its text.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_chars`` and ``loss_sha256`` the texts of the assistant's turns, and
    ``formatted_chars`` counts the formatted text.  Conversations of many
    pieces are hashed piece by piece, so none is held whole."""

    def read(formatted: pd.Series, places: pd.Series) -> pd.DataFrame:
        _, mend = escaping(CONTROLS)
        turns = ["".join(f"{role}\n{text}\n" for role, text in read_turns(f)) for f in formatted]
        loss = ["".join(mend(f[p["start"]:p["end"]]) for p in own if p["role"] == "assistant") for f, own in zip(formatted, places)]
        return pd.DataFrame({"turns": turns, "loss": loss})

    back = pieces.withColumn("read", F.pandas_udf(read, "turns string, loss string")("formatted", "places"))

    def content(column: str) -> Column:
        return F.when(F.col("whole"), F.sha2(F.col(column).cast("binary"), 256)).otherwise(F.col(column)).alias(column)

    parts = (back.select(F.col("conv_id").cast("string").alias("conv_id"), "piece", "whole", "n_turns", "read.*", F.length("read.loss").alias("loss_chars"),
                         (F.length("formatted") + F.length("tail")).alias("formatted_chars"))
             .select("conv_id", "piece", "whole", "n_turns", "loss_chars", "formatted_chars", content("turns"), content("loss")))

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        now, sums, hashes = None, [], []
        names = ["conv_id", "n_turns", "loss_chars", "formatted_chars", "turns_sha256", "loss_sha256"]
        for batch in batches:
            done = []
            for conv, whole, turns, loss, *counts in zip(batch["conv_id"], batch["whole"], batch["turns"], batch["loss"],
                                                         batch["n_turns"], batch["loss_chars"], batch["formatted_chars"]):
                if whole:
                    done.append((conv, *counts, turns, loss))
                    continue
                if not hashes or conv != now:
                    if hashes:
                        done.append((now, *sums, *(h.hexdigest() for h in hashes)))
                    now, sums, hashes = conv, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                sums = [a + b for a, b in zip(sums, counts)]
                for total, text in zip(hashes, (turns, loss)):
                    total.update(text.encode())
            yield pd.DataFrame(done, columns=names)
        if hashes:
            yield pd.DataFrame([(now, *sums, *(h.hexdigest() for h in hashes))], columns=names)

    columns = "conv_id string, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInPandas(combine, columns)
            .select(F.col("conv_id").cast(pieces.schema["conv_id"].dataType).alias("conv_id"), "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))
