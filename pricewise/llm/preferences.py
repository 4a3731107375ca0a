"""Chosen and rejected conversations as one prompt with two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rendered(turn: Column) -> Column:
    """A turn between its markers; markers inside its text lose their bars, so that no text can forge a turn."""
    plain = [F.regexp_replace(F.coalesce(turn[part], F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>") for part in ("role", "text")]
    return F.concat(F.lit(START), plain[0], F.lit("\n"), plain[1], F.lit(END + "\n"))


def completion(turns: Column, learn: str) -> Column:
    """The turns as segments of text, each with whether a model learns from it."""
    return F.transform(turns, lambda turn: F.struct(rendered(turn).alias("text"), turn["role"].eqNullSafe(learn).alias("learn")))


def mask(segments: Column) -> Column:
    """Where the segments to learn from lie in the joined text."""
    spans = F.transform(segments, lambda part, k: F.struct(
        F.aggregate(F.slice(segments, 1, k), F.lit(0), lambda total, before: total + F.length(before["text"])).alias("start"),
        F.length(part["text"]).alias("length"), part["learn"].alias("learn")))
    return F.transform(F.filter(spans, lambda span: span["learn"]), lambda span: F.struct(span["start"], span["length"]))


def preference_examples(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected", learn: str = "assistant") -> DataFrame:
    """Split each pair of conversations at the end of their longest common run of first turns.

    Both columns are arrays of turns with ``role`` and ``text``. The common turns
    are rendered once as ``prompt``. Each side's other turns are its completion:
    the text, and a mask of the stretches to learn from, which are the turns of
    the role ``learn``, as ``start`` and ``length`` in characters of the completion.

    A NULL conversation counts as empty, and NULL parts of turns are equal to
    each other and render as nothing. Equal conversations have empty completions.
    All other columns are kept, also those that repeat; columns of the names
    below are replaced.

    Adds ``prompt, prompt_turns, chosen_text, chosen_mask, rejected_text, rejected_mask``.
    """
    turn = "array<struct<role:string,text:string>>"
    sides = {"chosen": chosen, "rejected": rejected}
    none = F.array().cast(turn)
    a, b = (F.coalesce(F.transform(F.col(c), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).cast(turn), none)
            for c in (chosen, rejected))
    equal = F.zip_with(F.slice(a, 1, F.least(F.size(a), F.size(b))), F.slice(b, 1, F.least(F.size(a), F.size(b))),
                       lambda x, y: x.eqNullSafe(y))
    first = F.array_position(equal, False)
    common = F.when(first > 0, first - 1).otherwise(F.size(equal)).cast("int")
    made = pairs.withColumns({"prompt_turns": common, "prompt": F.array_join(
        F.transform(F.slice(a, 1, common), rendered), "")})
    # Columns for the time being, named unlike any that is there.
    longest = max(map(len, pairs.columns))
    segments = {side: f"{side}_segments".ljust(longest + 1, "_") for side in sides}
    made = made.withColumns({segments[side]: completion(F.slice(turns, F.col("prompt_turns") + 1, F.size(turns)), learn)
                             for side, turns in zip(sides, (a, b))})
    for side in sides:
        parts = F.col(segments[side])
        made = made.withColumns({f"{side}_text": F.array_join(F.transform(parts, lambda part: part["text"]), ""),
                                 f"{side}_mask": mask(parts)})
    return made.drop(*segments.values())
