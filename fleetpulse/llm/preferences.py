"""Training examples from preferences: a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
TURN_START, TURN_END = "<|{}|>\n", "\n<|end|>\n"
TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    before, after = TURN_START.split("{}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """A conversation as one string: each turn has a header with its role and an end mark."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(_header(turn), _body(turn))), "")


def trained_spans(turns: Column) -> Column:
    """Character ranges (start, stop) of the rendered turns that the model learns to write: its own texts and end marks."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int,role:string>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(_body(turn))
        span = F.struct(begin.alias("start"), end.alias("stop"), turn["role"].alias("role"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.filter(F.aggregate(turns, start, add)["spans"], lambda span: span["role"] == TRAINED_ROLE)
    return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["stop"].alias("stop")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render preference pairs for training.

    ``pairs`` holds ``pair_id`` and the conversations ``chosen`` and ``rejected`` (arrays of role and text). Their
    longest common run of first turns becomes the ``prompt``, rendered once; what follows are the completions
    ``chosen`` and ``rejected``, each with the character ranges that count for the loss (``chosen_spans``,
    ``rejected_spans``). ``shared_turns`` is the number of turns in the prompt.

    Turns are equal if role and text are, nulls included. A null conversation has no turns; equal conversations
    leave two empty completions. Repeated rows each get a result; other columns are ignored.
    """
    none = F.expr(f"cast(array() as {TURNS})")
    rows = pairs.select("pair_id", *(F.coalesce(F.col(side).cast(TURNS), none).alias(side) for side in ("chosen", "rejected")))
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True).cast("int")
    rows = rows.withColumn("shared_turns", F.when(first > 0, first - 1).otherwise(F.size("chosen")))
    rest = {side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0))) for side in ("chosen", "rejected")}
    rows = rows.select("pair_id", "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("prompt"), *(x.alias(side) for side, x in rest.items()))
    return rows.select(
        "pair_id",
        "shared_turns",
        render(F.col("prompt")).alias("prompt"),
        render(F.col("chosen")).alias("chosen"),
        trained_spans(F.col("chosen")).alias("chosen_spans"),
        render(F.col("rejected")).alias("rejected"),
        trained_spans(F.col("rejected")).alias("rejected_spans"),
    )
