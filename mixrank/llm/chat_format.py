"""Conversations as training text, with Spark expressions only.

A conversation becomes a chain of elements, one for each run of turns by the
same role:

    <turn user>first text<next>second text</turn>
    <turn assistant>answer</turn>

Where a text holds one of these control strings, a backslash is put behind its
`<`; one that already has backslashes there gets one more. So every text can be
read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = "(/turn>|turn |next>)"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, rf"<(\\*){_CONTROL}", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, rf"<\\(\\*){_CONTROL}", "<$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation: conv_id, formatted and loss.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by turn, then role and text; a null role or text is empty, and a null turn
    comes first. Repeated rows stay repeated turns, and turns without conv_id are one conversation. `loss` lists the
    spans (start from 0, length, in characters) that a model is trained on: the
    text of each assistant turn, as escaped.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, F.lit("</turn>\n")).otherwise(F.lit("")), F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">"))
        return F.struct(F.when(same, F.lit("<next>")).otherwise(opening).alias("before"), turn["text"].alias("text"),
                        (turn["role"] == "assistant").alias("learned"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    nowhere = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start: bigint, length: bigint>>)").alias("spans"))

    def place(acc: Column, p: Column) -> Column:
        start, size = acc["at"] + F.length(p["before"]), F.length(p["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size).alias("at"), F.when(p["learned"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    text = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit("</turn>\n"))
    return pieces.select("conv_id", text.alias("formatted"), F.aggregate("pieces", nowhere, place)["spans"].alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and the learned text of formatted conversations.

    Adds to the columns of `format_conversations`: turns (role and text of each,
    in order) and learned (the text under the loss spans, unescaped, with nothing
    between the spans).
    """
    def turns(element: Column) -> Column:
        role = F.url_decode(F.regexp_extract(element, "^<turn ([^>]*)>", 1))
        body = F.regexp_replace(element, "^<turn [^>]*>", "")
        return F.transform(F.split(body, "<next>", -1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    elements = F.filter(F.split("formatted", "</turn>\n", -1), lambda e: e != "")
    learned = F.transform("loss", lambda s: unescaped(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("*", F.flatten(F.transform(elements, turns)).alias("turns"), F.array_join(learned, "").alias("learned"))
