r"""Renders conversations as training text that reads back exactly.

A turn is written as ``### role: text``, a line break and ``</turn>``. Texts may hold
these marks themselves, so the rendered turn is parsed again and compared with its
source. Where they differ, a backslash goes before each mark in the text; the
parser takes one off again. The parser is deterministic: an unescaped ``### ``
opens a turn, the first ``: `` ends its role and the first unescaped ``</turn>``
its text. Every whole conversation is parsed once more after it is put together.

All of it is made of Spark's own string and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
MARK = rf"({OPEN}|{CLOSE})"


def escaped(text: Column) -> Column:
    """The text with a backslash before each mark."""
    return F.regexp_replace(text, MARK, r"\\$1")


def unescaped(text: Column) -> Column:
    """Takes one backslash off each mark; the inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"\\" + MARK, "$1")


def _head(role: Column) -> Column:
    """The start of a turn. Whatever is no letter, digit, ``_`` or ``-`` is escaped, so no role can end early."""
    return F.concat(F.lit(OPEN), F.regexp_replace(role, r"([^A-Za-z0-9_-])", r"\\$1"), F.lit(": "))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that rendered text holds, read by its marks alone."""
    pieces = F.split(formatted, r"(?<!\\)" + OPEN)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ": ", 1)
        body = F.split(F.substr(piece, F.length(role) + 3), r"(?<!\\)" + CLOSE, 2)[0]
        return F.struct(
            F.regexp_replace(role, r"(?s)\\(.)", "$1").alias("role"),
            unescaped(F.substr(body, F.lit(1), F.greatest(F.length(body) - 1, F.lit(0)))).alias("text"),  # without the line break of the mark
        )

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(_head(role), text, F.lit(f"\n{CLOSE}\n"))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: its rendered text and the spans a model learns from.

    ``formatted`` joins the turns in the order of ``turn`` (nulls first; ties by
    role, then text, so repeated rows stand side by side). ``loss_spans`` gives
    start and end, in characters of ``formatted``, of each text said by
    ``learned_role``. A null role or text counts as empty; rows without a
    conversation id form one conversation. An empty table gives an empty result.
    Fails if a conversation does not read back as its source, instead of
    returning text that would teach something else.
    """
    source = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    same = parsed_turns(_rendered(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    source = source.withColumn("body", F.when(same, F.col("text")).otherwise(escaped(F.col("text"))))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rendered = _rendered(F.col("role"), F.col("body"))
    placed = (
        source.withColumn("at", F.row_number().over(in_order))
        .withColumn("rendered", rendered)
        .withColumn("start", F.coalesce(F.sum(F.length("rendered").cast("long")).over(before), F.lit(0)) + F.length(_head(F.col("role"))))
        .withColumn("end", F.col("start") + F.length("body"))
    )
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "role", "text", "rendered", "start", "end"))).alias("turns"))
    whole = whole.withColumn("formatted", F.array_join(F.col("turns")["rendered"], ""))
    said = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    learned = F.filter("turns", lambda t: t["role"] == learned_role)
    return whole.select(
        "conv_id",
        F.when(parsed_turns(F.col("formatted")) == said, F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a conversation does not read back as its source"))).alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """What a model learns to say: the text under the loss spans, marks unescaped, nothing between."""
    part = lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(spans, part), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per rendered conversation its size, and digests of the turns and the learned text read back from it."""
    turns = parsed_turns(F.col("formatted"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
