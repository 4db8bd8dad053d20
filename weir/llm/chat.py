"""Training texts from chat logs.

Chat systems log events, not finished messages: a message arrives in streamed pieces (``delta``),
can be replaced as a whole (``edit``) or thrown away and begun again (``regenerate``).
``fold_events`` rebuilds the final messages from such a log, ``format_conversations`` renders them
with a template that marks the turns, and ``parse_conversations`` reads them back.

The template is ``<turn ROLE>TEXT</turn>`` and a line feed. The characters that its marks are made
of are escaped inside roles and texts, so no text can imitate a mark and parsing gives every text
back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Escapes of the template's control characters; the backslash itself comes first.
ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))
OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Inverse of ``escape``: every backslash in an escaped text begins an escape."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` of a log of events.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation), ``turn`` (the message the
    event belongs to), ``role``, ``kind`` (``delta``, ``edit`` or ``regenerate``) and ``text``. A
    message is the text of its last ``edit`` or ``regenerate`` followed by all later deltas; its
    role is that of its last event. NULL texts add nothing, and a message without text stays, as
    an empty one. Events that tie on ``seq`` are taken in the order of their text, exact repeats
    of an event count once, and NULL turns form one message.
    """
    last_start = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    steps = F.array_sort(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "turn").agg(
        F.max(F.struct("seq", "role"))["role"].alias("role"), last_start.alias("start"), steps.alias("steps")
    )
    alive = F.filter("steps", lambda e: F.col("start").isNull() | (e["seq"] >= F.col("start")))
    return folded.select("conv_id", "turn", "role", F.array_join(F.transform(alive, lambda e: e["text"]), "").alias("text"))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row ``conv_id, n_turns, formatted, loss_spans`` per conversation.

    ``messages`` has ``conv_id, turn, role, text``; turns are put in order (NULL first, ties by role
    and text), NULL roles and texts are empty. ``loss_spans`` lists where the texts of the role
    ``learn_from`` stand in ``formatted``, as ``start`` (from 0) and ``length`` in code points: the
    characters that a model learns to produce.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    heads = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(">")).alias("head"),
        escape(t["text"]).alias("body"),
        (t["role"] == learn_from).alias("learn"),
    ))
    parts = turns.select("conv_id", heads.alias("parts"))
    # One pass from left to right carries the offset at which the next turn begins.
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["head"])
        size = F.char_length(part["body"]).cast("bigint")
        here = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size + len(CLOSE)).alias("at"),
            F.when(part["learn"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"),
        )

    return parts.select(
        "conv_id",
        F.size("parts").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("parts", start, step)["spans"].alias("loss_spans"),
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each turn) and ``learned`` (the texts under ``loss_spans``,
    in order), both read from ``formatted``."""
    pieces = F.split("formatted", CLOSE)
    turns = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), ">", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, ">") + 1)).alias("text"),
        ),
    )
    learned = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    return formatted.withColumns({"turns": turns, "learned": learned})
