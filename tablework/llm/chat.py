"""Formats conversations as single training texts, and reads them back.

A user's turns stand between ``[INST]`` and ``[/INST]``, an assistant's between ``<s>`` and
``</s>``, those of any other role between ``[ROLE]`` and ``[/ROLE]`` with the role's name first.
Neighbouring turns of one role share one pair of marks, with ``[NEXT]`` between
them.  Marks that occur inside a text are escaped by a tilde after their bracket
(``[/INST]`` becomes ``[~/INST]``, ``[~/INST]`` becomes ``[~~/INST]``), so every text
comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = r"(/?INST\]|/?ROLE\]|NEXT\]|TEXT\]|/?s>)"
_BLOCK = r"(?s)(?:\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[/ROLE\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(~*){_MARK}", "$1$2~$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(~*)~{_MARK}", "$1$2$3")


def _merged(turns: Column) -> Column:
    """Turns in order -> blocks of neighbouring turns with one role, their escaped texts joined by ``[NEXT]``.

    The places where the role changes cut the array, so each text is copied once.
    """
    starts = F.filter(F.sequence(F.lit(1), F.size(turns)), lambda i: (i == 1) | ~F.element_at(turns, i)["role"].eqNullSafe(
        F.try_element_at(turns, F.greatest(i - 1, F.lit(1)))["role"]))
    return F.transform(starts, lambda start, k: F.struct(
        F.element_at(turns, start)["role"].alias("role"),
        F.array_join(F.transform(
            F.slice(turns, start, F.coalesce(F.get(starts, k + 1), F.size(turns) + 1) - start), lambda t: t["text"]),
            "[NEXT]").alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, segments, formatted)``, one row per conversation.

    ``segments`` are pieces ``(text, loss)`` that add up to ``formatted``; the model learns from those
    with ``loss``, the words of the assistant.  Rows are taken by ``turn``, then role, then text, nulls first;
    repeated rows are repeated turns.  A null text or role is an empty one, and rows with a null ``conv_id``
    form one conversation.  Other columns are ignored.  A conversation is one
    text and so one row; it must fit into a task's memory.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("row"))
    blocks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")).select(
        "conv_id", _merged(F.col("turns")).alias("blocks"))

    def marked(block: Column) -> Column:
        piece = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        return (F.when(block["role"] == "user", F.array(piece(F.concat(F.lit("[INST]"), block["text"], F.lit("[/INST]")))))
                .when(block["role"] == "assistant",
                      F.array(piece(F.lit("<s>")), piece(block["text"], True), piece(F.lit("</s>"))))
                .otherwise(F.array(piece(F.concat(F.lit("[ROLE]"), escaped(block["role"]), F.lit("[TEXT]"), block["text"],
                                                  F.lit("[/ROLE]"))))))

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", marked)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The array of turns ``(role, text)`` that a formatted conversation was made from."""
    def turns(block: Column) -> Column:
        named = block.startswith("[ROLE]")
        role = (F.when(named, unescaped(F.substring_index(F.substring(block, 7, 2**31 - 1), "[TEXT]", 1)))
                .when(block.startswith("<s>"), F.lit("assistant")).otherwise(F.lit("user")))
        texts = F.regexp_replace(block, r"(?s)^(?:\[INST\]|<s>|\[ROLE\].*?\[TEXT\])|(?:\[/INST\]|</s>|\[/ROLE\])$", "")
        return F.transform(F.split(texts, r"\[NEXT\]", -1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_BLOCK), F.lit(0)), turns))


def read_loss_text(segments: Column) -> Column:
    """Everything the model learns from in a conversation: the assistant's texts in order, nothing between."""
    learned = F.filter(segments, lambda s: s["loss"])
    texts = F.flatten(F.transform(learned, lambda s: F.split(s["text"], r"\[NEXT\]", -1)))
    return F.array_join(F.transform(texts, unescaped), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what is read back from formatted conversations."""
    turns, loss = read_turns(F.col("formatted")), read_loss_text(F.col("segments"))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
