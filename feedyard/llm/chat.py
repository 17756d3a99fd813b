"""Chat formatting: turns become one training text per conversation, with a loss mask, and can be read back.

A conversation is written as one message for each run of turns with the same role:

    <|turn|>role<|text|>first text<|part|>next text of the same role<|end|>

Every control string starts with ``<|``.  Inside roles and texts a ``<``, any number of backslashes and a
``|`` get one more backslash, so no text can hold a control string and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.columns import let

BLOCK = 256  # turns of a conversation gathered together before the conversation is


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: the id, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` in order into (``text``, ``loss``): training counts the loss on segments
    marked so, which are the texts of ``learn_role`` without the template around them.

    Turns are put in order of ``turn_col``, then role, then text; a null turn number comes first, a null
    role or text counts as empty, repeated turns stay, and turns with a null id form one conversation.  An
    empty table gives no rows.  Turns are gathered in blocks before whole conversations, so that a very long one meets as a
    few large rows; it has to fit in one value (2 GB), as its text does.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    gathered = (
        turns.select(F.col(id_col).alias("id"), turn.alias("turn"))
        .groupBy("id", F.floor(F.col("turn.turn") / BLOCK).alias("block"))
        .agg(F.collect_list("turn").alias("turns"))
        .groupBy("id")
        .agg(F.flatten(F.collect_list("turns")).alias("turns"))
    )

    def messages(turns: Column) -> Column:
        """Adjacent turns with one role, merged to (role, texts)."""
        last = F.size(turns) - 1
        starts = F.filter(
            F.sequence(F.lit(0), last), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"])
        )
        return let(
            starts,
            lambda at: F.transform(
                at,
                lambda start, k: F.struct(
                    F.get(turns, start)["role"].alias("role"),
                    F.slice(turns, start + 1, F.coalesce(F.get(at, k + 1), last + 1) - start)["text"].alias("texts"),
                ),
            ),
        )

    def segments(message: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        plain = F.lit(False)
        texts = F.transform(
            message["texts"],
            lambda text, k: F.array(
                piece(F.when(k == 0, "<|text|>").otherwise("<|part|>"), plain),
                piece(escape(text), message["role"] == learn_role),
            ),
        )
        head = piece(F.concat(F.lit("<|turn|>"), escape(message["role"])), plain)
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit("<|end|>"), plain)))

    merged = gathered.select("id", let(F.array_sort("turns"), messages).alias("messages"))
    cut = merged.select("id", F.flatten(F.transform("messages", segments)).alias("segments"))
    return cut.select(F.col("id").alias(id_col), F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), in order."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        return let(
            F.split(message, r"<\|(?:turn|text|part)\|>"),
            lambda parts: F.transform(
                F.slice(parts, 3, F.size(parts) - 2),
                lambda text: F.struct(unescape(parts[1]).alias("role"), unescape(text).alias("text")),
            ),
        )

    return F.flatten(F.transform(messages, turns))


def loss_text(segments: Column) -> Column:
    """All text that training counts the loss on, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read back, from the output alone, digests of their turns and of the text to learn."""
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
