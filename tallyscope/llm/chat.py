"""Conversations as training examples: one per assistant turn, with everything said before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn reads <|role|>text<|end|>.
OPEN, SHUT, END = "<|", "|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Text in which no mark of the template can occur; `plain` restores it."""
    for mark, safe in (("\\", "\\\\"), (OPEN, "<\\|"), (SHUT, "|\\>")):
        text = F.replace(text, F.lit(mark), F.lit(safe))
    return text


def plain(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expands every conversation into one example per assistant turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null
    role or text counts as empty, turns with one number go by role and text, and
    repeated rows stay.  Returns ``conv_id``, ``n_turns`` (turns in the example),
    ``formatted`` and the characters [``loss_start``, ``loss_end``) of the reply,
    the only part to train on.  Turns after the last reply form one more example
    with nothing to train on, so that no text is lost.  A conversation is put
    together in one task, since its last example holds all of it.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opened = lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(SHUT))
    formatted = grouped.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), opened(t).alias("opening"), escaped(t["text"]).alias("text"))).alias("turns"),
    ).withColumn("lines", F.transform("turns", lambda t: F.concat(t["opening"], t["text"], F.lit(END))))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (F.element_at("turns", n)["role"] == "assistant") | (n == F.size("turns")))
    last = F.element_at("turns", F.col("n"))
    example = formatted.select("conv_id", "turns", "lines", F.explode(ends).alias("n")).select(
        "conv_id", "n", last.alias("last"), F.array_join(F.slice("lines", F.lit(1), F.col("n") - 1), "").alias("context")
    )
    start = F.char_length("context") + F.char_length("last.opening")
    trained = F.when(F.col("last.role") == "assistant", F.char_length("last.text")).otherwise(0)
    return example.select(
        "conv_id",
        F.col("n").cast("bigint").alias("n_turns"),
        F.concat("context", "last.opening", "last.text", F.lit(END)).alias("formatted"),
        start.cast("bigint").alias("loss_start"),
        (start + trained).cast("bigint").alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, an array of role and text."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            plain(F.regexp_extract(part, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
            plain(F.regexp_replace(part, r"(?s)^<\|.*?\|>", "")).alias("text"),
        ),
    )


def read_loss(example: DataFrame) -> Column:
    """The text of an example that is trained on, as it was before formatting."""
    return plain(F.substr(example["formatted"], (example["loss_start"] + 1).cast("int"), (example["loss_end"] - example["loss_start"]).cast("int")))
