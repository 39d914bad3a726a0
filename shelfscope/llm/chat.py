"""Chat formatting: every assistant turn becomes a training example of its own.

An example is the whole conversation up to and including one assistant turn,
and only that turn's text carries loss. Examples of one conversation are
prefixes of the same formatted text, so the text is kept once per conversation
and an example is stored as (number of turns before it, reply). ``examples``
expands them to one row each, with the whole prompt where it is read.

The template writes a turn as ``<|role|>ROLE<|text|>TEXT<|end|>``. Inside roles
and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so nothing a user
typed can open or close a turn, and ``unescape`` gives the original back.

Turns are ordered by (turn, role, text). A null role or text counts as empty;
rows with a null conversation id form one conversation. Conversations without
an assistant turn are formatted and have no example. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
REPLYING_ROLE = "assistant"


def escape(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``turns`` (formatted turns, whose
    concatenation is the conversation's text) and ``examples`` (per assistant
    turn: ``context_turns`` before it and the escaped ``reply`` under loss)."""
    said = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            escape(F.coalesce(F.col("role"), F.lit(""))).alias("role"),
            escape(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
        ).alias("said"))
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    numbered = F.transform("said", lambda t, i: F.struct(
        i.alias("context_turns"), t["role"].alias("role"), t["text"].alias("reply")))
    return ordered.select(
        "conv_id",
        F.transform("said", lambda t: F.concat(
            F.lit(ROLE), t["role"], F.lit(TEXT), t["text"], F.lit(END))).alias("turns"),
        F.transform(
            F.filter(numbered, lambda t: t["role"] == REPLYING_ROLE),
            lambda t: F.struct(t["context_turns"], t["reply"])).alias("examples"))


def examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``context_turns``, ``prompt``
    (all earlier turns and the opened reply turn, no loss) and ``completion``
    (the reply and its end mark)."""
    one = formatted.select("conv_id", "turns", F.explode("examples").alias("e"))
    return one.select(
        "conv_id", F.col("e.context_turns").alias("context_turns"),
        F.concat(
            F.array_join(F.slice("turns", F.lit(1), F.col("e.context_turns")), ""),
            F.lit(ROLE + REPLYING_ROLE + TEXT)).alias("prompt"),
        F.concat(F.col("e.reply"), F.lit(END)).alias("completion"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the formatted text again: ``conv_id``, ``said`` (role and text of
    each turn), ``trained`` (all text under loss, from the expanded examples),
    ``n_examples`` and ``formatted_chars``."""
    reply = F.struct("context_turns", F.expr(f"left(completion, char_length(completion) - {len(END)})").alias("reply"))
    replies = examples(formatted).groupBy(F.col("conv_id").alias("_conv")).agg(F.sort_array(F.collect_list(reply)).alias("replies"))
    whole = formatted.select("conv_id", F.array_join("turns", "").alias("text")).join(
        replies, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    closed = F.split("text", r"<\|end\|>")  # the last part follows the last end mark and is empty
    parts = whole.select("*", F.slice(closed, F.lit(1), F.size(closed) - 1).alias("parts"))
    return parts.select(
        "conv_id",
        F.transform("parts", lambda p: F.struct(
            unescape(F.substring(F.substring_index(p, TEXT, 1), len(ROLE) + 1, 2**31 - 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"))).alias("said"),
        F.coalesce(F.array_join(F.transform("replies", lambda e: unescape(e["reply"])), ""), F.lit("")).alias("trained"),
        F.coalesce(F.size("replies"), F.lit(0)).cast("bigint").alias("n_examples"),
        F.char_length("text").cast("bigint").alias("formatted_chars"))


def digests(formatted: DataFrame) -> DataFrame:
    """Turn counts, lengths and SHA-256 digests of what ``read_back`` finds."""
    return read_back(formatted).select(
        "conv_id",
        F.size("said").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("said", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
