"""Chat formatting: conversations as one training text each, with a loss mask.

Turns are sorted, adjacent turns of one role share a header, and everything is
joined by Spark expressions.  Control strings inside texts are escaped, so the
turns can be read back exactly from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """The text with no ``<|`` left in it, so that no control string can appear."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n|"), F.lit("\n")))


def format_chats(turns: DataFrame, train_on: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    ``turns`` has conv_id, turn, role, text.  Turns are sorted by turn, then
    role and text, nulls first; null roles and texts count as empty and
    repeated rows stay repeated turns.  Adjacent turns of one role share one
    header and are divided by a control string of their own.  ``segments``
    cuts ``formatted`` into pieces with a loss flag: it holds exactly the
    texts of the role ``train_on``, without headers, ends or dividers.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        head = F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n"))
        opened = F.when(before == turn["role"], F.lit(NEXT)).otherwise(head)
        closed = F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END))
        return F.array(F.struct(opened.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == train_on).alias("loss")),
                       F.struct(closed.alias("text"), F.lit(False).alias("loss")))

    cut = chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                      "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (array of role, text) of a formatted text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = _unescape_role(F.substring(header, F.lit(len(START) + 1), F.length(header)))
        texts = F.split(F.substring(block, F.length(header) + 2, F.length(block)), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, read back from the formatted output."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    back = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
