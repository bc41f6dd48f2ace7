"""Chat formatting: conversations as one text with a loss mask.

The turns of a conversation are collected, sorted, and written between
control strings; adjacent turns of one role share a block. The result is a
list of segments that together are the text; the loss counts only those of
the assistant's words. Control strings inside a turn get a backslash, so that
reading the text gives the turns back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "\n", "<|im_sep|>", "<|im_end|>\n"
#: What follows ``<`` or ``[`` in a control string, of this template or other common ones.
_REST = r"(?=\|im_start\||\|im_sep\||\|im_end\||/?s>|/?INST\]|/?SYS>)"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_conversations(turns: DataFrame, loss_role: str = LOSS_ROLE) -> DataFrame:
    """Per ``conv_id``: ``segments``, an array of ``text`` and ``in_loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are put in
    order of ``turn``, ties by role and text; repeated rows stay repeated. A
    null text or role is an empty one, a null ``conv_id`` a conversation of
    its own. Other columns are ignored.
    """
    fields = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    n = F.size("turns")

    def written(turn: Column, i: Column) -> Column:
        role = turn["role"]
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != role)
        closes = (i == n - 1) | (F.get("turns", i + 1)["role"] != role)
        before = F.when(opens, F.concat(F.lit(START), F.url_encode(role), F.lit(ROLE_END))).otherwise(F.lit(NEXT))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("in_loss")),
            F.struct(escape(turn["text"]).alias("text"), (role == loss_role).alias("in_loss")),
            F.struct(F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("in_loss")),
        )

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"))


def full_text(segments: Column) -> Column:
    """The formatted text that the segments make up."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """What the loss counts, without the escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, ROLE_END, 1)
        role = F.url_decode(F.replace(head, F.lit(START), F.lit("")))
        body = F.substr(block, F.length(head) + 2)
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and summarise what reading the result gives back."""
    made = format_conversations(turns).select("conv_id", full_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    read = made.withColumn("turns", read_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
