"""Conversations without quotations, ordered by who replies to whom.

Messages repeat what they answer as lines that begin with ``>``, once per
level.  Every quoted line is looked up among the lines that earlier messages of
the conversation wrote themselves; the message that most of them come from is
the one replied to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUOTE_MARKS = r"^\s*>[>\s]*"


def _normalised(line):
    """Text without case, quote marks and differences in white space."""
    return F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " ")))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage) of every line with text; level 0 is the message's own."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", r"\r?\n")).alias("line"))
    marks = F.regexp_extract("line", f"({QUOTE_MARKS})", 1)
    words = _normalised(F.col("line"))
    return lines.select(
        "conv_id", "turn", F.regexp_count(marks, F.lit(">")).alias("level"), F.xxhash64(words).alias("passage"), words.alias("words")
    ).filter("words <> ''").drop("words")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) without quoted lines, with the message each one answers.

    Returns conv_id, turn, role, text, reply_to, thread and quoted_levels,
    sorted so that the messages of a thread follow each other.  reply_to is the
    turn that most lines of the lowest quoted level come from, the latest at a
    tie; null when no quoted line is found.  A line that several earlier
    messages wrote comes from the latest.  thread is the turn at the head of
    the chain of replies.  Messages without text or quotations begin a thread;
    rows without conv_id or turn do too, and nothing replies to them.  Rows
    that repeat a turn are kept and share its links.
    """
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", F.col("text").cast("string").alias("text"))
    lines = quoted_lines(rows.filter("conv_id is not null and turn is not null")).distinct()
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    found = lines.withColumn("source", source).filter("level > 0").groupBy("conv_id", "turn", "level", "source").agg(F.count("*").alias("n"))
    replies = found.groupBy("conv_id", "turn").agg(
        F.max_by("source", F.when(F.col("source").isNotNull(), F.struct(-F.col("level"), "n", "source"))).alias("reply_to"),
        F.max("level").alias("quoted_levels"),
    ).checkpoint()

    # Follow the replies, twice as far in each round.
    heads = replies.filter("reply_to is not null").select("conv_id", "turn", F.col("reply_to").alias("thread"))
    while True:
        ahead = heads.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        heads = heads.join(ahead, ["conv_id", "thread"], "left").checkpoint()
        moved = not heads.filter("further is not null").isEmpty()
        heads = heads.select("conv_id", "turn", F.coalesce("further", "thread").alias("thread"))
        if not moved:
            break
    own = F.filter(F.split("text", r"\r?\n"), lambda line: ~line.rlike(QUOTE_MARKS))
    return (
        rows.join(replies, ["conv_id", "turn"], "left").join(heads, ["conv_id", "turn"], "left")
        .select(
            "conv_id", "turn", "role", F.when(F.col("text").isNotNull(), F.regexp_replace(F.concat_ws("\n", own), r"\A\s+|\s+\z", "")).alias("text"), "reply_to",
            F.coalesce("thread", "turn").alias("thread"), F.coalesce("quoted_levels", F.lit(0)).alias("quoted_levels"),
        )
        .orderBy("conv_id", "thread", "turn")
    )
