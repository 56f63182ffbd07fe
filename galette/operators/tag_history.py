"""What tag events tell over time and between users: appeal of words, sittings of tagging, agreed tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galette.operators.agreement import summed_trust
from galette.operators.tags import submissions

SESSION_GAP_MINUTES = 30
AGREEMENT_ROUNDS = 20


def tag_appeal(tag_events: DataFrame, selections: DataFrame) -> DataFrame:
    """Per verbatim tag, how often the tagged image was the tagger's favourite at that moment.

    Events and checkbox submissions of a user and image are merged by time, so
    each event sees the latest submission at or before it; of several at one
    time, one that ticks the box is enough.  Events without one are not judged.
    """
    events = submissions(tag_events, ["user_id", "image_id", "tag", "tagged_at"])
    states = selections.groupBy("user_id", "image_id", "selected_at").agg(F.max(F.coalesce("selected", F.lit(False))).alias("ticked"))
    merged = states.select("user_id", "image_id", F.col("selected_at").alias("at"), F.lit(0).alias("is_event"), "ticked", F.lit(None).cast("string").alias("tag")).union(
        events.select("user_id", "image_id", "tagged_at", F.lit(1), F.lit(None).cast("boolean"), "tag")
    )
    so_far = Window.partitionBy("user_id", "image_id").orderBy("at", "is_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = merged.withColumn("ticked", F.last("ticked", ignorenulls=True).over(so_far)).filter("is_event = 1")
    counts = judged.groupBy("tag").agg(F.count("*").alias("n_events"), F.count("ticked").alias("n_judged"), F.count_if("ticked").alias("n_favorite"))
    return counts.withColumn("share", F.try_divide("n_favorite", "n_judged"))


def tagging_sessions(tag_events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sittings of each user: submissions that follow each other by at most ``gap_minutes``.

    Events are put in order within a user's days, not over all of a user's
    history, so a busy user is spread over many tasks.  One row per user and
    day then tells each day how the days before it ended.
    """
    events = submissions(tag_events, ["user_id", "image_id", "tag", "tagged_at"]).withColumn("day", F.to_date("tagged_at"))
    day = ["user_id", "day"]
    in_day = Window.partitionBy(*day).orderBy("tagged_at")
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy(*day).agg(F.max("tagged_at").alias("last_at")).select(*day, F.max("last_at").over(days_before).alias("before"))
    previous = F.coalesce(F.lag("tagged_at").over(in_day), "before")
    pause = F.unix_micros("tagged_at") - F.unix_micros("previous")
    starts = events.join(ends, day).withColumn("previous", previous).withColumn(
        "start", F.when(F.col("previous").isNull() | (pause > gap_minutes * 60_000_000), F.col("tagged_at"))
    )
    open_sessions = starts.groupBy(*day).agg(F.max("start").alias("start")).select(*day, F.max("start").over(days_before).alias("open_since"))
    latest = F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = starts.withColumn("latest", latest).join(open_sessions, day).withColumn("started_at", F.coalesce("latest", "open_since"))
    return placed.groupBy("user_id", "started_at").agg(
        F.max("tagged_at").alias("ended_at"), F.count("*").alias("n_events"),
        F.countDistinct("image_id").alias("n_images"), F.countDistinct("tag").alias("n_tags"),
    )


def unified_votes(tag_events: DataFrame, spellings: DataFrame) -> DataFrame:
    """Distinct (user_id, image_id, tag), every tag in its commonest spelling (tag, unified_tag)."""
    votes = submissions(tag_events, ["user_id", "image_id", "tag"]).join(spellings.select("tag", "unified_tag"), "tag")
    return votes.select("user_id", "image_id", F.col("unified_tag").alias("tag")).distinct()


def agree_tags(votes: DataFrame, rounds: int = AGREEMENT_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """How well the tags of each image are supported, and how much each user is trusted.

    ``votes`` are distinct (user_id, image_id, tag) rows.  A user is trusted by
    how much of the other taggers' trust stands behind the tags the user gave.
    Returns (image_id, tag, n_users, support) and (user_id, trust).
    """
    votes = votes.dropna(subset=["user_id", "image_id", "tag"])
    # Numbers stand for tags and images while trust is added up; an image has that of one of its tags, plus one.
    tags = votes.groupBy("image_id", "tag").agg(F.count("*").alias("n_users"))
    tags = tags.withColumn("tag_key", F.monotonically_increasing_id() * 2).checkpoint()
    images = tags.groupBy("image_id").agg((F.min("tag_key") + 1).alias("image_key"))
    tags = tags.join(images, "image_id")
    numbered = votes.join(tags, ["image_id", "tag"]).select("user_id", "tag_key", "image_key")
    behind, trust = summed_trust(numbered, rounds)
    given = behind.select(F.col("key").alias("tag_key"), F.col("total").alias("given"))
    present = behind.select(F.col("key").alias("image_key"), F.col("total").alias("present"))
    support = tags.join(given, "tag_key").join(present, "image_key")
    return support.select("image_id", "tag", "n_users", (F.col("given") / F.col("present")).alias("support")), trust
