"""Trending tags, kept up to date from the stream of tag events.

A submission's weight halves with every HALF_LIFE of age.  All weights fade
alike, so a tag needs no list of its submissions: a sum of weights as of one
moment is carried to a later moment by one factor, and sums are added in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galette import schemas
from galette.streaming.common import current_table, log_sink, read_folder_stream, run_available, write_log_batch
from galette.streaming.tags import new_submissions

HALF_LIFE_DAYS = 7
TOP_TAGS = 10

SCORES = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("last_at", T.TimestampType()),
])


def faded_scores(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the sum of its scores, all faded to the newest moment ``as_of`` in the table."""
    newest = scores.select(F.max("as_of")).scalar()
    half_lives = (F.unix_micros("newest") - F.unix_micros("as_of")) / (HALF_LIFE_DAYS * 24 * 3600 * 1_000_000)
    faded = F.col("score") * F.pow(F.lit(2.0), -half_lives)
    sums = scores.withColumn("newest", newest).groupBy(*keys, "newest").agg(
        F.sum(faded).alias("score"), F.max("last_at").alias("last_at")
    )
    return sums.select(*keys, "score", F.col("newest").alias("as_of"), "last_at")


def run_stream_trending_tags(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, compact_after: int | None = 100,
                             period: str = "day") -> DataFrame:
    """Maintain the scores of all tags from the event folder; returns the current table.

    Each micro-batch adds the scores of its new submissions to
    ``out_dir``/scores_log and writes the TOP_TAGS best tags so far to
    ``out_dir``/trending/batch_id=N.  ``period`` is the span by which seen
    submissions are stored: about what one micro-batch covers.
    """
    events = read_folder_stream(spark, source_dir, schemas.TAG_EVENTS, max_files_per_trigger)
    write_scores = log_sink(f"{out_dir}/scores_log", SCORES, ["tag"], compact_after, faded_scores)

    def commit(batch: DataFrame, batch_id: int) -> None:
        fresh = new_submissions(batch, f"{out_dir}/submissions", batch_id, period)
        times = batch.groupBy("event_id").agg(F.max("tagged_at").alias("as_of"))
        single = fresh.join(times, "event_id").select("tag", F.lit(1.0).alias("score"), "as_of", F.col("as_of").alias("last_at"))
        write_scores(faded_scores(single, ["tag"]), batch_id)
        best = trending_tags(batch.sparkSession, out_dir).orderBy(F.desc("score"), "tag").limit(TOP_TAGS)
        write_log_batch(best, f"{out_dir}/trending", batch_id)

    writer = (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit)
        .trigger(availableNow=True)
    )
    run_available(writer.start())
    return trending_tags(spark, out_dir)


def trending_tags(spark: SparkSession, out_dir: str) -> DataFrame:
    """Score and last submission of every tag, as of the newest submission so far."""
    return current_table(spark, f"{out_dir}/scores_log", SCORES, ["tag"], faded_scores).select("tag", "score", "last_at")


# DuckDB SQL: the scores after the whole table has arrived.
TRENDING_TAGS_SQL = """
WITH subs AS (SELECT DISTINCT event_id, tag, tagged_at FROM tag_events WHERE tag IS NOT NULL),
newest AS (SELECT max(tagged_at) AS t FROM subs)
SELECT tag, sum(pow(2.0, -(epoch_us(t) - epoch_us(tagged_at)) / (7 * 24 * 3600 * 1000000.0))) AS score,
       max(tagged_at) AS last_at
FROM subs, newest GROUP BY tag
"""
