"""Jobs on the history of tag events: appeal of words, sittings of tagging and agreed tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galette.operators import tag_history as th
from galette.operators import tags as tg
from galette.plans.common import job_output, run_cli, table, write_table


def tag_appeal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, how often the tagged image was the tagger's favourite at that moment."""
    return th.tag_appeal(table(spark, tables_dir, "tag_events"), table(spark, tables_dir, "selections"))


def tagging_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sittings of tagging, with their times, images and tags."""
    return th.tagging_sessions(table(spark, tables_dir, "tag_events"))


def run_agree_tags(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: the support of every tag of an image and the trust in every user.

    Outputs: votes (the distinct tags that users gave), supported_tags and user_trust.
    """
    events = table(spark, tables_dir, "tag_events")
    votes = write_table(th.unified_votes(events, tg.unify_tags(tg.count_tag_events(events))), f"{out_dir}/votes")
    support, trust = th.agree_tags(votes)
    write_table(trust, f"{out_dir}/user_trust")
    return write_table(support, f"{out_dir}/supported_tags")


def agree_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement job: how well each tag of an image is supported by its taggers."""
    return run_agree_tags(spark, tables_dir, job_output(spark, "agree_tags"))


JOBS = {"agree_tags": run_agree_tags}

if __name__ == "__main__":
    run_cli(JOBS)


# DuckDB SQL: an event sees the latest checkbox state at or before it.
TAG_APPEAL_SQL = """
WITH events AS (SELECT DISTINCT event_id, user_id, image_id, tag, tagged_at FROM tag_events WHERE tag IS NOT NULL),
states AS (
  SELECT user_id, image_id, selected_at, bool_or(coalesce(selected, false)) AS ticked
  FROM selections GROUP BY user_id, image_id, selected_at
),
judged AS (
  SELECT e.tag, s.ticked FROM events e ASOF LEFT JOIN states s
    ON e.user_id = s.user_id AND e.image_id = s.image_id AND e.tagged_at >= s.selected_at
)
SELECT tag, count(*) AS n_events, count(ticked) AS n_judged, count(*) FILTER (ticked) AS n_favorite,
       count(*) FILTER (ticked) / nullif(count(ticked), 0) AS share
FROM judged GROUP BY tag"""

# DuckDB SQL: a session begins where the pause before an event is longer than half an hour.
TAGGING_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT event_id, user_id, image_id, tag, tagged_at FROM tag_events WHERE tag IS NOT NULL),
marked AS (
  SELECT *, coalesce(tagged_at - lag(tagged_at) OVER (PARTITION BY user_id ORDER BY tagged_at, event_id) > INTERVAL 30 MINUTE, true) AS begins
  FROM events
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY tagged_at, event_id ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(tagged_at) AS started_at, max(tagged_at) AS ended_at, count(*) AS n_events,
       count(DISTINCT image_id) AS n_images, count(DISTINCT tag) AS n_tags
FROM numbered GROUP BY user_id, session"""
