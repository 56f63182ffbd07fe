"""Streaming favourites: the current favourite set from checkbox submissions in any order.

Per (user, image) the state is the greatest selected_at seen so far and
whether a row at that time was ticked; an older submission never overrides
a newer one.  The state is a streaming aggregation (max over a struct), kept
in the checkpoint; each micro-batch writes the pairs it changed to a keyed
log, and the current favourites are the pairs whose latest state is ticked.
With ``compact_after=1`` the whole current state table is written after
every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galette import schemas
from galette.operators.favorites import latest_state_key
from galette.streaming.common import (
    current_table,
    log_sink,
    read_folder_stream,
    run_available,
    start_with_partitions,
)

PAIR_STATE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("selected_at", T.TimestampType()),
    T.StructField("ticked", T.BooleanType()),
])


def pair_states(selections: DataFrame) -> DataFrame:
    """Streaming latest checkbox state per (user_id, image_id)."""
    latest = selections.groupBy("user_id", "image_id").agg(
        F.max(latest_state_key(F.col("selected_at"), F.col("selected"))).alias("k")
    )
    return latest.select(
        "user_id",
        "image_id",
        F.timestamp_micros(F.expr("k div 2")).alias("selected_at"),
        (F.pmod("k", F.lit(2)) == 1).alias("ticked"),
    )


def run_stream_favorites(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, state_partitions: int | None = None,
                         compact_after: int | None = 100) -> DataFrame:
    """Maintain favourites from the selections folder; returns the current favourites."""
    selections = read_folder_stream(spark, source_dir, schemas.SELECTIONS, max_files_per_trigger)
    log_dir = f"{out_dir}/state_log"
    writer = (
        pair_states(selections)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(log_sink(log_dir, PAIR_STATE, ["user_id", "image_id"], compact_after))
        .trigger(availableNow=True)
    )
    run_available(start_with_partitions(writer, state_partitions))
    return current_favorites(spark, out_dir)


def current_favorites(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pairs whose latest logged state is ticked."""
    states = current_table(spark, f"{out_dir}/state_log", PAIR_STATE, ["user_id", "image_id"])
    return states.filter("ticked").select("user_id", "image_id")
