"""Streaming image annotations: EXIF and orientation of files as they arrive in the folder.

Each micro-batch is analysed on its own and written to its own partition of
the annotations table, which a replay of the batch replaces, so every file's
row appears exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette import schemas
from galette.operators.images import analyze_images, orientation_of
from galette.sources import images as src
from galette.streaming.common import BATCH_COLUMN, path_exists, read_folder_stream, run_available, write_log_batch

ANNOTATIONS = "file_name string, image_id string, exif map<string,string>, orientation string"


def annotations(image_files: DataFrame, work_dir: str) -> DataFrame:
    """file_name, image_id, exif, orientation of every image-extension file."""
    files = src.image_extension_files(image_files, with_content=True)
    analysed = analyze_images(files, work_dir, exif=True, palette=False)
    return analysed.select(
        "file_name", "image_id", "exif", orientation_of(F.col("width"), F.col("height")).alias("orientation")
    )


def run_stream_new_image_annotations(spark: SparkSession, source_dir: str, out_dir: str,
                                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append annotations of arriving files to ``out_dir``/annotations; returns that table."""
    files = read_folder_stream(spark, source_dir, schemas.IMAGE_FILES, max_files_per_trigger)
    table_dir = f"{out_dir}/annotations"

    def annotate(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(annotations(batch, f"{out_dir}/analysis/{BATCH_COLUMN}={batch_id}"), table_dir, batch_id)

    writer = (
        files.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(annotate)
        .trigger(availableNow=True)
    )
    run_available(writer.start())
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], ANNOTATIONS)
    return spark.read.schema(ANNOTATIONS).parquet(table_dir).select("file_name", "image_id", "exif", "orientation")
