"""The image folder: one row per file directly inside ``images/``.

Files arrive as ``(path, modification_time, length, content)`` rows, the
layout of Spark's ``binaryFile`` source, so a real folder
(``read_image_folder``) and a saved table of files are interchangeable.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.functions import paths


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A real image folder as image_files rows, paths rewritten to 'images/<file name>'.

    Not recursive.  Spark's file sources skip names starting with '.' or '_'.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", False).load(folder)
    return raw.select(
        F.concat(F.lit(paths.IMAGE_FOLDER), paths.percent_decode(F.col("_metadata.file_name"))).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def folder_files(image_files: DataFrame, with_content: bool = False) -> DataFrame:
    """Files directly inside the image folder with file_name and image_id.

    Columns: file_name, image_id, length, modification_time[, content].  Names are
    kept as stored: empty files and names starting with '.' or '_' stay.
    """
    name = paths.folder_file_name(F.col("path"))
    cols = [
        name.alias("file_name"),
        paths.file_stem(name).alias("image_id"),
        "length",
        "modification_time",
    ]
    if with_content:
        cols.append("content")
    # The prefix test is pushed into the Parquet scan.
    in_folder = image_files.filter(F.col("path").startswith(paths.IMAGE_FOLDER))
    return in_folder.select(*cols).filter(F.col("file_name").isNotNull())


def image_extension_files(image_files: DataFrame, with_content: bool = False) -> DataFrame:
    """Folder files whose lower-cased name ends with .png, .jpg or .jpeg (content not inspected)."""
    files = folder_files(image_files, with_content)
    return files.filter(paths.has_image_extension(F.col("file_name")))


def scan_images(image_files: DataFrame) -> DataFrame:
    """One row per file of the image folder: name, image id, size, time."""
    return folder_files(image_files).select("file_name", "image_id", "length", "modification_time")


def filter_image_files(image_files: DataFrame) -> DataFrame:
    """Folder files with an image extension, content not inspected."""
    return image_extension_files(image_files).select("file_name", "image_id", "length")


def sample_for_tagging(image_files: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """A uniform sample of ``n`` image files without replacement.

    Each file gets a pseudo-random key from a hash of (seed, file name); the
    ``n`` least keys win.  The key depends only on the seed and the name, so
    the sample does not depend on partitioning, and the top-n runs as a
    per-partition top-n followed by a merge of ``n`` rows per partition.
    """
    files = image_extension_files(image_files).select("file_name", "image_id")
    key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("file_name"))
    return files.orderBy(key, "file_name").limit(n)


def duplicate_stems(image_files: DataFrame) -> DataFrame:
    """Image ids held by two or more image files, with the file kept for annotation (the greatest name)."""
    files = image_extension_files(image_files)
    return (
        files.groupBy("image_id")
        .agg(
            F.count("*").alias("n_files"),
            F.sort_array(F.collect_list("file_name")).alias("file_names"),
            F.max("file_name").alias("kept"),
        )
        .filter(F.col("n_files") >= 2)
    )


def format_of_content(content) -> F.Column:
    """'png', 'jpeg', 'gif', 'bmp', 'tiff' by leading signature, 'empty' or 'unknown'."""
    head = F.hex(F.substring(content, 1, 8))
    return (
        F.when(F.length(content) == 0, "empty")
        .when(head.startswith("89504E470D0A1A0A"), "png")
        .when(head.startswith("FFD8FF"), "jpeg")
        .when(head.startswith("474946383761") | head.startswith("474946383961"), "gif")
        .when(head.startswith("424D"), "bmp")
        .when(head.startswith("49492A00") | head.startswith("4D4D002A"), "tiff")
        .otherwise("unknown")
    )


def image_format_counts(image_files: DataFrame) -> DataFrame:
    """Files and bytes per lower-cased extension and detected content format."""
    files = folder_files(image_files, with_content=True)
    return (
        files.select(
            paths.file_extension(F.col("file_name")).alias("extension"),
            format_of_content(F.col("content")).alias("format"),
            "length",
        )
        .groupBy("extension", "format")
        .agg(F.count("*").alias("n"), F.sum("length").alias("bytes"))
    )


def unmatched_files(image_files: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Image ids with an image file but no sidecar ('image_only') or the reverse ('sidecar_only')."""
    image_ids = image_extension_files(image_files).select("image_id").distinct().withColumn("img", F.lit(True))
    sidecar_ids = (
        sidecars.select(paths.sidecar_image_id(F.col("path")).alias("image_id"))
        .filter(F.col("image_id").isNotNull())
        .distinct()
        .withColumn("side_car", F.lit(True))
    )
    joined = image_ids.join(sidecar_ids, "image_id", "full_outer")
    return joined.filter(F.col("img").isNull() | F.col("side_car").isNull()).select(
        "image_id", F.when(F.col("img"), "image_only").otherwise("sidecar_only").alias("side")
    )


DECODED = "file_name string, image_id string, width int, height int, n_channels int, data binary"


# Opening an image file costs as much as reading this many bytes.  Python gets pixels and contents in small batches.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "64k", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Decoding takes long for its bytes, and not equally long for all, so it gets more tasks.
DECODED_FILES = SMALL_FILES | {"spark.sql.files.maxPartitionBytes": "8m"}


@contextmanager
def small_files(spark: SparkSession, settings: dict[str, str] = SMALL_FILES) -> Iterator[None]:
    """Let actions within read hundreds of small image files in a task, where Spark's defaults put a few."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def image_folder_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a real image folder as Spark's ``image`` source decodes it.

    The JVM's readers cover JPEG, PNG, GIF, BMP and TIFF.  Files that do not
    decode have sizes of -1; pixels are in B, G, R(, A) order.
    """
    return (
        spark.read.format("image")
        .option("dropInvalid", False)
        .option("recursiveFileLookup", False)
        .load(folder)
        .select(
            paths.percent_decode(paths.url_basename(F.col("image.origin"))).alias("file_name"),
            F.col("image.width").alias("width"),
            F.col("image.height").alias("height"),
            F.col("image.nChannels").alias("n_channels"),
            F.col("image.data").alias("data"),
        )
        .withColumn("image_id", paths.file_stem(F.col("file_name")))
    )


def decode_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every file of a real image folder in any format that the JVM reads.

    Rows have the layout of ``decode_images``: width, height, n_channels and
    pixel bytes in R, G, B(, A) order, all null for a file that does not
    decode.  Byte order is changed per image in Arrow batches.
    """
    raw = image_folder_rasters(spark, folder)

    def to_rgb(batches):
        for pdf in batches:
            widths, heights, channels, datas = [], [], [], []
            for w, h, c, d in zip(pdf["width"], pdf["height"], pdf["n_channels"], pdf["data"]):
                if w is None or w < 0 or h < 0 or c < 1 or d is None:
                    widths.append(None)
                    heights.append(None)
                    channels.append(None)
                    datas.append(None)
                    continue
                px = np.frombuffer(bytes(d), dtype=np.uint8).reshape(int(h), int(w), int(c))
                if c >= 3:
                    order = [2, 1, 0] + list(range(3, int(c)))
                    px = px[..., order]
                widths.append(int(w))
                heights.append(int(h))
                channels.append(int(c))
                datas.append(np.ascontiguousarray(px).tobytes())
            yield pd.DataFrame({
                "file_name": pdf["file_name"], "image_id": pdf["image_id"],
                "width": pd.array(widths, dtype="Int32"), "height": pd.array(heights, dtype="Int32"),
                "n_channels": pd.array(channels, dtype="Int32"), "data": datas,
            })

    return raw.select("file_name", "image_id", "width", "height", "n_channels", "data").mapInPandas(to_rgb, DECODED)
