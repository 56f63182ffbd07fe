"""The JSON sidecar folder: one document per image, keyed by file stem.

Sidecars arrive as ``(path, text)`` rows, which is what
``read_sidecar_folder`` makes of a real folder and what a table of saved
sidecars holds.  Parsing uses Spark's VARIANT type, so every document is
parsed once on the JVM side and exif / tag objects become maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.functions import paths, records


def read_sidecar_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A sidecar folder as ``(path, text)`` rows with paths 'datas/<file name>'."""
    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", False)
        .text(folder)
        .select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("text"))
    )
    return raw.select(
        F.concat(F.lit(paths.SIDECAR_FOLDER), paths.percent_decode(F.col("name"))).alias("path"), "text"
    )


def sidecar_documents(sidecars: DataFrame) -> DataFrame:
    """Every 'datas/<image_id>.json' row (case-sensitive suffix) with its parsed document.

    Columns: image_id, path, text, doc (VARIANT, null when unparsable), is_object.
    """
    # The prefix and suffix tests are pushed into the Parquet scan.
    in_folder = sidecars.filter(
        F.col("path").startswith(paths.SIDECAR_FOLDER) & F.col("path").endswith(paths.SIDECAR_SUFFIX)
    )
    keyed = in_folder.select(paths.sidecar_image_id(F.col("path")).alias("image_id"), "path", "text")
    keyed = keyed.filter(F.col("image_id").isNotNull())
    doc = records.parse_document(F.col("text"))
    return keyed.select("image_id", "path", "text", doc.alias("doc")).withColumn(
        "is_object", records.is_json_object(F.col("doc"))
    )


def read_sidecars(sidecars: DataFrame) -> DataFrame:
    """Records of the sidecars that parse as JSON objects; others give no row."""
    docs = sidecar_documents(sidecars).filter("is_object")
    return docs.select("image_id", *records.record_columns(F.col("doc")))


def import_sidecars(sidecars: DataFrame) -> DataFrame:
    """One row per sidecar with ``status`` 'ok' or 'corrupt'; corrupt rows hold null fields."""
    docs = sidecar_documents(sidecars)
    ok = F.col("is_object")
    fields = records.record_fields(F.col("doc"))
    return docs.select(
        "image_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("corrupt")).alias("status"),
        *[F.when(ok, c).alias(name) for name, c in fields.items()],
    )


def corrupt_sidecars(sidecars: DataFrame) -> DataFrame:
    """Sidecars that are not JSON objects, with their path and raw text, for quarantine."""
    return sidecar_documents(sidecars).filter(~F.col("is_object")).select("image_id", "path", "text")


def read_sidecars_tolerant(image_files: DataFrame, sidecars: DataFrame) -> DataFrame:
    """For each image-extension file, its sidecar record or an empty record.

    ``status`` is 'ok', 'missing' (no sidecar) or 'corrupt' (not a JSON object);
    ``raw`` keeps the text of a corrupt sidecar.
    """
    docs = sidecar_documents(sidecars)
    fields = records.record_fields(F.col("doc"))
    side = docs.select(
        "image_id",
        F.when(F.col("is_object"), "ok").otherwise("corrupt").alias("status"),
        F.when(~F.col("is_object"), F.col("text")).alias("raw"),
        *[F.when(F.col("is_object"), c).alias(name) for name, c in fields.items()],
    )
    joined = image_files.select("file_name", "image_id").join(side, "image_id", "left")
    return joined.select(
        "file_name",
        "image_id",
        F.coalesce(F.col("status"), F.lit("missing")).alias("status"),
        "raw",
        F.coalesce(F.col("exif"), records.empty_exif()).alias("exif"),
        "origin_country",
        "orientation",
        "dominant_colors",
        F.coalesce(F.col("tags"), records.empty_tags()).alias("tags"),
    )
