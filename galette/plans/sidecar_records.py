"""Sidecar jobs: import the sidecar folder as typed records, export records back to JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.functions import records as rec
from galette.operators import reports as rp
from galette.plans.common import SIDECAR_RECORDS_SQL, job_output, records, run_cli, table, write_table
from galette.sources import files as fw
from galette.sources import images as src
from galette.sources import sidecars as sc


def read_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every sidecar that parses as a JSON object."""
    return records(spark, tables_dir)


def read_sidecars_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each image file, its sidecar record or an empty one marked missing or corrupt."""
    files = src.image_extension_files(table(spark, tables_dir, "image_files"))
    return sc.read_sidecars_tolerant(files, table(spark, tables_dir, "sidecars"))


def normalize_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical tag map of every record."""
    return records(spark, tables_dir).select("image_id", "tags")


def run_import_sidecars(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: the sidecar folder to a typed records snapshot, corrupt sidecars quarantined.

    Outputs: records (one row per sidecar, with status) and corrupt_sidecars
    (path and raw text).  The source folder is only read.
    """
    sidecars = table(spark, tables_dir, "sidecars")
    write_table(sc.corrupt_sidecars(sidecars), f"{out_dir}/corrupt_sidecars")
    return write_table(sc.import_sidecars(sidecars), f"{out_dir}/records")


def import_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import job: every sidecar as a typed record with status; corrupt sidecars quarantined."""
    return run_import_sidecars(spark, tables_dir, job_output(spark, "import_sidecars"))


def sidecar_documents_of(records_df: DataFrame) -> DataFrame:
    """(path, document) of every record: the sidecar JSON text."""
    return records_df.select(
        F.concat(F.lit("datas/"), F.col("image_id"), F.lit(".json")).alias("path"),
        F.col("image_id"),
        rec.record_document(F.col("exif"), F.col("origin_country"), F.col("orientation"),
                            F.col("dominant_colors"), F.col("tags")).alias("document"),
    )


def run_write_sidecars(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: export every record as ``out_dir``/datas/<image_id>.json; corrupt sources are untouched."""
    docs = write_table(sidecar_documents_of(records(spark, tables_dir)), f"{out_dir}/documents")
    write_table(fw.write_sidecars(docs, f"{out_dir}/datas"), f"{out_dir}/written_sidecars")
    return docs.select("path", "document")


def write_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export job: every record written back as a sidecar JSON file."""
    return run_write_sidecars(spark, tables_dir, job_output(spark, "write_sidecars"))


def annotation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: sidecars, corrupt ones, and records carrying each annotation."""
    return rp.annotation_coverage(sc.sidecar_documents(table(spark, tables_dir, "sidecars")))


def origin_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per stored country of origin (null included)."""
    return rp.origin_country_counts(records(spark, tables_dir))


def image_tag_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mention count of each tag on each image."""
    return rp.image_tag_frequencies(records(spark, tables_dir))


JOBS = {"import_sidecars": run_import_sidecars, "write_sidecars": run_write_sidecars}

if __name__ == "__main__":
    run_cli(JOBS)


# DuckDB SQL stating each query's result over the input tables.
ORIGIN_COUNTRY_COUNTS_SQL = "WITH " + SIDECAR_RECORDS_SQL + """
SELECT j ->> '$.metadata.originCountry' AS origin_country, count(*) AS n FROM recs GROUP BY 1
"""

IMAGE_TAG_FREQUENCIES_SQL = "WITH " + SIDECAR_RECORDS_SQL + """
SELECT image_id, tag, n AS mentions FROM tags
"""

ANNOTATION_COVERAGE_SQL = "WITH " + SIDECAR_RECORDS_SQL + """,
flags AS (
  SELECT r.image_id,
         coalesce(json_type(r.j, '$.exif') = 'OBJECT' AND json_array_length(json_keys(r.j, '$.exif')) > 0, false) AS has_exif,
         r.j ->> '$.metadata.orientation' IS NOT NULL AS has_orientation,
         coalesce(json_type(r.j, '$.metadata.dominant_colors') = 'ARRAY'
                  AND json_array_length(r.j, '$.metadata.dominant_colors') = 4
                  AND (SELECT bool_and(coalesce(regexp_full_match(x, '#[0-9A-Fa-f]{6}'), false))
                       FROM (SELECT unnest(CAST(r.j -> '$.metadata.dominant_colors' AS VARCHAR[])) AS x)), false) AS has_palette,
         EXISTS (SELECT 1 FROM tags t WHERE t.image_id = r.image_id) AS has_tags
  FROM recs r
)
SELECT (SELECT count(*) FROM docs) AS n_sidecars,
       (SELECT count(*) FROM docs WHERE NOT is_object) AS corrupt,
       count(*) FILTER (WHERE has_exif) AS with_exif,
       count(*) FILTER (WHERE has_orientation) AS with_orientation,
       count(*) FILTER (WHERE has_palette) AS with_palette,
       count(*) FILTER (WHERE has_tags) AS with_tags
FROM flags
"""

_RECORD_MAPS = "WITH " + SIDECAR_RECORDS_SQL + """,
tag_maps AS (
  SELECT r.image_id,
         coalesce(map_from_entries(list({'key': t.tag, 'value': t.n}) FILTER (WHERE t.tag IS NOT NULL)),
                  MAP {}::MAP(VARCHAR, BIGINT)) AS tags
  FROM recs r LEFT JOIN tags t USING (image_id) GROUP BY r.image_id
),
exif_entries AS (
  SELECT r.image_id, e.key, e.value ->> '$' AS value
  FROM recs r, json_each(r.j, '$.exif') e WHERE json_type(r.j, '$.exif') = 'OBJECT'
),
exif_maps AS (
  SELECT r.image_id,
         coalesce(map_from_entries(list({'key': x.key, 'value': x.value}) FILTER (WHERE x.key IS NOT NULL)),
                  MAP {}::MAP(VARCHAR, VARCHAR)) AS exif
  FROM recs r LEFT JOIN exif_entries x USING (image_id) GROUP BY r.image_id
)
"""

NORMALIZE_TAGS_SQL = _RECORD_MAPS + "SELECT image_id, tags FROM tag_maps"

READ_SIDECARS_SQL = _RECORD_MAPS + """
SELECT r.image_id, x.exif, r.j ->> '$.metadata.originCountry' AS origin_country,
       r.j ->> '$.metadata.orientation' AS orientation,
       CASE WHEN json_type(r.j, '$.metadata.dominant_colors') = 'ARRAY'
            THEN CAST(r.j -> '$.metadata.dominant_colors' AS VARCHAR[]) END AS dominant_colors,
       t.tags
FROM recs r JOIN exif_maps x USING (image_id) JOIN tag_maps t USING (image_id)
"""

IMPORT_SIDECARS_SQL = _RECORD_MAPS + """
SELECT d.image_id, CASE WHEN d.is_object THEN 'ok' ELSE 'corrupt' END AS status,
       x.exif, r.j ->> '$.metadata.originCountry' AS origin_country,
       r.j ->> '$.metadata.orientation' AS orientation,
       CASE WHEN json_type(r.j, '$.metadata.dominant_colors') = 'ARRAY'
            THEN CAST(r.j -> '$.metadata.dominant_colors' AS VARCHAR[]) END AS dominant_colors,
       t.tags
FROM docs d LEFT JOIN recs r USING (image_id) LEFT JOIN exif_maps x USING (image_id)
     LEFT JOIN tag_maps t USING (image_id)
"""

# The record columns of every parsable sidecar, as a CTE body for other statements.
RECORD_ROWS_SQL = _RECORD_MAPS + """,
record_rows AS (
  SELECT r.image_id, x.exif, r.j ->> '$.metadata.originCountry' AS origin_country,
         r.j ->> '$.metadata.orientation' AS orientation,
         CASE WHEN json_type(r.j, '$.metadata.dominant_colors') = 'ARRAY'
              THEN CAST(r.j -> '$.metadata.dominant_colors' AS VARCHAR[]) END AS dominant_colors,
         t.tags
  FROM recs r JOIN exif_maps x USING (image_id) JOIN tag_maps t USING (image_id)
)"""

READ_SIDECARS_TOLERANT_SQL = RECORD_ROWS_SQL + """,
files AS (
  SELECT substr(path, 8) AS file_name,
         regexp_replace(substr(path, 8), '^(\\.*[^.].*)\\.[^.]*$', '\\1') AS image_id
  FROM image_files
  WHERE starts_with(path, 'images/') AND strpos(substr(path, 8), '/') = 0
    AND lower(substr(path, 8)) SIMILAR TO '.*\\.(png|jpg|jpeg)'
)
SELECT f.file_name, f.image_id,
       CASE WHEN d.image_id IS NULL THEN 'missing' WHEN d.is_object THEN 'ok' ELSE 'corrupt' END AS status,
       CASE WHEN NOT d.is_object THEN d.text END AS raw,
       coalesce(r.exif, MAP {}::MAP(VARCHAR, VARCHAR)) AS exif,
       r.origin_country, r.orientation, r.dominant_colors,
       coalesce(r.tags, MAP {}::MAP(VARCHAR, BIGINT)) AS tags
FROM files f LEFT JOIN docs d USING (image_id) LEFT JOIN record_rows r USING (image_id)
"""
