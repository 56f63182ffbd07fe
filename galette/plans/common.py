"""Shared steps of the jobs: reading inputs, records, and writing outputs."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from galette.session import get_session, scratch_dir
from galette.sources import sidecars as sc
from galette.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    # A JSON object may repeat a key; the last value counts, as for other JSON readers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, name)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the sidecars that parse as JSON objects."""
    return sc.read_sidecars(table(spark, tables_dir, "sidecars"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing any earlier one) and return it read back.

    A job's outputs are new snapshots in their own folder; inputs are never
    updated in place, so a rerun after a stop rewrites the same result.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_output(spark: SparkSession, name: str) -> str:
    """A fresh output folder for a job run without an explicit location."""
    return scratch_dir(spark, name)


def run_cli(jobs: dict, argv: list[str] | None = None) -> None:
    """Command-line runner: ``<job> --tables DIR --out DIR``."""
    parser = argparse.ArgumentParser()
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    args = parser.parse_args(argv)
    spark = get_session(f"galette-{args.job}")
    jobs[args.job](spark, args.tables, args.out)


# DuckDB SQL, the WITH-clause body shared by the oracles of record queries:
# sidecars 'datas/<image_id>.json' with their JSON-object test (docs), the
# parsed records (recs), and their normalised tags (tags).
SIDECAR_RECORDS_SQL = """
docs AS (
  SELECT substr(path, 7, length(path) - 11) AS image_id, path, text,
         coalesce(CASE WHEN json_valid(text) THEN json_type(text::JSON) = 'OBJECT' END, false) AS is_object
  FROM sidecars
  WHERE starts_with(path, 'datas/') AND suffix(path, '.json') AND length(path) >= 11
),
recs AS (
  SELECT image_id, (CASE WHEN is_object THEN text END)::JSON AS j FROM docs WHERE is_object
),
tags AS (
  SELECT r.image_id, e.key AS tag, CAST(e.value AS BIGINT) AS n
  FROM recs r, json_each(r.j, '$.tags') e
  WHERE json_type(r.j, '$.tags') = 'OBJECT'
  UNION
  SELECT r.image_id, e.value ->> '$' AS tag, 0 AS n
  FROM recs r, json_each(r.j, '$.tags') e
  WHERE json_type(r.j, '$.tags') = 'ARRAY' AND e.type <> 'NULL'
)"""

# DuckDB SQL: favourites, per (user, image) ticked among the rows at the latest selected_at.
FAVORITES_SQL = """
fav AS (
  SELECT s.user_id, s.image_id
  FROM selections s
  JOIN (SELECT user_id, image_id, max(selected_at) AS t FROM selections GROUP BY user_id, image_id) m
    ON s.user_id = m.user_id AND s.image_id = m.image_id AND s.selected_at = m.t
  GROUP BY s.user_id, s.image_id
  HAVING bool_or(coalesce(s.selected, false))
)"""
