"""Preference jobs: each user's favourites and what they say about the user's taste."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galette.operators import favorites as fv
from galette.plans.sidecar_records import RECORD_ROWS_SQL
from galette.plans.common import (
    FAVORITES_SQL,
    SIDECAR_RECORDS_SQL,
    job_output,
    records,
    run_cli,
    table,
    write_table,
)


def select_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's favourites: latest submitted checkbox state ticked."""
    return fv.select_favorites(table(spark, tables_dir, "selections"))


def _fav(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fv.favorite_records(select_favorites(spark, tables_dir), records(spark, tables_dir))


def favorite_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored record of every favourite of every user."""
    return _fav(spark, tables_dir)


def favorite_orientation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's favourites per orientation."""
    return fv.orientation_counts(_fav(spark, tables_dir))


def favorite_orientation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each orientation among a user's favourites, labelled, as a percentage."""
    return fv.orientation_share(_fav(spark, tables_dir))


def favorite_color_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each stored colour in the palettes of a user's favourites."""
    return fv.color_counts(_fav(spark, tables_dir))


def favorite_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of a user's favourites carrying each tag."""
    return fv.tag_counts(_fav(spark, tables_dir))


def favorite_camera_model_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of a user's favourites per camera model."""
    return fv.camera_model_counts(_fav(spark, tables_dir))


def top_favorite_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three most frequent favourite colours."""
    return fv.top_k(fv.color_counts(_fav(spark, tables_dir)), "color")


def top_favorite_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three most frequent tags among favourites."""
    return fv.top_k(fv.tag_counts(_fav(spark, tables_dir)), "tag")


def run_user_preference_profiles(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: one preference profile per user with favourites, written as a table.

    What the rankings need of the favourite records is written once.
    """
    liked = _fav(spark, tables_dir).select("user_id", "orientation", "dominant_colors", "tags")
    fav = write_table(liked, f"{out_dir}/favorite_records")
    return write_table(fv.preference_profiles(fav), f"{out_dir}/profiles")


def user_preference_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference job: one profile per user (favourites, top orientation, colours, tags), written as a table."""
    return run_user_preference_profiles(spark, tables_dir, job_output(spark, "user_preference_profiles"))


JOBS = {"user_preference_profiles": run_user_preference_profiles}

if __name__ == "__main__":
    run_cli(JOBS)


# DuckDB SQL stating each query's result over the input tables.

SELECT_FAVORITES_SQL = "WITH " + FAVORITES_SQL + "\nSELECT user_id, image_id FROM fav"

_FAV_RECORDS = "WITH " + SIDECAR_RECORDS_SQL + ",\n" + FAVORITES_SQL + """,
fr AS (SELECT f.user_id, f.image_id, r.j FROM fav f JOIN recs r ON f.image_id = r.image_id)
"""

FAVORITE_ORIENTATION_COUNTS_SQL = _FAV_RECORDS + """
SELECT user_id, j ->> '$.metadata.orientation' AS orientation, count(*) AS n
FROM fr WHERE j ->> '$.metadata.orientation' IS NOT NULL GROUP BY 1, 2
"""

FAVORITE_ORIENTATION_SHARE_SQL = _FAV_RECORDS + """,
o AS (SELECT user_id, j ->> '$.metadata.orientation' AS orientation FROM fr),
c AS (SELECT user_id, upper(substr(orientation, 1, 1)) || lower(substr(orientation, 2)) AS label, count(*) AS n
      FROM o WHERE orientation IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(n) OVER (PARTITION BY user_id) AS total FROM c),
q AS (SELECT *, (1000 * n) // total AS q0, (1000 * n) % total AS r FROM t)
SELECT user_id, label, n,
       (q0 + CASE WHEN 2 * r > total OR (2 * r = total AND q0 % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS pct
FROM q
"""

_FAV_COLORS = _FAV_RECORDS + """,
c AS (SELECT fr.user_id, e.value ->> '$' AS color FROM fr, json_each(fr.j, '$.metadata.dominant_colors') e
      WHERE json_type(fr.j, '$.metadata.dominant_colors') = 'ARRAY' AND e.type <> 'NULL'),
cc AS (SELECT user_id, color, count(*) AS n FROM c GROUP BY 1, 2)
"""

FAVORITE_COLOR_COUNTS_SQL = _FAV_COLORS + "SELECT user_id, color, n FROM cc"

TOP_FAVORITE_COLORS_SQL = _FAV_COLORS + """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, color) AS INTEGER) AS rank, color, n
FROM cc QUALIFY rank <= 3
"""

_FAV_TAGS = _FAV_RECORDS + """,
ft AS (SELECT DISTINCT f.user_id, f.image_id, t.tag FROM fr f JOIN tags t ON f.image_id = t.image_id),
c AS (SELECT user_id, tag, count(*) AS n FROM ft GROUP BY 1, 2)
"""

FAVORITE_TAG_COUNTS_SQL = _FAV_TAGS + "SELECT user_id, tag, n FROM c"

TOP_FAVORITE_TAGS_SQL = _FAV_TAGS + """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM c QUALIFY rank <= 3
"""

FAVORITE_CAMERA_MODEL_COUNTS_SQL = _FAV_RECORDS + """
SELECT user_id, j ->> '$.exif."Image Model"' AS model, count(*) AS n
FROM fr WHERE coalesce(j ->> '$.exif."Image Model"', '') <> '' GROUP BY 1, 2
"""

USER_PREFERENCE_PROFILES_SQL = _FAV_RECORDS + """,
nf AS (SELECT user_id, count(*) AS n_favorites FROM fr GROUP BY user_id),
o AS (SELECT user_id, j ->> '$.metadata.orientation' AS orientation, count(*) AS n
      FROM fr WHERE j ->> '$.metadata.orientation' IS NOT NULL GROUP BY 1, 2),
top_o AS (SELECT user_id, orientation FROM o
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, orientation) = 1),
c AS (SELECT fr.user_id, e.value ->> '$' AS color FROM fr, json_each(fr.j, '$.metadata.dominant_colors') e
      WHERE json_type(fr.j, '$.metadata.dominant_colors') = 'ARRAY' AND e.type <> 'NULL'),
cc AS (SELECT user_id, color, count(*) AS n FROM c GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, color) <= 3),
top_c AS (SELECT user_id, list(color ORDER BY n DESC, color) AS top_colors FROM cc GROUP BY user_id),
ft AS (SELECT DISTINCT f.user_id, f.image_id, t.tag FROM fr f JOIN tags t ON f.image_id = t.image_id),
tc AS (SELECT user_id, tag, count(*) AS n FROM ft GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, tag) <= 3),
top_t AS (SELECT user_id, list(tag ORDER BY n DESC, tag) AS top_tags FROM tc GROUP BY user_id)
SELECT nf.user_id, nf.n_favorites, top_o.orientation AS top_orientation,
       coalesce(top_c.top_colors, []) AS top_colors, coalesce(top_t.top_tags, []) AS top_tags
FROM nf LEFT JOIN top_o USING (user_id) LEFT JOIN top_c USING (user_id) LEFT JOIN top_t USING (user_id)
"""

FAVORITE_RECORDS_SQL = RECORD_ROWS_SQL + ",\n" + FAVORITES_SQL + """
SELECT f.user_id, f.image_id, r.exif, r.origin_country, r.orientation, r.dominant_colors, r.tags
FROM fav f JOIN record_rows r ON f.image_id = r.image_id
"""
