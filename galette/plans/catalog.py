"""Catalog jobs: the labelled pastry catalog from the graph or from saved query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.operators import catalog as cat
from galette.operators import categories
from galette.plans.common import job_output, run_cli, table, write_table
from galette.sources import bindings as bd


def _graph(spark: SparkSession, tables_dir: str):
    return table(spark, tables_dir, "kg_triples"), table(spark, tables_dir, "entity_labels")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole distinct labelled catalog (not written)."""
    triples, labels = _graph(spark, tables_dir)
    return cat.build_catalog(triples, labels)


def class_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of the pastry class (instance-of edges, then subclass-of edges, to the root)."""
    return cat.class_members(table(spark, tables_dir, "kg_triples"))


def catalog_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member image and country pair."""
    triples = table(spark, tables_dir, "kg_triples")
    return cat.catalog_candidates(triples, cat.class_members(triples))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates with English item and country labels, or the id."""
    triples, labels = _graph(spark, tables_dir)
    return cat.attach_labels(cat.catalog_candidates(triples, cat.class_members(triples)), labels)


def run_build_catalog(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: graph and labels to the catalog table at ``out_dir``/catalog."""
    return write_table(catalog(spark, tables_dir), f"{out_dir}/catalog")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog job: the distinct labelled catalog from the graph, written as a table."""
    return run_build_catalog(spark, tables_dir, job_output(spark, "build_catalog"))


def run_categorize_images(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: the categories of every catalog image, and how many images each category has.

    Outputs: catalog, image_categories and category_sizes.
    """
    found = categories.categorize_images(run_build_catalog(spark, tables_dir, out_dir), *_graph(spark, tables_dir))
    found = write_table(found, f"{out_dir}/image_categories")
    write_table(found.groupBy("category", "label").agg(F.count("*").alias("n_images")), f"{out_dir}/category_sizes")
    return found


def categorize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorising job: every catalog image with its pastry categories, narrow and broad."""
    return run_categorize_images(spark, tables_dir, job_output(spark, "categorize_images"))


def limit_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten catalog rows in column order, ranked."""
    return cat.limit_catalog(catalog(spark, tables_dir), 10)


def derive_image_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name, image id and name safety of every catalog row."""
    keyed = cat.derive_image_keys(catalog(spark, tables_dir))
    return keyed.select("item", "image_url", "country", "file_name", "image_id", "safe")


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and language, how many members and countries have a label."""
    triples, labels = _graph(spark, tables_dir)
    return cat.label_coverage(triples, labels, cat.class_members(triples))


def read_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per binding of the saved query results; ids of unparsable ones go to a table of their own."""
    results = table(spark, tables_dir, "query_results")
    write_table(bd.unparsable_results(results), f"{job_output(spark, 'read_bindings')}/unparsable")
    return bd.read_bindings(results).drop("saved_at")


def unparsable_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """result_id of every saved result document that is not JSON."""
    return bd.unparsable_results(table(spark, tables_dir, "query_results"))


def distinct_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct five-column catalog rows from the saved query results."""
    return bd.distinct_catalog(bd.read_bindings(table(spark, tables_dir, "query_results")))


def latest_record_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image id, the item and country of its latest binding."""
    return bd.latest_record_per_image(bd.read_bindings(table(spark, tables_dir, "query_results")))


JOBS = {"build_catalog": run_build_catalog, "categorize_images": run_categorize_images}

if __name__ == "__main__":
    run_cli(JOBS)


# DuckDB SQL stating each query's result over the input tables.
_MEMBERS = """
WITH RECURSIVE classes(item) AS (
  SELECT 'Q8950000000'
  UNION
  SELECT t.subject FROM kg_triples t JOIN classes c ON t.object = c.item WHERE t.predicate = 'P279'
),
members(item) AS (
  SELECT item FROM classes
  UNION
  SELECT t.subject FROM kg_triples t JOIN members m ON t.object = m.item WHERE t.predicate = 'P31'
)"""

_CANDIDATES = _MEMBERS + """,
candidates AS (
  SELECT DISTINCT m.item, i.object AS image_url, c.object AS country
  FROM members m
  JOIN kg_triples i ON i.subject = m.item AND i.predicate = 'P18'
  JOIN kg_triples c ON c.subject = m.item AND c.predicate = 'P495'
),
en AS (SELECT entity, min(label) AS label FROM entity_labels WHERE lang = 'en' GROUP BY entity),
labelled AS (
  SELECT k.item, coalesce(a.label, k.item) AS item_label, k.image_url, k.country,
         coalesce(b.label, k.country) AS country_label
  FROM candidates k LEFT JOIN en a ON a.entity = k.item LEFT JOIN en b ON b.entity = k.country
)"""

CLASS_MEMBERS_SQL = _MEMBERS + "\nSELECT item FROM members"

CATALOG_CANDIDATES_SQL = _CANDIDATES + "\nSELECT item, image_url, country FROM candidates"

ATTACH_LABELS_SQL = _CANDIDATES + "\nSELECT item, item_label, image_url, country, country_label FROM labelled"

BUILD_CATALOG_SQL = _CANDIDATES + "\nSELECT DISTINCT item, item_label, image_url, country, country_label FROM labelled"

LIMIT_CATALOG_SQL = _CANDIDATES + """
SELECT CAST(row_number() OVER (ORDER BY item, item_label, image_url, country, country_label) AS INTEGER) AS rank,
       item, item_label, image_url, country, country_label
FROM (SELECT DISTINCT * FROM labelled) QUALIFY rank <= 10
"""

LABEL_COVERAGE_SQL = _MEMBERS + """,
entities AS (
  SELECT DISTINCT item AS entity, 'item' AS kind FROM members
  UNION
  SELECT DISTINCT t.object, 'country' FROM kg_triples t JOIN members m ON t.subject = m.item
  WHERE t.predicate = 'P495'
),
langs AS (SELECT DISTINCT lang FROM entity_labels),
pairs AS (SELECT DISTINCT entity, lang FROM entity_labels),
totals AS (SELECT kind, count(*) AS total FROM entities GROUP BY kind),
lab AS (SELECT e.kind, p.lang, count(*) AS labelled FROM entities e JOIN pairs p USING (entity) GROUP BY 1, 2)
SELECT t.kind, l.lang, coalesce(lab.labelled, 0) AS labelled, t.total, t.total - coalesce(lab.labelled, 0) AS unlabelled
FROM totals t CROSS JOIN langs l LEFT JOIN lab ON lab.kind = t.kind AND lab.lang = l.lang
"""

_BINDINGS = """
WITH docs AS (
  SELECT result_id, saved_at, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM query_results
),
b AS (
  SELECT d.result_id, d.saved_at, CAST(e.key AS INTEGER) AS pos, e.value AS v
  FROM docs d, json_each(d.j, '$.results.bindings') e
  WHERE json_type(d.j, '$.results.bindings') = 'ARRAY'
),
rows AS (
  SELECT result_id, saved_at, pos,
         v ->> '$.patisserie.value' AS item, v ->> '$.patisserieLabel.value' AS item_label,
         v ->> '$.image.value' AS image_url, v ->> '$.country.value' AS country,
         v ->> '$.countryLabel.value' AS country_label
  FROM b
)"""

READ_BINDINGS_SQL = _BINDINGS + """
SELECT result_id, pos, item, item_label, image_url, country, country_label FROM rows
"""

DISTINCT_CATALOG_SQL = _BINDINGS + """
SELECT DISTINCT item, item_label, image_url, country, country_label FROM rows
"""


# DuckDB: a URL's basename percent-decoded with '+' and stray '%' kept literal.
# Valid escapes are marked, every other '%' is escaped, then url_decode runs.
_DECODED_BASENAME = """url_decode(replace(regexp_replace(regexp_replace(
    replace(regexp_extract({url}, '[^/]*$'), '+', '%2B'),
    '%([0-9A-Fa-f]{{2}})', chr(1) || '\\1', 'g'), '%', '%25', 'g'), chr(1), '%'))"""

DERIVE_IMAGE_KEYS_SQL = _CANDIDATES + """,
cat AS (SELECT DISTINCT * FROM labelled),
named AS (SELECT item, image_url, country, """ + _DECODED_BASENAME.format(url="image_url") + """ AS file_name FROM cat)
SELECT item, image_url, country, file_name,
       regexp_replace(file_name, '^(\\.*[^.].*)\\.[^.]*$', '\\1') AS image_id,
       NOT (strpos(file_name, '/') > 0 OR strpos(file_name, '\\') > 0 OR file_name IN ('.', '..')) AS safe
FROM named
"""

# Paths of one or more edges lead from an item to its categories: instance-of edges, then subclass-of edges.
CATEGORIZE_IMAGES_SQL = _CANDIDATES + """,
named AS (SELECT DISTINCT item, """ + _DECODED_BASENAME.format(url="image_url") + """ AS file_name FROM labelled),
keys AS (
  SELECT DISTINCT item, regexp_replace(file_name, '^(\\.*[^.].*)\\.[^.]*$', '\\1') AS image_id
  FROM named WHERE NOT (strpos(file_name, '/') > 0 OR strpos(file_name, '\\') > 0 OR file_name IN ('.', '..'))
),
walks(item, node, predicate) AS (
  SELECT DISTINCT k.item, t.object, t.predicate FROM keys k JOIN kg_triples t ON t.subject = k.item AND t.predicate IN ('P31', 'P279')
  UNION
  SELECT w.item, t.object, t.predicate FROM walks w JOIN kg_triples t ON t.subject = w.node
  WHERE t.predicate = 'P279' OR (t.predicate = 'P31' AND w.predicate = 'P31')
)
SELECT DISTINCT k.image_id, w.node AS category, coalesce(l.label, w.node) AS label
FROM keys k JOIN walks w USING (item) JOIN classes c ON c.item = w.node
LEFT JOIN (SELECT DISTINCT entity, label FROM entity_labels WHERE lang = 'en') l ON l.entity = w.node
"""

LATEST_RECORD_PER_IMAGE_SQL = _BINDINGS + """,
keyed AS (
  SELECT *, regexp_replace(""" + _DECODED_BASENAME.format(url="image_url") + """,
                           '^(\\.*[^.].*)\\.[^.]*$', '\\1') AS image_id
  FROM rows WHERE image_url IS NOT NULL
)
SELECT image_id, item, country_label AS origin_country, result_id AS seq_result_id, pos AS seq_pos
FROM keyed QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY saved_at DESC, result_id DESC, pos DESC) = 1
"""
