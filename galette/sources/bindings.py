"""Saved answers of the catalog query: one JSON result document per row.

A document is ``{"head": {"vars": [...]}, "results": {"bindings": [{VAR:
{"type", "value", ...}}]}}``.  Each binding becomes one row whose columns are
the variables' 'value' strings, verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.functions import paths, records

# Query variables and the catalog columns they fill.
VARIABLES = {
    "patisserie": "item",
    "patisserieLabel": "item_label",
    "image": "image_url",
    "country": "country",
    "countryLabel": "country_label",
}

# Bindings are read as an array of VARIANT and each variable's value is
# extracted on its own, so one odd element does not hide the others.
BINDINGS_TYPE = "array<variant>"


def _documents(query_results: DataFrame) -> DataFrame:
    doc = records.parse_document(F.col("body"))
    return query_results.select("result_id", "saved_at", doc.alias("doc")).withColumn(
        "bindings", F.try_variant_get(F.col("doc"), "$.results.bindings", BINDINGS_TYPE)
    )


def unparsable_results(query_results: DataFrame) -> DataFrame:
    """result_id of every body that is not a JSON document."""
    return _documents(query_results).filter(F.col("doc").isNull()).select("result_id")


def read_bindings(query_results: DataFrame) -> DataFrame:
    """One row per binding: result_id, saved_at, pos and the five catalog columns."""
    docs = _documents(query_results).filter(F.col("bindings").isNotNull())
    rows = docs.select("result_id", "saved_at", F.posexplode("bindings").alias("pos", "b"))
    return rows.select(
        "result_id",
        "saved_at",
        F.col("pos").cast("int").alias("pos"),
        *[F.try_variant_get(F.col("b"), f"$.{var}.value", "string").alias(col) for var, col in VARIABLES.items()],
    )


def distinct_catalog(bindings: DataFrame) -> DataFrame:
    """Distinct five-column catalog rows of the bindings."""
    return bindings.select(*VARIABLES.values()).distinct()


def latest_record_per_image(bindings: DataFrame) -> DataFrame:
    """Per image id, the binding with the greatest (saved_at, result_id, pos).

    A max over a struct keyed by the ordering columns is a plain aggregate, so
    it combines map-side before the shuffle even when one image id is hot.
    """
    keyed = bindings.filter(F.col("image_url").isNotNull()).withColumn(
        "image_id", paths.file_stem(paths.percent_decode(paths.url_basename(F.col("image_url"))))
    )
    latest = keyed.groupBy("image_id").agg(
        F.max(F.struct("saved_at", "result_id", "pos", "item", "country_label")).alias("m")
    )
    return latest.select(
        "image_id",
        F.col("m.item").alias("item"),
        F.col("m.country_label").alias("origin_country"),
        F.col("m.result_id").alias("seq_result_id"),
        F.col("m.pos").alias("seq_pos"),
    )
