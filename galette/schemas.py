"""Declared schemas of every input table and of the image record.

Schemas are declared, never inferred: inference would turn each distinct tag
and EXIF key of the JSON sidecars into its own struct field.
"""

from pyspark.sql import types as T

KG_TRIPLES = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("predicate", T.StringType()),
    T.StructField("object", T.StringType()),
])

ENTITY_LABELS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("label", T.StringType()),
])

QUERY_RESULTS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_encoding", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

# Same layout as Spark's binaryFile source, so a real image folder read with
# spark.read.format("binaryFile") is interchangeable with this table.
IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SIDECARS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

TAG_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SELECTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("selected", T.BooleanType()),
    T.StructField("selected_at", T.TimestampType()),
])

TABLES = {
    "kg_triples": KG_TRIPLES,
    "entity_labels": ENTITY_LABELS,
    "query_results": QUERY_RESULTS,
    "fetch_responses": FETCH_RESPONSES,
    "image_files": IMAGE_FILES,
    "photo_files": IMAGE_FILES,
    "sidecars": SIDECARS,
    "tag_events": TAG_EVENTS,
    "selections": SELECTIONS,
}

EXIF_MAP = T.MapType(T.StringType(), T.StringType())
TAG_MAP = T.MapType(T.StringType(), T.LongType())
COLORS = T.ArrayType(T.StringType())

# The flat image record: one row per image id.
RECORD_FIELDS = ["exif", "origin_country", "orientation", "dominant_colors", "tags"]

RECORD = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("exif", EXIF_MAP),
    T.StructField("origin_country", T.StringType()),
    T.StructField("orientation", T.StringType()),
    T.StructField("dominant_colors", COLORS),
    T.StructField("tags", TAG_MAP),
])
