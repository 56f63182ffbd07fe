"""Sidecar JSON documents to typed record columns, and back.

A sidecar is ``{"exif": {KEY: text}, "metadata": {"originCountry",
"orientation", "dominant_colors"}, "tags": {TAG: count}}``.  Parsing goes
through Spark's VARIANT type so that the exif and tag objects, whose keys are
data, become maps rather than inferred struct fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galette import schemas


def parse_document(text: Column) -> Column:
    """VARIANT of the text, null when it is not exactly one JSON document.

    The parser stops after the first document.  Text that follows it breaks
    at least one of the two wrapped forms, so both must parse as well.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def is_json_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object (not null, an array or a scalar)."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def normalized_tags(doc: Column) -> Column:
    """The 'tags' field as a map: an object keeps its counts, a legacy list gives
    its distinct elements with count 0, anything else an empty map."""
    as_map = F.try_variant_get(doc, "$.tags", "map<string,bigint>")
    as_list = F.try_variant_get(doc, "$.tags", "array<string>")
    from_list = F.map_from_arrays(
        F.array_distinct(F.filter(as_list, lambda x: x.isNotNull())),
        F.transform(F.array_distinct(F.filter(as_list, lambda x: x.isNotNull())), lambda _: F.lit(0).cast("bigint")),
    )
    empty = F.create_map().cast(schemas.TAG_MAP)
    return F.coalesce(as_map, from_list, empty)


def exif_map(doc: Column) -> Column:
    """The 'exif' object with text values; empty when absent or not an object."""
    return F.coalesce(
        F.try_variant_get(doc, "$.exif", "map<string,string>"),
        F.create_map().cast(schemas.EXIF_MAP),
    )


def record_fields(doc: Column) -> dict[str, Column]:
    """The five record fields of a parsed sidecar document, by name."""
    return {
        "exif": exif_map(doc),
        "origin_country": F.try_variant_get(doc, "$.metadata.originCountry", "string"),
        "orientation": F.try_variant_get(doc, "$.metadata.orientation", "string"),
        "dominant_colors": F.try_variant_get(doc, "$.metadata.dominant_colors", "array<string>"),
        "tags": normalized_tags(doc),
    }


def record_columns(doc: Column) -> list[Column]:
    """The five record fields of a parsed sidecar, as named columns."""
    return [c.alias(name) for name, c in record_fields(doc).items()]


def empty_exif() -> Column:
    """An empty EXIF map."""
    return F.create_map().cast(schemas.EXIF_MAP)


def empty_tags() -> Column:
    """An empty tag-count map."""
    return F.create_map().cast(schemas.TAG_MAP)


def record_document(exif: Column, origin_country: Column, orientation: Column,
                    dominant_colors: Column, tags: Column) -> Column:
    """Sidecar JSON text of a record.  Null metadata fields are left out."""
    return F.to_json(
        F.struct(
            F.coalesce(exif, empty_exif()).alias("exif"),
            F.struct(
                origin_country.alias("originCountry"),
                orientation.alias("orientation"),
                dominant_colors.alias("dominant_colors"),
            ).alias("metadata"),
            F.coalesce(tags, empty_tags()).alias("tags"),
        ),
        {"ignoreNullFields": "true"},
    )
