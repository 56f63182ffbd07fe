"""Collection statistics over image records: tags, orientations, camera models, colours, years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.functions import colors as C
from galette.functions import records

CAMERA_MODEL_KEY = "Image Model"

# The 16 basic colour keywords of HTML 4 / CSS 2, with their RGB values.
BASIC_COLOR_NAMES = [
    ("black", 0, 0, 0), ("silver", 192, 192, 192), ("gray", 128, 128, 128), ("white", 255, 255, 255),
    ("maroon", 128, 0, 0), ("red", 255, 0, 0), ("purple", 128, 0, 128), ("fuchsia", 255, 0, 255),
    ("green", 0, 128, 0), ("lime", 0, 255, 0), ("olive", 128, 128, 0), ("yellow", 255, 255, 0),
    ("navy", 0, 0, 128), ("blue", 0, 0, 255), ("teal", 0, 128, 128), ("aqua", 0, 255, 255),
]
DATE_TIME_KEY = "Image DateTime"


def image_tag_frequencies(records_df: DataFrame) -> DataFrame:
    """Stored mention count of each tag on each image, zeros included."""
    return records_df.select("image_id", F.explode("tags").alias("tag", "mentions"))


def orientation_counts(records_df: DataFrame) -> DataFrame:
    """Records per non-null orientation."""
    return (
        records_df.filter(F.col("orientation").isNotNull())
        .groupBy("orientation")
        .agg(F.count("*").alias("n"))
    )


def origin_country_counts(records_df: DataFrame) -> DataFrame:
    """Records per stored country of origin, null included."""
    return records_df.groupBy("origin_country").agg(F.count("*").alias("n"))


def camera_models(records_df: DataFrame) -> DataFrame:
    """Stored EXIF camera model of each record, without missing or empty values; verbatim."""
    model = F.try_element_at("exif", F.lit(CAMERA_MODEL_KEY))
    return records_df.select("image_id", model.alias("model")).filter(
        F.col("model").isNotNull() & (F.col("model") != "")
    )


def camera_model_counts(records_df: DataFrame) -> DataFrame:
    """Records per camera model."""
    return camera_models(records_df).groupBy("model").agg(F.count("*").alias("n"))


def palette_rgb(records_df: DataFrame) -> DataFrame:
    """Every valid stored colour at its position, parsed into r, g, b."""
    flat = records_df.select("image_id", F.posexplode("dominant_colors").alias("pos", "c"))
    return flat.filter(C.is_valid_color(F.col("c"))).select(
        "image_id",
        F.col("pos").cast("int").alias("pos"),
        C.hex_channel(F.col("c"), 2).alias("r"),
        C.hex_channel(F.col("c"), 4).alias("g"),
        C.hex_channel(F.col("c"), 6).alias("b"),
    )


def color_histogram(records_df: DataFrame, bins: int = C.HISTOGRAM_BINS) -> DataFrame:
    """Histogram of channel values of all stored colours on ``bins`` shared equal bins, per colour.

    Every occurrence of a colour contributes its r, g and b.  The bin range
    is the least and greatest channel value overall, widened by 0.5 each way
    when they are equal; the bin index is computed in integers so values on
    an edge land in the right bin.  The two bounds are one scalar subquery.
    """
    rgb = palette_rgb(records_df).select(C.rgb_to_hex("r", "g", "b").alias("color"), "r", "g", "b")
    values = rgb.select("color", F.explode(F.array("r", "g", "b")).alias("v"))
    bounds = values.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    # The subquery is bound once as a column; later expressions read the column.
    staged = values.withColumn("b", bounds)
    lo, hi = F.col("b.lo"), F.col("b.hi")
    same = lo == hi
    width = F.when(same, F.lit(1.0)).otherwise((hi - lo).cast("double"))
    lo0 = F.when(same, lo - 0.5).otherwise(lo.cast("double"))
    bin_ = F.when(same, F.lit(bins // 2)).otherwise(
        F.least(F.floor(((F.col("v") - lo) * bins) / (hi - lo)).cast("int"), F.lit(bins - 1))
    )
    binned = staged.select("color", bin_.cast("int").alias("bin"), lo0.alias("lo0"), width.alias("width"))
    counted = binned.groupBy("color", "bin", "lo0", "width").agg(F.count("*").alias("n"))
    return counted.select(
        "color",
        "bin",
        (F.col("lo0") + F.col("bin") * F.col("width") / bins).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * F.col("width") / bins).alias("hi"),
        "n",
    )


def nearest_color_name(r, g, b, names=BASIC_COLOR_NAMES):
    """Name of the nearest colour of ``names`` by squared RGB distance; ties to the least name.

    The table is a fixed literal, so this is a column expression: no join
    and nothing broadcast.
    """
    candidates = [
        F.struct(((r - cr) * (r - cr) + (g - cg) * (g - cg) + (b - cb) * (b - cb)).alias("d"), F.lit(name).alias("name"))
        for name, cr, cg, cb in names
    ]
    return F.array_min(F.array(*candidates))["name"]


def color_name_tags(records_df: DataFrame) -> DataFrame:
    """Automatic colour tags: per image, how many stored palette colours are nearest each basic colour name."""
    rgb = palette_rgb(records_df)
    named = rgb.select("image_id", nearest_color_name(F.col("r"), F.col("g"), F.col("b")).alias("tag"))
    return named.groupBy("image_id", "tag").agg(F.count("*").alias("n"))


def images_per_year(records_df: DataFrame) -> DataFrame:
    """Records per year of the stored EXIF date ('YYYY:MM:DD HH:MM:SS'), null when absent or malformed."""
    dt = F.try_element_at("exif", F.lit(DATE_TIME_KEY))
    year = F.when(
        dt.rlike(r"^[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.substring(dt, 1, 4).cast("int")
    )
    return records_df.select(year.alias("year")).groupBy("year").agg(F.count("*").alias("n"))


def annotation_coverage(documents: DataFrame) -> DataFrame:
    """One row: sidecars, corrupt ones, and records carrying each kind of annotation.

    ``documents`` are parsed sidecars (see ``sources.sidecars.sidecar_documents``).
    A palette counts when it has exactly four '#rrggbb' colours (any case).
    """
    fields = records.record_fields(F.col("doc"))
    ok = F.col("is_object")
    palette = fields["dominant_colors"]
    valid_palette = F.coalesce(
        (F.size(palette) == 4)
        & F.forall(palette, lambda c: F.coalesce(c.rlike(r"^#[0-9A-Fa-f]{6}$"), F.lit(False))),
        F.lit(False),
    )
    return documents.agg(
        F.count("*").alias("n_sidecars"),
        F.count_if(~ok).alias("corrupt"),
        F.count_if(ok & (F.size(fields["exif"]) > 0)).alias("with_exif"),
        F.count_if(ok & fields["orientation"].isNotNull()).alias("with_orientation"),
        F.count_if(ok & valid_palette).alias("with_palette"),
        F.count_if(ok & (F.size(fields["tags"]) > 0)).alias("with_tags"),
    )
