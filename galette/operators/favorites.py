"""Favourites and per-user preference reports.

A favourite is a (user, image) whose latest submitted checkbox state is
ticked.  Reports join favourites to image records and count orientations,
stored colours, tags and camera models per user.

Skew: a few images are favourites of very many users.  The favourite ->
record join is an equi-join on image_id with a unique key on the record
side, which AQE's skew-join splits on the favourite side; the counts are
plain aggregates combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 3


def latest_state_key(selected_at: Column, selected: Column) -> Column:
    """Orders checkbox rows by time, then ticked over not ticked (null is not ticked).

    Packed into one long (2 * microseconds + ticked) so the max is a plain
    fixed-width hash aggregate that combines map-side.
    """
    ticked = F.coalesce(selected, F.lit(False)).cast("long")
    return F.unix_micros(selected_at) * 2 + ticked


def select_favorites(selections: DataFrame) -> DataFrame:
    """(user_id, image_id) pairs whose rows at the greatest selected_at include a tick."""
    state = selections.groupBy("user_id", "image_id").agg(
        F.max(latest_state_key(F.col("selected_at"), F.col("selected"))).alias("k")
    )
    return state.filter(F.pmod("k", F.lit(2)) == 1).select("user_id", "image_id")


def favorite_records(favorites: DataFrame, records_df: DataFrame) -> DataFrame:
    """The record of every favourite; favourites without a record are dropped."""
    return favorites.join(records_df, "image_id").select("user_id", "image_id", *[
        c for c in records_df.columns if c != "image_id"
    ])


def orientation_counts(fav: DataFrame) -> DataFrame:
    """Favourites per user and non-null orientation."""
    return (
        fav.filter(F.col("orientation").isNotNull())
        .groupBy("user_id", "orientation")
        .agg(F.count("*").alias("n"))
    )


def capitalized(text: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def round_half_even_tenths(num: Column, den: Column) -> Column:
    """100 * num / den rounded to one decimal, exact halves to even, in integer arithmetic."""
    scaled = num.cast("bigint") * 1000
    den = den.cast("bigint")
    rem = scaled % den
    q = ((scaled - rem) / den).cast("bigint")  # exact: scaled - rem is a multiple of den
    up = (rem * 2 > den) | ((rem * 2 == den) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)) / 10.0


def orientation_share(fav: DataFrame) -> DataFrame:
    """Per user and capitalised orientation: label, count and percentage of the user's favourites."""
    label = capitalized(F.col("orientation")).alias("label")
    counts = orientation_counts(fav).groupBy("user_id", label).agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("user_id"))
    return counts.select(
        "user_id",
        "label",
        "n",
        round_half_even_tenths(F.col("n"), total).alias("pct"),
    )


def color_counts(fav: DataFrame) -> DataFrame:
    """Occurrences of each exact stored colour in a user's favourites' palettes."""
    return (
        fav.select("user_id", F.explode("dominant_colors").alias("color"))
        .filter(F.col("color").isNotNull())
        .groupBy("user_id", "color")
        .agg(F.count("*").alias("n"))
    )


def tag_counts(fav: DataFrame) -> DataFrame:
    """Number of a user's favourites carrying each tag (stored counts ignored)."""
    return (
        fav.select("user_id", F.explode(F.map_keys("tags")).alias("tag"))
        .groupBy("user_id", "tag")
        .agg(F.count("*").alias("n"))
    )


def camera_model_counts(fav: DataFrame) -> DataFrame:
    """Favourites per user and camera model (missing and empty left out)."""
    model = F.try_element_at("exif", F.lit("Image Model"))
    return (
        fav.select("user_id", model.alias("model"))
        .filter(F.col("model").isNotNull() & (F.col("model") != ""))
        .groupBy("user_id", "model")
        .agg(F.count("*").alias("n"))
    )


def top_k(counts: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Per user, the k keys with the greatest n (ties: least key), ranked 1..k.

    A rank filter over a window plans as a per-partition group limit before
    the shuffle, so only k rows per user and task move.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("n"), F.col(key))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("user_id", "rank", key, "n")


def _top_list(counts: DataFrame, key: str, k: int) -> DataFrame:
    ranked = top_k(counts, key, k)
    return ranked.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", key))), lambda s: s[key]).alias(key)
    )


def preference_profiles(fav: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row per user with favourites: count, preferred orientation, top colours and tags."""
    n_fav = fav.groupBy("user_id").agg(F.count("*").alias("n_favorites"))
    top_orientation = top_k(orientation_counts(fav), "orientation", 1).select(
        "user_id", F.col("orientation").alias("top_orientation")
    )
    colors = _top_list(color_counts(fav), "color", k).withColumnRenamed("color", "top_colors")
    tags = _top_list(tag_counts(fav), "tag", k).withColumnRenamed("tag", "top_tags")
    empty = F.array().cast("array<string>")
    out = n_fav.join(top_orientation, "user_id", "left").join(colors, "user_id", "left").join(tags, "user_id", "left")
    return out.select(
        "user_id",
        "n_favorites",
        "top_orientation",
        F.coalesce("top_colors", empty).alias("top_colors"),
        F.coalesce("top_tags", empty).alias("top_tags"),
    )
