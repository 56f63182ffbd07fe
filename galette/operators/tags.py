"""User tag events: deduplication, counts, upserts into records and tag statistics.

A tag event is one word a user typed for an image.  Deliveries may repeat
(same event_id, same values); each event_id is one submission.  Tags are
verbatim: case, spaces and Unicode form matter and '' is a tag.

Skew: one image may hold a large share of all events.  Every count here is a
plain aggregate, which Spark combines map-side before the shuffle, so a hot
image costs one partial row per task, not a hot partition.  Deduplication
shuffles on event_id, which is spread evenly.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galette import schemas
from galette.functions import maps, records

TOP_IMAGES = 10


EVENT_COLUMNS = ["event_id", "user_id", "image_id", "tag", "tagged_at", "received_at"]


def dedupe_tag_events(tag_events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id.

    Repeated deliveries are exact copies, so the distinct rows of event_id
    plus any other columns are the deduplicated events.  A distinct is a
    hash aggregate on its columns; its shuffle is keyed by event_id among
    them, which spreads evenly however skewed images or users are.
    """
    cols = ["event_id", *[c for c in (columns or EVENT_COLUMNS) if c != "event_id"]]
    return tag_events.select(*cols).distinct()


def submissions(tag_events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct events with a non-null tag (only ``columns`` kept, event_id always)."""
    return dedupe_tag_events(tag_events.filter(F.col("tag").isNotNull()), columns)


def count_tag_events(tag_events: DataFrame) -> DataFrame:
    """Submissions per (image_id, verbatim tag)."""
    return submissions(tag_events, ["image_id", "tag"]).groupBy("image_id", "tag").agg(F.count("*").alias("n"))


def tag_deltas(counts: DataFrame) -> DataFrame:
    """Per image, a map of new submission counts by tag."""
    return counts.groupBy("image_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("delta")
    )


def apply_tag_counts(counts: DataFrame, records_df: DataFrame) -> DataFrame:
    """Per image with new counts: stored tags plus the counts, or the counts alone without a record."""
    deltas = tag_deltas(counts)
    stored = records_df.select("image_id", F.col("tags").alias("stored"), F.lit(True).alias("had_record"))
    joined = deltas.join(stored, "image_id", "left")
    return joined.select(
        "image_id",
        F.coalesce("had_record", F.lit(False)).alias("had_record"),
        maps.merge_add(F.col("stored"), F.col("delta")).alias("tags"),
    )


def apply_tag_batch(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """New records snapshot after one tag batch.

    ``documents`` are all sidecars with their parse status (see
    ``sources.sidecars.sidecar_documents``).  'ok' records get the counts
    added; images with submissions whose sidecar is 'corrupt' or 'missing'
    get a tags-only record.  Records without submissions are kept unchanged.
    """
    deltas = tag_deltas(counts)
    fields = records.record_fields(F.col("doc"))
    docs = documents.select(
        "image_id",
        F.when(F.col("is_object"), "ok").otherwise("corrupt").alias("status"),
        *[F.when(F.col("is_object"), c).alias(name) for name, c in fields.items()],
    )
    joined = docs.join(deltas, "image_id", "full_outer")
    joined = joined.filter((F.col("status") == "ok") | F.col("delta").isNotNull())
    status = F.coalesce(F.col("status"), F.lit("missing"))
    ok = status == "ok"
    return joined.select(
        "image_id",
        status.alias("status"),
        F.when(ok, F.col("exif")).alias("exif"),
        F.when(ok, F.col("origin_country")).alias("origin_country"),
        F.when(ok, F.col("orientation")).alias("orientation"),
        F.when(ok, F.col("dominant_colors")).alias("dominant_colors"),
        F.when(ok, maps.merge_add(F.col("tags"), F.col("delta")))
        .otherwise(F.col("delta").cast(schemas.TAG_MAP))
        .alias("tags"),
    )


def collection_tag_counts(tag_events: DataFrame) -> DataFrame:
    """Per tag: submissions, distinct images and distinct users."""
    return submissions(tag_events, ["user_id", "image_id", "tag"]).groupBy("tag").agg(
        F.count("*").alias("n_events"),
        F.countDistinct("image_id").alias("n_images"),
        F.countDistinct("user_id").alias("n_users"),
    )


def tag_cooccurrence(tag_events: DataFrame, tags_per_task: int = 2_000) -> DataFrame:
    """Unordered pairs of different tags carried by the same image, with the number of images.

    Events are first reduced to distinct (image_id, tag) carriers, so repeat
    submissions cost nothing, and the pairs of an image come from an
    equi-join of its carriers on image_id.  An image's pairs grow with the
    square of its distinct tags, so one image with very many tags would make
    one huge task from a small input (too small for AQE to call it skewed).
    Such images are split: an image with n > ``tags_per_task`` distinct tags
    gets s = ceil(n / tags_per_task) salts; its left-side carriers go to the
    salt of their tag's hash and its right-side carriers are copied to every
    salt, so each task pairs at most about ``tags_per_task`` tags with all
    of the image's tags.  Other images keep one salt and are not copied.
    """
    carriers = tag_events.filter(F.col("tag").isNotNull()).select("image_id", "tag").distinct()
    per_image = carriers.groupBy("image_id").agg(F.count("*").alias("n_tags"))
    salts = per_image.filter(F.col("n_tags") > tags_per_task).select(
        "image_id", F.ceil(F.col("n_tags") / tags_per_task).cast("int").alias("salts")
    )
    salted = carriers.join(salts, "image_id", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
    left = salted.select(
        "image_id", F.pmod(F.xxhash64("tag"), F.col("salts")).cast("int").alias("salt"), F.col("tag").alias("tag_a")
    )
    right = salted.select(
        "image_id", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.col("tag").alias("tag_b")
    )
    pairs = left.join(right, ["image_id", "salt"]).filter(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_images"))


def top_tagged_images(tag_events: DataFrame, k: int = TOP_IMAGES) -> DataFrame:
    """The k images with most submissions (ties: least image_id), ranked 1..k."""
    per_image = submissions(tag_events, ["image_id", "tag"]).groupBy("image_id").agg(
        F.count("*").alias("n"), F.countDistinct("tag").alias("n_tags")
    )
    top = per_image.orderBy(F.desc("n"), "image_id").limit(k)
    order = Window.orderBy(F.desc("n"), "image_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "image_id", "n", "n_tags")


def user_tag_activity(tag_events: DataFrame) -> DataFrame:
    """Per user: submissions (null tags included), images, distinct tags, first and last tagged_at."""
    subs = dedupe_tag_events(tag_events, ["user_id", "image_id", "tag", "tagged_at"])
    return subs.groupBy("user_id").agg(
        F.count("*").alias("n_events"),
        F.countDistinct("image_id").alias("n_images"),
        F.countDistinct("tag").alias("n_tags"),
        F.min("tagged_at").alias("first_at"),
        F.max("tagged_at").alias("last_at"),
    )


def utc_hour(ts) -> F.Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def hourly_tag_activity(tag_events: DataFrame) -> DataFrame:
    """Per UTC hour of tagged_at: submissions, users and images."""
    return (
        submissions(tag_events, ["user_id", "image_id", "tagged_at"])
        .withColumn("hour", utc_hour(F.col("tagged_at")))
        .groupBy("hour")
        .agg(
            F.count("*").alias("n_events"),
            F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("image_id").alias("n_images"),
        )
    )


def approx_taggers_per_image(tag_events: DataFrame) -> DataFrame:
    """Number of distinct users who tagged each image (rows with a non-null tag).

    Counted exactly, with a two-phase distinct aggregate: distinct
    (image_id, user_id) pairs are combined map-side and shuffled by the
    pair, so a hot image is spread over all tasks, then counted per image.
    A HyperLogLog sketch (``approx_count_distinct``) is not used: Spark's
    has no sparse mode, so images with few taggers would be off by more
    than one, and its fixed buffer per image and task outweighs the few
    pairs of the long tail of rarely tagged images.
    """
    return (
        tag_events.filter(F.col("tag").isNotNull())
        .select("image_id", "user_id")
        .distinct()
        .groupBy("image_id")
        .agg(F.count("*").alias("taggers"))
    )


def approx_heavy_tags(tag_events: DataFrame, phi: float = 0.01) -> DataFrame:
    """Tags making up at least ``phi`` of all submissions, with counts and shares.

    Per-tag counts are combined map-side, so the shuffle holds one row per
    tag and task; the total N is a scalar subquery.  The counts are exact,
    which is within any error bound of an estimate.
    """
    subs = submissions(tag_events, ["tag"])
    total = subs.select(F.count("*")).scalar()
    counts = subs.groupBy("tag").agg(F.count("*").alias("n")).withColumn("total", total)
    return counts.filter(F.col("n") >= F.lit(phi) * F.col("total")).select(
        "tag", "n", (F.col("n") / F.col("total")).alias("share")
    )


def approx_arrival_delay_quantiles(tag_events: DataFrame, levels=(0.5, 0.9, 0.99, 0.999),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of received_at - tagged_at in seconds, one row per level."""
    delays = dedupe_tag_events(tag_events, ["tagged_at", "received_at"]).select(
        ((F.unix_micros("received_at") - F.unix_micros("tagged_at")) / 1e6).alias("delay_s")
    )
    qs = delays.select(
        F.percentile_approx("delay_s", list(levels), accuracy).alias("v")
    )
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("q"), F.col("v").alias("delay_s")))
        .alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.delay_s").alias("delay_s"))


# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


@F.arrow_udf(T.StringType())
def _composed(text: pa.Array) -> pa.Array:
    """Lower case in Unicode normal form C, which Spark has no function for."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t.lower()) for t in text.to_pylist()], pa.string())


def folded_tag(tag) -> F.Column:
    """The word behind a spelling: no '#' in front, no outer or repeated white space, no case."""
    bare = F.regexp_replace(tag, rf"\A[{WHITE_SPACE}#]+|[{WHITE_SPACE}]+\z", "")
    return _composed(F.regexp_replace(bare, f"[{WHITE_SPACE}]+", " "))


def unify_tags(counts: DataFrame) -> DataFrame:
    """Map every verbatim tag of (image_id, tag, n) to the commonest spelling of its word.

    Of equally common spellings the lesser by UTF-8 bytes wins.  Spellings
    are counted before they are folded, so a frequent tag is one row.
    """
    spellings = counts.groupBy("tag").agg(F.sum("n").alias("n")).withColumn("word", folded_tag(F.col("tag")))
    chosen = spellings.groupBy("word").agg(F.min_by("tag", F.struct(-F.col("n"), "tag")).alias("unified_tag"))
    return spellings.join(chosen, "word").select("tag", "unified_tag", "n")
