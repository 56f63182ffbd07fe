"""From raw documents to a training mixture: five stages, each written before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.llm.line_passages import remove_repeated_passages
from galette.llm.mixing import mix_sources
from galette.llm.near_duplicates import near_duplicates
from galette.llm.quality import grade_documents
from galette.llm.queries import contaminated_documents_of, quality_model
from galette.session import scratch_dir


# Texts handed to a Python worker at a time, which bounds what it holds.
BATCH_BYTES = 8 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not junk or toxic."""
    graded = grade_documents(docs, quality_model(spark, sf_dir, docs))
    return graded.filter("top_probability >= 0.5").select(*docs.columns)


@in_small_batches
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, and documents of which nothing else is left."""
    cleaned = remove_repeated_passages(docs).filter("removed_lines = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of it."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"))
    # Rows without an id are documents of their own.
    own = F.when(F.col("row.doc_id").isNull(), F.monotonically_increasing_id())
    left = left.select("row", "row.doc_id", "row.text", own.alias("own")).dropDuplicates(["doc_id", "text", "own"])
    return left.select("row.*").select(*docs.columns)


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which one word in 20 or more repeats test items."""
    # An id may stand on several texts, of which only some repeat test items.
    key = F.xxhash64("doc_id", "text")
    found = contaminated_documents_of(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dropped = found.filter("contaminated").select(F.col("doc_id").alias("key")).distinct()
    return docs.join(dropped, key == dropped["key"], "left_anti").select(*docs.columns)


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture of what is left, one row per use of a document."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
