"""Corpus jobs over a folder of Parquet tables; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.llm.decontamination import find_contamination
from galette.llm.embedding_neighbors import near_duplicate_vectors
from galette.llm.fill_in_middle import fill_in_middle, original_text
from galette.llm.line_passages import remove_repeated_passages
from galette.llm.mixing import mix_sources
from galette.llm.near_duplicates import near_duplicates
from galette.llm.personal_data import KINDS, find_personal_data
from galette.llm.quality import GradeModel, fit_grades, grade_documents, sample_ratings
from galette.llm.secrets import scan_versions
from galette.llm.token_alignment import align_tokens, load_tokenizers
from galette.llm.url_filter import filter_urls
from galette.llm.web_archives import read_archives, write_archives
from galette.session import scratch_dir

# (host, path, verdict) entries of the crawl's block and allow lists.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def quality_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> GradeModel:
    """Grades 0 to 2 from the labelled documents: one point for quality, one for not being toxic.

    The sample is drawn from ids alone; it is bounded and goes to the texts, which stay where they are.
    """
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    labels = _table(spark, tables_dir, "labels").dropDuplicates(["doc_id"])
    ratings = labels.select(F.col("doc_id").alias("id"), (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    chosen = sample_ratings(ratings.join(texts.select("id"), "id", "left_semi"), grades=3)
    return fit_grades(texts.join(F.broadcast(chosen), "id"), grades=3)


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely than not of the highest."""
    documents = _table(spark, tables_dir, "documents")
    graded = grade_documents(documents, quality_model(spark, tables_dir, documents))
    return graded.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("selected"))


def contaminated_documents_of(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that repeat test items; contaminated from one word in 20."""
    found = find_contamination(documents, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "spans",
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats test items."""
    return contaminated_documents_of(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the block and allow lists on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and their places."""
    versions = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, scratch_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")
    spans = F.concat_ws(",", F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))))
    return found.select(
        F.col("path").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = scratch_dir(spark, "web-archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 and more, grouped."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.98)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of lines that an earlier document holds."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def training_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture as large as the corpus, as even as four uses of a source allow."""
    mixture = mix_sources(_table(spark, tables_dir, "documents"), budget_share=1.0, max_repetition=4.0)
    return mixture.select("doc_id", "source", "epoch", "block", "weight", "place")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary lie on each other in every document."""
    found = align_tokens(_table(spark, tables_dir, "documents"), load_tokenizers())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_group_links")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the new text and of the text restored from it."""
    made = fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        sha256(F.col("text")).alias("output_sha256"), sha256(original_text()).alias("restored_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind of what is certain, and the places of everything found."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    certain = F.filter("findings", lambda f: f["certain"])
    count = lambda kind: F.size(F.filter(certain, lambda f: f["kind"] == kind)).cast("bigint")
    places = lambda spans: F.concat_ws(",", F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places(certain).cast("binary"), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"),
    )
