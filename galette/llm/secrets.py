"""Secret scans over every version of every file, each distinct content only once.

Contents are addressed by their SHA-256.  A ledger remembers which content was
scanned by which version of which rule; only pairs not in it are scanned, and
findings are joined back to all places that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    # A longest run of hexadecimal digits, so the least length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{32,}"),
]

FINDINGS = "blob string, rule string, kind string, start bigint, end bigint"
SCANS = "blob string, rule string"


def _matches(rule: Rule):
    """(rule, kind, number, gap, length, secret length) of all matches, from the text between them."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, F.length)
    found = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("secret"),
    )
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"), i.alias("number"), m["gap"].alias("gap"),
        m["size"].alias("size"), (m["secret"] >= rule.least).alias("long_enough")))
    due = F.array_contains("rules", rule.key) & text.rlike(rule.pattern)
    return F.when(due, rows)


def scan_blobs(blobs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Findings in (blob, text, rules) rows, ``rules`` being the keys of the rules to apply.

    start and end count code points, end exclusive.
    """
    matches = F.flatten(F.filter(F.array(*[_matches(rule) for rule in rules]), lambda m: m.isNotNull()))
    rows = blobs.select("blob", F.explode(matches).alias("m")).select("blob", "m.*").filter("size is not null")
    so_far = Window.partitionBy("blob", "rule").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return rows.withColumn("end", end).filter("long_enough").select(
        "blob", "rule", "kind", (F.col("end") - F.col("size")).alias("start"), "end"
    )


def _ledger(spark, path: str, schema: str) -> DataFrame:
    """A table of the ledger; empty before the first scan."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_versions(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """Scan texts (path, text), any number of versions per path, and update the ledger folder.

    Returns one row per input row: path, blob and findings, an array of (start,
    order, kind, end) sorted by start and then by the order of the rules; empty
    when there are none.  A null text is empty.  Findings are written before
    the scans they belong to, so an interrupted run is repeated, not lost.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
    places = texts.select("path", "blob").checkpoint()

    keys = F.explode(F.array(*[F.lit(rule.key) for rule in rules])).alias("rule")
    unseen = (
        places.groupBy("blob").agg(F.min(F.struct("path")).alias("holder")).select("blob", "holder", keys)
        .join(_ledger(spark, f"{ledger}/scans", SCANS), ["blob", "rule"], "left_anti")
        .groupBy("blob", "holder").agg(F.collect_set("rule").alias("rules")).checkpoint()
    )
    # Joined on path and content, so a content held by many paths does not meet in one task.
    due = unseen.withColumnRenamed("blob", "due").hint("shuffle_hash")
    blobs = texts.join(due, (F.col("blob") == F.col("due")) & F.struct("path").eqNullSafe(F.col("holder")))
    scan_blobs(blobs.select("blob", "text", "rules"), rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.explode("rules").alias("rule")).write.mode("append").parquet(f"{ledger}/scans")

    order = reduce(lambda done, r: done.when(F.col("rule") == r[1].key, r[0]), enumerate(rules), F.when(F.lit(False), -1))
    found = (
        _ledger(spark, f"{ledger}/findings", FINDINGS).withColumn("order", order).filter("order is not null").distinct()
        .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("findings"))
    )
    none = F.expr("cast(array() as array<struct<start:bigint,order:int,kind:string,end:bigint>>)")
    return places.join(found, "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))
