"""Properties: results do not depend on partitioning or row order; decoding agrees with Python's."""

from __future__ import annotations

import random
import urllib.parse

from pyspark.sql import functions as F

from galette.functions import paths
from galette.operators import favorites as fv
from galette.operators import tags as tg
from galette.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tag_counts_do_not_depend_on_partitioning(spark, odd_dir):
    events = read_table(spark, odd_dir, "tag_events")
    one = tg.count_tag_events(events.coalesce(1))
    many = tg.count_tag_events(events.repartition(7, "event_id").orderBy(F.rand(3)))
    assert _rows(one) == _rows(many)


def test_favourites_do_not_depend_on_row_order(spark, odd_dir):
    selections = read_table(spark, odd_dir, "selections")
    assert _rows(fv.select_favorites(selections)) == _rows(
        fv.select_favorites(selections.repartition(5).orderBy(F.rand(1)))
    )


def test_percent_decoding_matches_python_unquote(spark):
    rng = random.Random(5)
    pieces = ["a", "Z", "0", ".", " ", "+", "%", "%2", "%zz", "%25", "%2B", "%20", "é", "_", "%C3%A9", "%E2%82%AC", "/"]
    samples = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.d for r in df.select("s", paths.percent_decode(F.col("s")).alias("d")).collect()}
    for s in samples:
        assert got[s] == urllib.parse.unquote(s), s
