"""Inputs and stores that do not behave: odd JSON, refused names, failing disks, broken URLs."""

from __future__ import annotations

import errno
import struct

import pytest
from pyspark.sql import functions as F

from galette.functions import records
from galette.operators import favorites, tags
from galette.sources import fetch, files


def test_only_a_whole_json_document_parses(spark):
    # Deliberately corrupted text, made up for this test.
    texts = {
        '{"tags":{"a":1}}': True, ' {"a":[1,2]}\n': True, '{"a":1} junk': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
        '{"a":1},"b":2': False, '{"a":1': False, "": False, '{"a":1,"a":2}': True,
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("doc", records.parse_document(F.col("text")))
    assert {r.text: r.ok for r in table.select("text", F.col("doc").isNotNull().alias("ok")).collect()} == texts
    last = table.filter("text like '%2}' and doc is not null").select(F.try_variant_get("doc", "$.a", "int")).collect()
    assert [r[0] for r in last] == [2]


def test_labels_that_differ_by_case_are_one_row(spark):
    fav = spark.createDataFrame([(1, "landscape"), (1, "Landscape"), (1, "portrait")], "user_id bigint, orientation string")
    assert sorted(map(tuple, favorites.orientation_share(fav).collect())) == [(1, "Landscape", 2, 66.7), (1, "Portrait", 1, 33.3)]


def test_a_failing_disk_fails_the_write(spark, tmp_path):
    table = spark.createDataFrame([("a.jpg", b"x"), ("n" * 300, b"y")], "file_name string, content binary")
    report = {r.file_name[:5]: r.written for r in files.write_files(table, str(tmp_path / "out")).collect()}
    assert report == {"a.jpg": True, "nnnnn": False}
    (tmp_path / "bad" / "a.jpg" / "inside").mkdir(parents=True)  # a folder stands where the file belongs
    with pytest.raises(Exception):
        files.write_files(table.limit(1), str(tmp_path / "bad")).collect()
    assert errno.ENOSPC not in files.REFUSED_NAMES


def test_an_invalid_url_is_reported(spark):
    row = fetch.http_fetch(spark.createDataFrame([("http://localhost/a b",)], "image_url string"), 1).first()
    assert row.status is None and row.fetch_error.startswith("InvalidURL")


def test_spellings_of_a_word_share_the_commonest(spark):
    rows = [("a", "Éclair", 3), ("b", "Éclair", 1), ("a", "# e\u0301clair ", 2), ("a", "\u3000éclair", 4), ("a", "", 1), ("a", " #", 1), ("a", "two\u00a0 words", 1), ("b", "Two words", 1)]
    got = {r.tag: (r.unified_tag, r.n) for r in tags.unify_tags(spark.createDataFrame(rows, "image_id string, tag string, n bigint")).collect()}
    best = min("Éclair", "\u3000éclair", key=lambda t: t.encode())
    assert got["Éclair"] == (best, 4) and got["# e\u0301clair "] == (best, 2) and got["\u3000éclair"] == (best, 4)
    assert got[""] == ("", 1) and got[" #"] == ("", 1) and got["two\u00a0 words"] == ("Two words", 1) == got["Two words"]
