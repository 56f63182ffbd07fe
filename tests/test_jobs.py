"""Whole jobs and file round trips on the test tables and on built rows."""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np

from galette import schemas
from galette.plans.common import write_table
from galette.sources import files as fw
from galette.sources import images as src
from galette.sources import sidecars as sc
from tests.images import png_bytes


def test_image_files_written_with_their_bytes(spark, tmp_path):
    payloads = {"a b.png": png_bytes(np.zeros((2, 2, 3), dtype=np.uint8)), "../escape.jpg": b"x", "..": b"y"}
    df = spark.createDataFrame([(n, c) for n, c in payloads.items()], "file_name string, content binary")
    folder = str(tmp_path / "images")
    report = {r.file_name: r for r in fw.write_files(df, folder, "images/").collect()}
    assert report["a b.png"].written and report["a b.png"].length == len(payloads["a b.png"])
    assert report["a b.png"].sha256 == hashlib.sha256(payloads["a b.png"]).hexdigest()
    assert not report["../escape.jpg"].written and report["../escape.jpg"].sha256 is None
    assert not report[".."].written
    assert os.listdir(folder) == ["a b.png"]
    assert not os.path.exists(tmp_path / "escape.jpg")
    # The written folder reads back as the same files.
    back = src.folder_files(src.read_image_folder(spark, folder), with_content=True).collect()
    assert [(r.file_name, bytes(r.content)) for r in back] == [("a b.png", payloads["a b.png"])]


def test_import_quarantines_corrupt_sidecars(spark, tmp_path):
    # Corrupt sidecar texts made up for the test.
    rows = [("datas/a.json", '{"tags": {"x": 1}}'), ("datas/b.json", "{broken"), ("datas/c.json", "[]")]
    side = spark.createDataFrame(rows, schemas.SIDECARS)
    out = str(tmp_path / "import")
    write_table(sc.corrupt_sidecars(side), f"{out}/corrupt")
    corrupt = {r.path: r.text for r in spark.read.parquet(f"{out}/corrupt").collect()}
    assert corrupt == {"datas/b.json": "{broken", "datas/c.json": "[]"}


def test_a_name_the_file_system_refuses_is_reported(spark, tmp_path):
    df = spark.createDataFrame([("x" * 300 + ".png", b"abc"), ("ok.png", b"abc")], "file_name string, content binary")
    report = {r.file_name: r.written for r in fw.write_files(df, str(tmp_path / "out")).collect()}
    assert report == {"x" * 300 + ".png": False, "ok.png": True}
