"""Streaming jobs over a folder of arriving files, with a restart in the middle.

Each test writes built rows as several files, runs the job over the first
files, adds the rest and runs it again from the same checkpoint: the final
table must equal the batch result over all rows.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from galette import schemas
from galette.operators import favorites as fv
from galette.streaming import favorites as sfav
from galette.streaming import images as simg
from galette.streaming import trends
from tests.images import png_bytes, tiff_exif

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def _write_files(spark, rows, schema, folder, start, chunks):
    """Write ``rows`` as ``chunks`` files named in arrival order, numbered from ``start``."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(np.array_split(np.arange(len(rows)), chunks)):
        sub = [rows[j] for j in part]
        tmp = os.path.join(folder, f"_tmp{start + i}")
        spark.createDataFrame(sub, schema).coalesce(1).write.parquet(tmp)
        (name,) = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
        dst = os.path.join(folder, f"arrival-{start + i:04d}.parquet")
        os.rename(os.path.join(tmp, name), dst)
        os.utime(dst, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _tag_rows():
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        tagged = T0 + dt.timedelta(minutes=int(i * 7))
        late = dt.timedelta(hours=5) if i % 37 == 0 else dt.timedelta(seconds=2)
        tag = [None, "", "Cake", "cake", "cake ", "crème"][int(rng.integers(0, 6))]
        image = "hot" if i % 3 == 0 else f"img{int(rng.integers(0, 20))}"
        rows.append((1000 + i, int(rng.integers(1, 9)), image, tag, tagged, tagged + late))
    rows += rows[::25]  # repeated deliveries
    rows.sort(key=lambda r: r[5])
    return rows


def _as_counts(df):
    return sorted((r.image_id, r.tag, r.n) for r in df.collect())


@pytest.mark.parametrize("compact_after", [None, 2])
def test_trending_tags_survive_a_restart(spark, tmp_path, compact_after):
    rows = _tag_rows()
    rows.append((1, 1, "old", "old", T0 - dt.timedelta(days=70), rows[-1][5]))  # arrives last
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    opts = {"max_files_per_trigger": 1, "compact_after": compact_after}
    _write_files(spark, rows[:150], schemas.TAG_EVENTS, src, 0, 2)
    trends.run_stream_trending_tags(spark, src, out, ckpt, **opts)
    _write_files(spark, rows[150:], schemas.TAG_EVENTS, src, 2, 2)
    got = {r.tag: (r.score, r.last_at) for r in trends.run_stream_trending_tags(spark, src, out, ckpt, **opts).collect()}
    single = {(r[0], r[3], r[4]) for r in rows if r[3] is not None}
    newest = max(at for _, _, at in single)
    want = {}
    for _, tag, at in single:
        want.setdefault(tag, []).append(at)
    assert set(got) == set(want)
    for tag, times in want.items():
        assert got[tag][0] == pytest.approx(sum(0.5 ** ((newest - at) / dt.timedelta(days=7)) for at in times))
        assert got[tag][1] == max(times)
    best = spark.read.parquet(f"{out}/trending").filter("batch_id = 3").orderBy("score").collect()
    assert [r.tag for r in best] == sorted(want, key=lambda tag: got[tag][0])[-10:]


@pytest.mark.parametrize("compact_after", [None, 1])
def test_favourites_stream_ignores_older_submissions(spark, tmp_path, compact_after):
    t = [T0 + dt.timedelta(minutes=m) for m in range(6)]
    rows = [
        (1, "a", True, t[3]), (1, "a", False, t[1]),      # the older untick arrives later
        (1, "b", True, t[1]), (1, "b", False, t[4]),
        (2, "a", None, t[5]), (2, "a", True, t[2]),
        (2, "c", False, t[2]), (2, "c", True, t[2]),
        (3, "d", True, t[0]), (3, "d", True, t[0]),
    ]
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    opts = {"max_files_per_trigger": 1, "compact_after": compact_after}
    _write_files(spark, rows[:1] + rows[2:5], schemas.SELECTIONS, src, 0, 2)
    sfav.run_stream_favorites(spark, src, out, ckpt, **opts)
    _write_files(spark, rows[1:2] + rows[5:], schemas.SELECTIONS, src, 2, 3)
    streamed = {(r.user_id, r.image_id) for r in sfav.run_stream_favorites(spark, src, out, ckpt, **opts).collect()}
    batch = {(r.user_id, r.image_id) for r in fv.select_favorites(spark.createDataFrame(rows, schemas.SELECTIONS)).collect()}
    assert streamed == batch == {(1, "a"), (2, "c"), (3, "d")}


def test_new_image_annotations_once_per_file(spark, tmp_path):
    exif = tiff_exif({0x0110: "Acme X1", 0x0112: 1})
    files = [
        (f"images/f{i}.png", T0 + dt.timedelta(minutes=i), 0,
         png_bytes(np.zeros((2 + i % 2, 3, 3), dtype=np.uint8), exif=exif if i % 2 else None))
        for i in range(6)
    ] + [("images/readme.txt", T0, 0, b"text")]
    files = [(p, m, len(c), c) for p, m, _, c in files]
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_files(spark, files[:3], schemas.IMAGE_FILES, src, 0, 2)
    simg.run_stream_new_image_annotations(spark, src, out, ckpt, max_files_per_trigger=1)
    _write_files(spark, files[3:], schemas.IMAGE_FILES, src, 2, 2)
    rows = simg.run_stream_new_image_annotations(spark, src, out, ckpt, max_files_per_trigger=1).collect()
    assert sorted(r.file_name for r in rows) == [f"f{i}.png" for i in range(6)]
    by_name = {r.file_name: r for r in rows}
    assert by_name["f1.png"].exif == {"Image Model": "Acme X1", "Image Orientation": "1"}
    assert by_name["f0.png"].exif == {} and by_name["f0.png"].orientation == "landscape"
    assert by_name["f1.png"].orientation == "square"
