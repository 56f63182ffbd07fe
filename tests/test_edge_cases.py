"""Edge cases of the operators on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from galette import schemas
from galette.functions import paths
from galette.operators import favorites as fv
from galette.operators import reports as rp
from galette.operators import tags as tg
from galette.sources import bindings as bd
from galette.sources import files as fw
from galette.sources import images as src
from galette.sources import sidecars as sc

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def sidecars_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SIDECARS)


def files_df(spark, named_contents):
    rows = [(f"images/{n}", T0, len(c), c) for n, c in named_contents]
    return spark.createDataFrame(rows, schemas.IMAGE_FILES)


def test_image_extension_filter(spark):
    files = files_df(spark, [("a.PNG", b""), ("b.jpeg", b""), ("c.gif", b""), ("d.JpG", b""), ("e", b"")])
    names = {r.file_name for r in src.filter_image_files(files).collect()}
    assert names == {"a.PNG", "b.jpeg", "d.JpG"}


def test_sidecar_parsing_and_tag_normalisation(spark):
    # Broken, empty and non-object texts are made up for the test.
    side = sidecars_df(spark, [
        ("datas/a.json", '{"tags": ["a", "b", "a"]}'),
        ("datas/b.json", '{"tags": {"Cake": 2, "cake": 0, "": 1}}'),
        ("datas/c.json", '{"metadata": {"originCountry": "France "}}'),
        ("datas/d.json", "null"),
        ("datas/e.json", "[]"),
        ("datas/f.json", ""),
        ("datas/g.json", '{"exif": {"Image Model"'),
        ("datas/h.JSON", "{}"),
        ("datas/readme.txt", "not a sidecar"),
    ])
    recs = {r.image_id: r for r in sc.read_sidecars(side).collect()}
    assert set(recs) == {"a", "b", "c"}
    assert recs["a"].tags == {"a": 0, "b": 0}
    assert recs["b"].tags == {"Cake": 2, "cake": 0, "": 1}
    assert recs["c"].tags == {} and recs["c"].exif == {} and recs["c"].origin_country == "France "
    status = {r.image_id: r.status for r in sc.import_sidecars(side).collect()}
    assert status == {"a": "ok", "b": "ok", "c": "ok", "d": "corrupt", "e": "corrupt", "f": "corrupt", "g": "corrupt"}


def test_tolerant_read_marks_missing_and_corrupt(spark):
    files = files_df(spark, [("a.png", b""), ("b.png", b""), ("c.png", b"")])
    # The broken sidecar text is made up for the test.
    side = sidecars_df(spark, [("datas/a.json", '{"tags": {"x": 1}}'), ("datas/b.json", "{broken")])
    rows = {r.image_id: r for r in sc.read_sidecars_tolerant(src.image_extension_files(files), side).collect()}
    assert (rows["a"].status, rows["a"].tags) == ("ok", {"x": 1})
    assert (rows["b"].status, rows["b"].raw, rows["b"].tags) == ("corrupt", "{broken", {})
    assert (rows["c"].status, rows["c"].raw, rows["c"].exif) == ("missing", None, {})


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, u, img_, tag, T0, T0) for i, u, img_, tag in rows], schemas.TAG_EVENTS
    )


def test_tags_are_verbatim_and_repeats_count_once(spark):
    events = _events(spark, [(1, 7, "i", "Cake"), (2, 7, "i", "cake"), (3, 7, "i", ""), (3, 7, "i", ""),
                             (4, 7, "i", None), (5, 8, "i", "cake")])
    counts = {(r.image_id, r.tag): r.n for r in tg.count_tag_events(events).collect()}
    assert counts == {("i", "Cake"): 1, ("i", "cake"): 2, ("i", ""): 1}


def test_tag_batch_upsert_and_tags_only_records(spark):
    side = sidecars_df(spark, [
        ("datas/a.json", '{"tags": ["a", "b", "a"], "metadata": {"originCountry": "X"}}'),
        ("datas/b.json", "{corrupt"),  # corrupt text made up for the test
        ("datas/quiet.json", '{"tags": {"z": 1}}'),
    ])
    events = _events(spark, [(1, 1, "a", "a"), (2, 1, "b", "a"), (3, 1, "c", "a")])
    docs = sc.sidecar_documents(side)
    out = {r.image_id: r for r in tg.apply_tag_batch(tg.count_tag_events(events), docs).collect()}
    assert (out["a"].status, out["a"].tags, out["a"].origin_country) == ("ok", {"a": 1, "b": 0}, "X")
    assert (out["b"].status, out["b"].tags) == ("corrupt", {"a": 1})
    assert (out["c"].status, out["c"].tags, out["c"].exif) == ("missing", {"a": 1}, None)
    assert out["quiet"].tags == {"z": 1}


def test_two_disjoint_batches_equal_their_union(spark):
    side = sidecars_df(spark, [("datas/a.json", '{"tags": {"a": 2}}')])
    first = _events(spark, [(1, 1, "a", "a"), (2, 1, "a", "b")])
    second = _events(spark, [(3, 2, "a", "a"), (4, 2, "n", "c")])
    recs = sc.read_sidecars(side)
    once = tg.apply_tag_counts(tg.count_tag_events(first.unionByName(second)), recs)
    step = tg.apply_tag_counts(tg.count_tag_events(first), recs).select("image_id", "tags")
    stepped = step.unionByName(recs.join(step, "image_id", "left_anti").select("image_id", "tags"))
    twice = tg.apply_tag_counts(tg.count_tag_events(second), stepped)
    merged = {r.image_id: r.tags for r in twice.collect()}
    assert {r.image_id: r.tags for r in once.collect()}["a"] == merged["a"] == {"a": 4, "b": 1}


def _selections(spark, rows):
    return spark.createDataFrame(rows, schemas.SELECTIONS)


def test_latest_checkbox_state_wins(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    sel = _selections(spark, [
        (1, "x", True, t1), (1, "x", False, t2),          # unticked later
        (1, "y", False, t1), (1, "y", True, t2),          # ticked later
        (1, "z", None, t2), (1, "z", True, t1),           # null means not ticked
        (1, "w", False, t2), (1, "w", True, t2),          # a tick at the latest time counts
        (2, "y", True, t1), (2, "y", True, t1),           # repeats change nothing
    ])
    assert {(r.user_id, r.image_id) for r in fv.select_favorites(sel).collect()} == {(1, "y"), (1, "w"), (2, "y")}


def test_orientation_share_rounds_halves_to_even(spark):
    rows = [(1, f"i{i}", "landscape") for i in range(15)] + [(1, "p", "portrait")]
    fav = spark.createDataFrame(rows, "user_id long, image_id string, orientation string")
    share = {r.label: (r.n, r.pct) for r in fv.orientation_share(fav).collect()}
    assert share == {"Portrait": (1, 6.2), "Landscape": (15, 93.8)}


def test_favourite_tags_count_carriers_and_top_k_breaks_ties_by_key(spark):
    fav = spark.createDataFrame(
        [(1, "i", {"a": 9}), (1, "j", {"a": 1, "b": 0})], "user_id long, image_id string, tags map<string,bigint>"
    )
    assert {(r.tag, r.n) for r in fv.tag_counts(fav).collect()} == {("a", 2), ("b", 1)}
    counts = spark.createDataFrame([(1, t, 5) for t in "dcba"], "user_id long, tag string, n long")
    assert [r.tag for r in fv.top_k(counts, "tag").orderBy("rank").collect()] == ["a", "b", "c"]


def test_camera_models_drop_missing_and_empty(spark):
    side = sidecars_df(spark, [
        ("datas/a.json", '{"exif": {}}'), ("datas/b.json", '{"exif": {"Image Model": ""}}'),
        ("datas/c.json", '{"exif": {"Image Model": "X"}}'), ("datas/d.json", '{"exif": {"Image Model": "X "}}'),
    ])
    assert {(r.image_id, r.model) for r in rp.camera_models(sc.read_sidecars(side)).collect()} == {("c", "X"), ("d", "X ")}


def test_palette_parsing_and_single_colour_histogram(spark):
    side = sidecars_df(spark, [("datas/a.json", '{"metadata": {"dominant_colors": ["#0080ff", "#fff", "zz"]}}')])
    recs = sc.read_sidecars(side)
    assert [(r.pos, r.r, r.g, r.b) for r in rp.palette_rgb(recs).collect()] == [(0, 0, 128, 255)]
    hist = {r.bin: r.n for r in rp.color_histogram(recs).collect()}
    assert hist == {0: 1, 50: 1, 99: 1}


def test_histogram_counts_sum_to_three_per_colour(spark):
    side = sidecars_df(spark, [
        ("datas/a.json", '{"metadata": {"dominant_colors": ["#010203", "#ABCDEF", "#abcdef", "#ffffff"]}}'),
        ("datas/b.json", '{"metadata": {"dominant_colors": ["#010203"]}}'),
    ])
    hist = rp.color_histogram(sc.read_sidecars(side)).collect()
    assert sum(r.n for r in hist) == 3 * 5
    assert {r.color for r in hist} == {"#010203", "#abcdef", "#ffffff"}


def test_saved_results_bindings(spark):
    body = ('{"results": {"bindings": [{"image": {"type": "uri", "value": "https://x/a.jpg"}}, '
            '{"image": {"value": "https://x/a.jpg"}, "countryLabel": {"value": "F"}}]}}')
    results = spark.createDataFrame(
        # The truncated document is made up for the test.
        [(1, T0, body), (2, T0, "{truncated"), (3, T0, '{"results": {}}')], schemas.QUERY_RESULTS
    )
    rows = bd.read_bindings(results).orderBy("pos").collect()
    assert [(r.result_id, r.pos, r.image_url, r.country_label) for r in rows] == [
        (1, 0, "https://x/a.jpg", None), (1, 1, "https://x/a.jpg", "F")]
    assert [r.result_id for r in bd.unparsable_results(results).collect()] == [2]
    (latest,) = bd.latest_record_per_image(bd.read_bindings(results)).collect()
    assert (latest.image_id, latest.origin_country, latest.seq_pos) == ("a", "F", 1)


def test_the_greater_url_gives_a_shared_file_name_its_content(spark, tmp_path):
    cols = "image_url string, file_name string, content binary"
    rows = [("https://a/x.png", "x.png", b"old"), ("https://b/x.png", "x.png", b"new"), ("https://a/y.png", "y.png", b"")]
    report = fw.write_images(spark.createDataFrame(rows, cols), str(tmp_path / "images")).collect()
    assert sorted((r.file_name, r.length, r.written) for r in report) == [("x.png", 3, True), ("y.png", 0, True)]
    assert (tmp_path / "images" / "x.png").read_bytes() == b"new"


def test_safe_names(spark):
    df = spark.createDataFrame([(n,) for n in ["a.jpg", "../a", "a\\b", ".", "..", "..."]], "n string")
    out = {r.n: r.s for r in df.select("n", paths.is_safe_name(F.col("n")).alias("s")).collect()}
    assert out == {"a.jpg": True, "../a": False, "a\\b": False, ".": False, "..": False, "...": True}


def test_cooccurrence_is_the_same_with_split_hot_images(spark):
    rows = [(i, 1, "hot", f"t{i % 23}") for i in range(200)]
    rows += [(1000 + i, 2, f"img{i % 5}", f"t{i % 7}") for i in range(60)]
    rows += [(2000, 3, "hot", None), (2001, 3, "img1", "")]
    events = _events(spark, rows)
    split = {(r.tag_a, r.tag_b): r.n_images for r in tg.tag_cooccurrence(events, tags_per_task=4).collect()}
    whole = {(r.tag_a, r.tag_b): r.n_images for r in tg.tag_cooccurrence(events, tags_per_task=10_000).collect()}
    carriers = {}
    for _, _, image, tag in rows:
        if tag is not None:
            carriers.setdefault(image, set()).add(tag)
    brute = {}
    for tags in carriers.values():
        for a in tags:
            for b in tags:
                if a < b:
                    brute[(a, b)] = brute.get((a, b), 0) + 1
    assert split == whole == brute


def test_colour_names_of_a_palette(spark):
    side = sidecars_df(spark, [("datas/a.json", '{"metadata": {"dominant_colors": ["#fe0101", "#010101", "#7f7f7f", "#F00000"]}}')])
    tags = {(r.tag, r.n) for r in rp.color_name_tags(sc.read_sidecars(side)).collect()}
    assert tags == {("red", 2), ("black", 1), ("gray", 1)}
