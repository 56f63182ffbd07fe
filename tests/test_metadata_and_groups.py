"""Image metadata, size classes, colour groups and the evaluation of recommendations, on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from galette.operators import color_groups

DAY = dt.datetime(2024, 1, 1)


def test_groups_of_few_colors_are_exact(spark, tmp_path):
    colors = [f"#{v:02x}{255 - v:02x}10" for v in range(0, 240, 30)]
    rows = [(f"i{n}", [colors[n % len(colors)]]) for n in range(60)] + [("none", []), ("bad", ["#fff"]), ("null", None)]
    records = spark.createDataFrame(rows, "image_id string, dominant_colors array<string>")
    points = color_groups.mean_colors(records)
    groups = color_groups.assign_groups(points, color_groups.fit_groups(color_groups.distinct_points(points)))
    joined = groups.join(points.toDF("image_id", "r0", "g0", "b0"), "image_id").collect()
    assert len(joined) == 60
    assert all(abs(r.r - r.r0) + abs(r.g - r.g0) + abs(r.b - r.b0) < 1e-6 for r in joined)
    assert color_groups.fit_groups(color_groups.distinct_points(points.limit(0))) is None
