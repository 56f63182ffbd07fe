"""Small jobs on rows whose results are known."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from galette import schemas
from galette.operators import tags as tg

T0 = dt.datetime(2024, 1, 1)
CATALOG = "item string, item_label string, image_url string, country string, country_label string"


def outcomes(spark):
    rows = [("https://x/a%20b.jpg", None), ("https://x/c.png", "http_404"), ("https://x/d.png", "not_fetched"), ("https://x/e.tar.gz", None)]
    return spark.createDataFrame([(u, None if e else 200, None if e else b"x", e) for u, e in rows],
                                 "image_url string, status int, content binary, error string")


def test_quantiles_of_known_delays(spark):
    rows = [(i, 1, "a", "t", T0, T0 + dt.timedelta(seconds=i)) for i in range(1, 1001)] + [(1000, 1, "a", "t", T0, T0 + dt.timedelta(seconds=1000))] * 50
    found = tg.approx_arrival_delay_quantiles(spark.createDataFrame(rows, schemas.TAG_EVENTS)).collect()
    assert [(r.q, r.delay_s) for r in found] == [(0.5, 500.0), (0.9, 900.0), (0.99, 990.0), (0.999, 999.0)]
