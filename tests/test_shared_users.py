"""Recommendations from similar users against a comparison of all pairs of images."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from galette.operators import shared_users


def plain_recommendations(liked: np.ndarray, k: int) -> set:
    common = liked.T.astype(int) @ liked
    users = liked.sum(axis=0)
    found = set()
    for user, row in enumerate(liked):
        best = {}
        for image in np.flatnonzero(~row):
            near = [(-common[b, image] / (users[b] + users[image] - common[b, image]), b) for b in np.flatnonzero(row) if common[b, image] >= 2]
            if near:
                best[image] = min(near)
        order = sorted(best, key=lambda image: (best[image][0], image))[:k]
        found |= {(user, rank, f"{image:03d}", -best[image][0], f"{best[image][1]:03d}") for rank, image in enumerate(order, 1)}
    return found


def test_a_busy_user_costs_a_list_in_each_block(spark):
    favorites = spark.range(3000).select(F.lit(7).alias("user_id"), F.col("id").cast("int").alias("image"), F.lit(2).alias("users"))
    lists = shared_users.dealt_lists(favorites, 16).select(F.size("images").alias("n")).collect()
    assert [r.n for r in lists] == [3000] * 16


def test_slices_keep_the_entries_of_an_image_together():
    images, work = np.array([1, 1, 2, 3, 3, 3, 8]), np.full(7, shared_users.ROOM // 2)
    parts = [images[part].tolist() for part in shared_users._by_image(images, work)]
    assert parts == [[1, 1], [2, 3, 3, 3], [8]]
