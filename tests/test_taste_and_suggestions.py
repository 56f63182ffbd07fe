"""Tastes against plain least squares and full scoring, and tag suggestions against all pairs of images."""

from __future__ import annotations

import numpy as np
import pytest
from galette.operators import taste_factors as tf


def cost(liked: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    fit = np.where(liked, tf.FAVORITE_WEIGHT, 1.0) * (liked - x @ y.T) ** 2
    return fit.sum() + tf.PENALTY * ((x**2).sum(1) @ liked.sum(1) + (y**2).sum(1) @ liked.sum(0))


def solved(liked: np.ndarray, other: np.ndarray) -> np.ndarray:
    weight = np.where(liked, tf.FAVORITE_WEIGHT, 1.0)
    return np.stack([
        np.linalg.solve((other.T * w) @ other + tf.PENALTY * row.sum() * np.eye(tf.FACTORS), (other.T * w) @ row)
        for row, w in zip(liked.astype(float), weight)
    ])


def plain_cost(liked: np.ndarray, seed: int) -> float:
    y = np.random.default_rng(seed).normal(size=(liked.shape[1], tf.FACTORS))
    for _ in range(tf.ROUNDS):
        x = solved(liked, y)
        y = solved(liked.T, x)
    return cost(liked, x, y)


def test_factors_cost_little_more_than_the_best_plain_run(spark, tmp_path):
    rng = np.random.default_rng(2)
    liked = rng.random((70, 3)) @ rng.random((3, 90)) > 1.1
    liked[np.arange(70), np.arange(70)] = liked[0] = True
    liked[1, 70:] = True
    pairs = [(int(u) + 10**12, f"image {i}") for u, i in zip(*np.nonzero(liked))]
    favorites = spark.createDataFrame(pairs, "user_id bigint, image_id string")
    users, images = tf.learn_factors(favorites, str(tmp_path))
    x = {r.user_id - 10**12: r.factors for r in users.collect()}
    y = {int(r.image_id.split()[1]): r.factors for r in images.collect()}
    got = cost(liked, np.array([x[u] for u in range(70)]), np.array([y[i] for i in range(90)]))
    assert got <= 1.05 * min(plain_cost(liked, seed) for seed in range(10))


@pytest.mark.parametrize("block", [7, 2048])
def test_best_fits_are_those_of_all_products(spark, tmp_path, block):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(30, 10)), rng.normal(size=(100, 10)) * rng.lognormal(size=(100, 1))
    liked = rng.random((30, 100)) < 0.2
    liked[0] = True
    liked[1, :96] = True
    table = lambda rows, key: spark.createDataFrame([(k, list(map(float, v))) for k, v in rows], f"{key}, factors array<double>")
    favorites = spark.createDataFrame([(int(u), f"{i:02d}") for u, i in zip(*np.nonzero(liked))], "user_id bigint, image_id string")
    found = tf.best_fits(table(enumerate(x), "user_id bigint"), table(((f"{i:02d}", v) for i, v in enumerate(y)), "image_id string"),
                         favorites, str(tmp_path), block=block).collect()
    got = {(r.user_id, r["rank"]): r.image_id for r in found}
    scores = np.where(liked, -np.inf, x @ y.T)
    want = {(u, n): f"{i:02d}" for u in range(30) for n, i in enumerate(np.argsort(-scores[u])[:10], 1) if not liked[u, i]}
    assert got == want


def test_numbers_have_no_gaps_and_follow_the_order(spark, tmp_path):
    rows = spark.range(1000).repartition(7).orderBy("id")
    assert all(r.id == r.number for r in tf.numbered(rows, str(tmp_path / "n")).collect())
