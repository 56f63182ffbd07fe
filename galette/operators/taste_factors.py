"""Learn the tastes behind favourites as factors of users and images, and find the images that fit best.

A user likes an image as much as the product of their factors says.  The best
images of a user are found without scoring all of them: images stand in blocks
by the length of their factors, longest first, and a product is never greater
than the product of the two lengths.  So a user visits only the blocks that can
still beat the images found in the first one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTORS = 10
# A favourite counts as much as so many other pairs of a user and an image.
FAVORITE_WEIGHT = 41.0
PENALTY = 0.1
ROUNDS = 20
K_IMAGES = 10
# Images of a block, and about as many users, meet in one task.
BLOCK = 2048


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path``, with their place in the table's order as ``number``, from 0.

    The rows of each partition are counted, so no task sees the whole table.
    """
    rows.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the table.
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "part").select(*rows.columns, number.cast("int").alias("number"))


def learn_factors(favorites: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Factors of every user (user_id, factors) and image (image_id, factors) among favourites (user_id, image_id).

    Weighted alternating least squares over all pairs of a user and an image.
    ``path`` is a folder for the numbers of users and images; there can be
    2 ** 31 of each.
    """
    spark = favorites.sparkSession
    if favorites.isEmpty():
        return tuple(spark.createDataFrame([], f"{key}, factors array<double>") for key in ("user_id bigint", "image_id string"))
    users = numbered(favorites.select("user_id").distinct(), f"{path}/users").withColumnRenamed("number", "user")
    images = numbered(favorites.select("image_id").distinct(), f"{path}/images").withColumnRenamed("number", "item")
    liked = favorites.join(users, "user_id").join(images, "image_id").select("user", "item", F.lit(1.0).alias("rating"))
    model = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=PENALTY, implicitPrefs=True, alpha=FAVORITE_WEIGHT - 1, seed=0).fit(liked)
    factors = F.col("features").cast("array<double>").alias("factors")
    return (
        users.join(model.userFactors.withColumnRenamed("id", "user"), "user").select("user_id", factors),
        images.join(model.itemFactors.withColumnRenamed("id", "item"), "item").select("image_id", factors),
    )


def _best_of_block(users: pd.DataFrame, images: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best images of a block for each user; ``owned`` are favourites by their number."""
    numbers = images["number"].to_numpy()
    scores = np.stack(users["factors"]) @ np.stack(images["factors"]).T
    for row, owned in enumerate(users["owned"]):
        if owned is not None:
            scores[row, np.isin(numbers, owned)] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({
        "user_id": np.repeat(users["user_id"].to_numpy(), best.shape[1]),
        "image_id": images["image_id"].to_numpy()[best.ravel()],
        "score": np.take_along_axis(scores, best, axis=1).ravel(),
    })
    return found[np.isfinite(found["score"])]


def best_fits(users: DataFrame, images: DataFrame, favorites: DataFrame, path: str, k: int = K_IMAGES, block: int = BLOCK) -> DataFrame:
    """Each user's ``k`` images with the greatest products that are no favourites: user_id, rank, image_id, score.

    ``users`` and ``images`` are tables of factors; ``path`` is a folder for intermediate tables.
    """
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    images = images.withColumn("length", length).orderBy(F.desc("length"), "image_id")
    images = numbered(images, f"{path}/images_by_length").withColumn("block", F.floor(F.col("number") / block).cast("int"))
    owned = favorites.join(images, "image_id").groupBy("user_id", "block").agg(F.collect_list("number").alias("owned"))
    parts = F.lit(users.count() // block + 1)
    users = users.withColumn("part", F.pmod(F.xxhash64("user_id"), parts))

    def visited(asked: DataFrame) -> DataFrame:
        asked = asked.select("user_id", "factors", "part", "block").join(owned, ["user_id", "block"], "left")
        held = asked.select("part", "block").distinct().join(images, "block")
        held = held.select(F.col("part").alias("for_part"), F.col("block").alias("for_block"), "image_id", "number", "factors")
        return asked.groupBy("part", "block").cogroup(held.groupBy("for_part", "for_block")).applyInPandas(
            lambda u, i: _best_of_block(u, i, k), "user_id bigint, image_id string, score double"
        )

    visited(users.withColumn("block", F.lit(0))).write.mode("overwrite").parquet(f"{path}/first_fits")
    first = users.sparkSession.read.parquet(f"{path}/first_fits")
    # The k-th best so far; with fewer, every image is still wanted.
    to_beat = first.groupBy("user_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("to_beat"))
    # One number per block.
    longest = images.filter("block > 0").groupBy("block").agg(F.max("length").alias("length"))
    longest = longest.agg(F.sort_array(F.collect_list("length"), asc=False).alias("longest"))
    reach = F.size(F.filter("longest", lambda x: F.col("to_beat").isNull() | (x * F.col("length") >= F.col("to_beat"))))
    later = users.join(to_beat, "user_id", "left").withColumn("length", length).join(F.broadcast(longest)).withColumn("reach", reach)
    later = later.filter("reach > 0").withColumn("block", F.explode(F.sequence(F.lit(1), F.col("reach"))))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "image_id"))
    return first.unionByName(visited(later)).withColumn("rank", rank).filter(F.col("rank") <= k).select("user_id", "rank", "image_id", "score")
