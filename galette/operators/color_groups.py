"""Group images of similar colouring with k-means over their mean palette colours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.operators.reports import palette_rgb

N_GROUPS = 8
N_STARTS = 10


def mean_colors(records_df: DataFrame) -> DataFrame:
    """Per image with a valid stored colour, the mean of its palette (repeats included)."""
    return palette_rgb(records_df).groupBy("image_id").agg(*[F.avg(c).alias(c) for c in ("r", "g", "b")])


def distinct_points(points: DataFrame) -> DataFrame:
    """Distinct colour points with the number of images at each, in a fixed order for repeatable starts."""
    return points.groupBy("r", "g", "b").agg(F.count("*").cast("double").alias("images")).orderBy("r", "g", "b")


def fit_groups(distinct: DataFrame, k: int = N_GROUPS, starts: int = N_STARTS) -> KMeansModel | None:
    """The cheapest of several k-means runs; None without points.

    ``distinct`` is the written table of ``distinct_points``.
    """
    if distinct.isEmpty():
        return None
    distinct = distinct.select("images", array_to_vector(F.array("r", "g", "b")).alias("features")).persist()
    runs = [
        KMeans(k=k, seed=seed, initSteps=5, maxIter=100, tol=1e-6, weightCol="images").fit(distinct)
        for seed in range(starts)
    ]
    distinct.unpersist()
    return min(runs, key=lambda model: model.summary.trainingCost)


def assign_groups(points: DataFrame, model: KMeansModel) -> DataFrame:
    """Each image's group, with the mean colour of the images in it."""
    featured = points.withColumn("features", array_to_vector(F.array("r", "g", "b")))
    placed = model.transform(featured).select("image_id", F.col("prediction").alias("group_id"), "r", "g", "b")
    means = placed.groupBy("group_id").agg(*[F.avg(c).alias(c) for c in ("r", "g", "b")])
    return placed.select("image_id", "group_id").join(means, "group_id").select("image_id", "group_id", "r", "g", "b")
