"""Model job: tastes learnt from favourites, with recommendations and their foresight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galette.operators import taste_factors as tf
from galette.operators.favorites import select_favorites
from galette.operators.recommend import earlier_selections, foresight
from galette.plans.common import job_output, run_cli, table, write_table


def _learnt(favorites: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Factors of users and images, and recommendations, each written as a table."""
    users, images = tf.learn_factors(favorites, f"{out_dir}/numbers")
    users, images = write_table(users, f"{out_dir}/user_factors"), write_table(images, f"{out_dir}/image_factors")
    return users, images, write_table(tf.best_fits(users, images, favorites, out_dir), f"{out_dir}/recommendations")


def run_recommend_by_taste(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Job: factors of every user and image, and the images that fit each user best.

    Outputs: favorites, user_factors, image_factors, recommendations, tastes
    (all in one table) and measures: how many favourites of the last 60 days
    a model of the earlier selections foresees.
    """
    selections = table(spark, tables_dir, "selections")
    favorites = write_table(select_favorites(selections), f"{out_dir}/favorites")
    users, images, recommended = _learnt(favorites, out_dir)

    known = write_table(select_favorites(earlier_selections(selections)), f"{out_dir}/earlier/favorites")
    later = favorites.join(known, ["user_id", "image_id"], "left_anti")
    write_table(foresight("taste", _learnt(known, f"{out_dir}/earlier")[2], later), f"{out_dir}/measures")

    ranked = F.array_sort(F.collect_list(F.struct("rank", "image_id")))["image_id"]
    lists = users.join(recommended.groupBy("user_id").agg(ranked.alias("images")), "user_id", "left")
    none = F.array().cast("array<string>")
    tastes = lists.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"), "factors",
                          F.coalesce("images", none).alias("images"))
    of_images = images.select(F.lit("image").alias("kind"), F.col("image_id").alias("id"), "factors",
                              F.lit(None).cast("array<string>").alias("images"))
    return write_table(tastes.unionByName(of_images), f"{out_dir}/tastes")


def recommend_by_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model job: ten numbers per user and image that explain the favourites, and the images that fit each user best."""
    return run_recommend_by_taste(spark, tables_dir, job_output(spark, "recommend_by_taste"))


JOBS = {"recommend_by_taste": run_recommend_by_taste}

if __name__ == "__main__":
    run_cli(JOBS)
