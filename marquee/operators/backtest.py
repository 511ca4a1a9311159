"""How well recommendations foretell what users watch next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_measures(lists: dict[str, DataFrame], watched: DataFrame) -> DataFrame:
    """Measures of several recommenders against the movies that users ``watched`` afterwards.

    ``lists`` maps a recommender's name to its rows (user_id, rank, movie_id); ``watched`` has one
    row for each (user_id, movie_id). Only users who watched something and have a row in every
    list are compared, so that all recommenders are judged by the same users.

    Returns a row for each recommender: source, users, recommended and hits (rows, and those that
    were watched), precision (hits / recommended) and the means over users of recall (hits / movies
    watched), hit_rate (1 with a hit) and mrr (1 / the rank of the first hit). Without any such
    user the counts are 0 and the rest is NULL.
    """
    spark = watched.sparkSession
    judged = reduce(lambda users, recs: users.join(recs.select("user_id"), "user_id", "left_semi"), lists.values(),
                    watched.groupBy("user_id").agg(F.count(F.lit(1)).alias("watched")))
    tagged = reduce(DataFrame.unionByName, [
        recs.select(F.lit(name).alias("source"), "user_id", "rank", "movie_id") for name, recs in lists.items()])
    hits = tagged.join(judged, "user_id") \
        .join(watched.select("user_id", "movie_id", F.lit(True).alias("hit")), ["user_id", "movie_id"], "left")
    per_user = hits.groupBy("source", "user_id").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"), F.first("watched").alias("watched"),
        F.min(F.when(F.col("hit"), F.col("rank"))).alias("first_hit"))
    measured = per_user.groupBy("source").agg(
        F.count(F.lit(1)).alias("users"), F.sum("recommended").alias("recommended"), F.sum("hits").alias("hits"),
        F.try_divide(F.sum("hits"), F.sum("recommended")).alias("precision"),
        F.avg(F.col("hits") / F.col("watched")).alias("recall"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
        F.avg(F.coalesce(1 / F.col("first_hit"), F.lit(0.0))).alias("mrr"))
    every = spark.createDataFrame([(name,) for name in lists], "source string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("users", "recommended", "hits")]
    return every.join(measured, "source", "left").select("source", *counts, "precision", "recall", "hit_rate", "mrr")
