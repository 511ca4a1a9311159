"""The nearest movies of every movie, by the cosine of their factors.

The cosine is the dot product of factors scaled to length 1, so each movie is scored against all
others as a user would be, without itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.scoring import MOVIES_PER_TILE, top_n_scores

#: Movies whose neighbours a task looks for at once.
STRIP = 16_384
#: Similarities are compared after rounding to so many places, so that rounding noise does not
#: decide between movies with the same direction.
PLACES = 9


def similar_movies(factors: DataFrame, movies: DataFrame, n: int = 5,
                   per_tile: int = MOVIES_PER_TILE) -> DataFrame:
    """The ``n`` movies most similar to each, by the cosine of their ``factors`` (movie_id,
    features), among ``movies`` (movie_id, title) with a factor other than 0.

    Returns movie_id, rank, similar_movie_id, title (of the similar movie) and similarity. Equal
    similarities, after rounding to 9 places, go to the lower id.
    """
    size = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    units = factors.join(movies.select("movie_id"), "movie_id", "left_semi").withColumn("size", size).where("size > 0") \
        .select("movie_id", F.transform("features", lambda x: x / F.col("size")).alias("features"))
    alike = top_n_scores(units.withColumnRenamed("movie_id", "user_id"), units, n,
                         exclude=units.select(F.col("movie_id").alias("user_id"), "movie_id"),
                         movies_per_tile=per_tile, places=PLACES, users_at_once=STRIP)
    best = alike.select(F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_movie_id"),
                        F.least("score", F.lit(1.0)).alias("similarity"))
    titles = movies.select(F.col("movie_id").alias("similar_movie_id"), "title")
    return best.join(titles, "similar_movie_id").select("movie_id", "rank", "similar_movie_id", "title", "similarity")
