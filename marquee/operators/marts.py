"""The four marts and the interaction rows behind them.

Each fact is aggregated on its own key before it meets a dimension, so the watch and
rating tables never fan out against each other. The interaction mart is one full outer
join of the two facts on the (user, movie) pair instead of a join plus an anti-join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.scores import LIKED_WEIGHT, RATING_WEIGHT, interaction_score

PAIR = ["user_id", "movie_id"]
MATRIX_COLUMNS = ["user_id", "username", "movie_id", "title", "watched", "rating", "liked",
                  "interaction_score"]
DEFAULT_AS_OF = _dt.datetime(2026, 1, 8, 0, 0, 0)


def _with_names(rows: DataFrame, stg_users: DataFrame, stg_movies: DataFrame) -> DataFrame:
    users = stg_users.select("user_id", "username")
    movies = stg_movies.select("movie_id", "title")
    return rows.join(users, "user_id", "left").join(movies, "movie_id", "left")


def watched_interactions(stg_watched: DataFrame, stg_ratings: DataFrame,
                         stg_users: DataFrame, stg_movies: DataFrame,
                         rating_weight: float = RATING_WEIGHT,
                         liked_weight: float = LIKED_WEIGHT) -> DataFrame:
    """Every staged watch with its rating (0 if none or NULL), names and score."""
    rated = stg_ratings.select(*PAIR, "rating", "liked")
    rows = (stg_watched.select(*PAIR).join(rated, PAIR, "left")
            .select(*PAIR, F.lit(1).alias("watched"),
                    F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
                    F.coalesce(F.col("liked"), F.lit(0)).alias("liked")))
    rows = rows.withColumn("interaction_score",
                           interaction_score("rating", "liked", rating_weight, liked_weight))
    return _with_names(rows, stg_users, stg_movies).select(*MATRIX_COLUMNS)


def rated_only_interactions(stg_watched: DataFrame, stg_ratings: DataFrame,
                            stg_users: DataFrame, stg_movies: DataFrame,
                            rating_weight: float = RATING_WEIGHT,
                            liked_weight: float = LIKED_WEIGHT) -> DataFrame:
    """Staged ratings whose pair has no staged watch; the score is NULL if an input is."""
    rows = (stg_ratings.join(stg_watched.select(*PAIR), PAIR, "left_anti")
            .select(*PAIR, F.lit(0).alias("watched"), "rating", "liked"))
    rows = rows.withColumn("interaction_score",
                           interaction_score("rating", "liked", rating_weight, liked_weight,
                                             nulls_as_zero=False))
    return _with_names(rows, stg_users, stg_movies).select(*MATRIX_COLUMNS)


def mart_user_movie_matrix(stg_watched: DataFrame, stg_ratings: DataFrame,
                           stg_users: DataFrame, stg_movies: DataFrame,
                           rating_weight: float = RATING_WEIGHT,
                           liked_weight: float = LIKED_WEIGHT) -> DataFrame:
    """Watched interactions followed by rated-only interactions, in one outer join.

    A pair with a watch takes ``watched = 1`` and zero-filled rating and flag; a pair
    that was only rated keeps its NULLs and gets ``watched = 0``.
    """
    watches = stg_watched.select(*PAIR, F.lit(1).alias("_watched"))
    rated = stg_ratings.select(*PAIR, "rating", "liked")
    both = watches.join(rated, PAIR, "full_outer")
    seen = F.col("_watched").isNotNull()
    rows = both.select(
        *PAIR,
        F.when(seen, 1).otherwise(0).alias("watched"),
        F.when(seen, F.coalesce(F.col("rating"), F.lit(0.0))).otherwise(F.col("rating")).alias("rating"),
        F.when(seen, F.coalesce(F.col("liked"), F.lit(0))).otherwise(F.col("liked")).alias("liked"))
    rows = rows.withColumn("interaction_score",
                           interaction_score("rating", "liked", rating_weight, liked_weight,
                                             nulls_as_zero=False))
    return _with_names(rows, stg_users, stg_movies).select(*MATRIX_COLUMNS)


def mart_users(stg_users: DataFrame, stg_watched: DataFrame, stg_ratings: DataFrame) -> DataFrame:
    """Every staged user with distinct movies watched, distinct movies rated and mean rating."""
    watched = stg_watched.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("total_movies_watched"))
    rated = stg_ratings.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("total_ratings"),
        F.avg("rating").alias("average_rating"))
    return (stg_users.join(watched, "user_id", "left").join(rated, "user_id", "left")
            .select("user_id", "username", "city", "state", "country", "age",
                    F.coalesce("total_movies_watched", F.lit(0)).cast("bigint").alias("total_movies_watched"),
                    F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
                    "average_rating", "created_at"))


def mart_movies(stg_movies: DataFrame, stg_watched: DataFrame, stg_ratings: DataFrame) -> DataFrame:
    """Every staged movie with distinct viewers, distinct raters and mean user rating."""
    watched = stg_watched.groupBy("movie_id").agg(F.count_distinct("user_id").alias("total_watches"))
    rated = stg_ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("total_ratings"),
        F.avg("rating").alias("average_user_rating"))
    return (stg_movies.join(watched, "movie_id", "left").join(rated, "movie_id", "left")
            .select("movie_id", "title", "genre", "release_year", "director", "duration_minutes",
                    "imdb_rating",
                    F.coalesce("total_watches", F.lit(0)).cast("bigint").alias("total_watches"),
                    F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
                    "average_user_rating", "created_at"))


def mart_ratings_aggregated(stg_ratings: DataFrame, stg_movies: DataFrame,
                            as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per rated movie: rating rows, mean rating, likes and like percentage at ``as_of``."""
    per_movie = stg_ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.avg("rating").alias("average_rating"),
        F.sum("liked").alias("total_likes"))
    titles = stg_movies.select("movie_id", "title")
    return (per_movie.join(titles, "movie_id", "left")
            .select("movie_id", "title",
                    F.col("total_ratings").cast("bigint").alias("total_ratings"),
                    "average_rating",
                    F.col("total_likes").cast("bigint").alias("total_likes"),
                    (F.lit(100.0) * F.col("total_likes") / F.col("total_ratings")).alias("like_percentage"),
                    F.lit(as_of.isoformat(" ")).cast("timestamp_ntz").alias("last_updated")))


def exact_mean(rating: str) -> Column:
    """Mean of a one-decimal column without rounding noise from the order of its rows."""
    return F.sum((F.col(rating) * 10).cast("bigint")) / (F.count(rating) * 10)


def movie_popularity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue movie with its mean rating (0 if unrated) and the ratings averaged.

    Ratings have one decimal, so their tenths are summed as integers: equal means are then
    equal numbers, in whatever order the rows came.
    """
    per_movie = (ratings.where(F.col("rating").isNotNull())
                 .groupBy("movie_id")
                 .agg(exact_mean("rating").alias("popularity"),
                      F.count(F.lit(1)).alias("rating_count")))
    return (movies.select("movie_id").join(per_movie, "movie_id", "left")
            .select("movie_id",
                    F.coalesce("popularity", F.lit(0.0)).alias("popularity"),
                    F.coalesce("rating_count", F.lit(0)).cast("bigint").alias("rating_count")))


def interaction_scores(ratings: DataFrame, rating_weight: float = RATING_WEIGHT,
                       liked_weight: float = LIKED_WEIGHT) -> DataFrame:
    """Each rating with both keys scored as a weighted sum; NULL inputs count as 0."""
    return (ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select(*PAIR, interaction_score("rating", "liked", rating_weight, liked_weight)
                    .alias("interaction_score")))


def build_all(staged: dict[str, DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four marts from the four staging views, keyed by mart name."""
    u, m = staged["stg_users"], staged["stg_movies"]
    w, r = staged["stg_watched_movies"], staged["stg_ratings"]
    return {
        "mart_users": mart_users(u, w, r),
        "mart_movies": mart_movies(m, w, r),
        "mart_ratings_aggregated": mart_ratings_aggregated(r, m, as_of),
        "mart_user_movie_matrix": mart_user_movie_matrix(w, r, u, m),
    }
