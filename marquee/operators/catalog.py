"""Catalogue reads: listings, pages, lookups and per-user histories for all users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.display import star_rating
from marquee.operators.marts import exact_mean
from marquee.operators.ranking import page, rank_within

USER_FIELDS = ["user_id", "username", "email", "first_name", "last_name", "city", "state",
               "country", "age"]
MOVIE_FIELDS = ["movie_id", "title", "description", "genre", "release_year", "director",
                "duration_minutes", "imdb_rating"]


def list_users(users: DataFrame) -> DataFrame:
    """All users numbered by ``user_id``."""
    ranked = rank_within(users.select(*USER_FIELDS), [F.col("user_id").asc()])
    return ranked.select("position", *USER_FIELDS)


def browse_movies(movies: DataFrame, genre: str | None = None, limit: int = 20,
                  offset: int = 0) -> DataFrame:
    """One page of movies of ``genre`` (exact match; empty or None means all), best IMDb
    score first with unrated movies first, ties by ``movie_id``."""
    df = movies if not genre else movies.where(F.col("genre") == F.lit(genre))
    df = df.select("movie_id", "title", "genre", "release_year",
                   F.col("imdb_rating").cast("double").alias("imdb_rating"))
    order = [F.col("imdb_rating").desc_nulls_first(), F.col("movie_id").asc()]
    return page(df, order, limit, offset).select("position", "movie_id", "title", "genre",
                                                 "release_year", "imdb_rating")


def page_summary(movies: DataFrame, page_size: int = 10) -> DataFrame:
    """Matching movies and pages for every genre filter; genre NULL stands for no filter. An
    empty catalogue has that row alone, with one empty page."""
    total = F.count(F.lit(1)).alias("total_rows")
    everything = movies.agg(total).select(F.lit(None).cast("string").alias("genre"), "total_rows")
    counts = movies.where(F.col("genre").isNotNull()).groupBy("genre").agg(total).unionByName(everything)
    pages = F.greatest(F.lit(1), F.ceil(F.col("total_rows") / F.lit(page_size)))
    return counts.select("genre", F.col("total_rows").cast("bigint"),
                         pages.cast("bigint").alias("pages"))


def _distinct_ids(events: DataFrame, key: str) -> DataFrame:
    return events.select(key).where(F.col(key).isNotNull()).distinct()


def lookup_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Users named by ``requests.user_id``; unknown ids give no row, repeats one row."""
    return users.select(*USER_FIELDS).join(_distinct_ids(requests, "user_id"), "user_id", "left_semi")


def lookup_movies(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Movies named by ``requests.movie_id``; unknown ids give no row, repeats one row."""
    cols = [F.col(c).cast("double").alias(c) if c == "imdb_rating" else F.col(c) for c in MOVIE_FIELDS]
    return movies.select(*cols).join(_distinct_ids(requests, "movie_id"), "movie_id", "left_semi")


def _of_users(facts: DataFrame, users: DataFrame | None) -> DataFrame:
    """The facts of the chosen ``users`` (user_id), or all of them."""
    return facts if users is None else facts.join(_distinct_ids(users, "user_id"), "user_id", "left_semi")


def watched_history(watched: DataFrame, movies: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each user's watched catalogue movies, newest first (unknown time first); only those
    of ``users`` if given, who are chosen before anything is sorted."""
    rows = _of_users(watched, users).select("user_id", "movie_id", "watched_at") \
        .join(movies.select("movie_id", "title", "genre"), "movie_id")
    ranked = rank_within(rows, [F.col("watched_at").desc_nulls_first(), F.col("movie_id").asc()],
                         by=["user_id"])
    return ranked.select("user_id", F.col("position").cast("int"), "movie_id", "title", "genre",
                         "watched_at")


def rating_history(ratings: DataFrame, movies: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each user's ratings of catalogue movies with title and genre, newest first; only
    those of ``users`` if given."""
    rows = _of_users(ratings, users).select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"),
                          "liked", "rated_at") \
        .join(movies.select("movie_id", "title", "genre"), "movie_id")
    ranked = rank_within(rows, [F.col("rated_at").desc_nulls_first(), F.col("movie_id").asc()],
                         by=["user_id"])
    return ranked.select("user_id", F.col("position").cast("int"), "movie_id", "rating", "liked",
                         "rated_at", "title", "genre")


def star_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """IMDb score (10-point) and mean user rating of each movie as star bars."""
    means = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id") \
        .agg(exact_mean("rating").alias("_mean"))
    return (movies.select("movie_id", "imdb_rating").join(means, "movie_id", "left")
            .select("movie_id", star_rating("imdb_rating", 10.0).alias("imdb_stars"),
                    star_rating("_mean", 5.0).alias("user_stars")))
