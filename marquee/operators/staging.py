"""Staging views over the raw layer: projections that drop rows without keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_users(raw: DataFrame) -> DataFrame:
    """Raw users without email and names, keeping rows with a ``user_id``."""
    return (raw.where(F.col("user_id").isNotNull())
            .select("user_id", "username", "city", "state", "country", "age", "created_at"))


def stg_movies(raw: DataFrame) -> DataFrame:
    """The nine movie columns, keeping rows with a ``movie_id``."""
    return (raw.where(F.col("movie_id").isNotNull())
            .select("movie_id", "title", "description", "genre", "release_year", "director",
                    "duration_minutes", "imdb_rating", "created_at"))


def stg_watched_movies(raw: DataFrame) -> DataFrame:
    """Watches with both keys; references are not checked."""
    return (raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("watched_id", "user_id", "movie_id", "watched_at"))


def stg_ratings(raw: DataFrame) -> DataFrame:
    """Ratings with both keys; NULL ratings and flags are kept."""
    return (raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("rating_id", "user_id", "movie_id", "rating", "liked", "rated_at"))


STAGING = {
    "users": ("stg_users", stg_users),
    "movies": ("stg_movies", stg_movies),
    "watched_movies": ("stg_watched_movies", stg_watched_movies),
    "ratings": ("stg_ratings", stg_ratings),
}


def publish_views(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Registers the four staging views as temp views and returns them by view name."""
    views = {}
    for table, (view, build) in STAGING.items():
        df = build(raw[table])
        df.createOrReplaceTempView(view)
        views[view] = df
    return views
