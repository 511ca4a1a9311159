"""Jobs over the week's watch requests as a history: sittings, what was known before, and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import merges, retention, timelines, viewers
from marquee.sources.snapshots import run_folder
from marquee.sources.tables import Tables


def viewing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's sittings, with at most three hours between two requests."""
    return timelines.viewing_sessions(merges.requests_once(Tables(spark, source_dir).watch_events))


def rating_before_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every watch request with the last rating that its user gave before it. Ratings of the arrival
    week count as later than stored ones of the same time."""
    t = Tables(spark, source_dir)
    stored = t.ratings.where("rating IS NOT NULL").select(
        "user_id", "movie_id", "rating", "rated_at", F.lit(0).alias("priority"), F.col("rating_id").alias("id"))
    asked = merges.validate_ratings(t.rating_events).where("valid").select(
        "user_id", "movie_id", F.col("rating_stored").alias("rating"), "rated_at", F.lit(1).alias("priority"),
        F.col("seq").alias("id"))
    return timelines.rating_before_watch(merges.requests_once(t.watch_events), stored.unionByName(asked))


def distinct_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the daily summaries of the watch requests and estimates viewers over all days from them."""
    t = Tables(spark, source_dir)
    path = f"{run_folder(spark, 'distinct_viewers')}/summaries"
    viewers.add_daily_summaries(t.watch_events, t.users, t.movies, path)
    schema = "genre string, state string, viewers binary, day date"
    return viewers.distinct_viewers(spark.read.schema(schema).parquet(path))


def viewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """For the users who joined in each month, how many still discover movies in the months after."""
    t = Tables(spark, source_dir)
    return retention.viewer_retention(t.users, t.watched_movies)
