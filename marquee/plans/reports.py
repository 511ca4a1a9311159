"""Dashboard and catalogue reports over one folder of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog, dashboard
from marquee.operators import marts as M
from marquee.operators.ranking import top_n
from marquee.plans.layers import Warehouse

BROWSE_GENRE = "Drama"
BROWSE_LIMIT = 20
BROWSE_OFFSET = 5
PAGE_SIZE = 10
CROSS_FILTER_GENRES = ["Drama"]

# An example of the analysts' ad-hoc SQL over the marts: engagement per genre.
GENRE_ENGAGEMENT_SQL = """
SELECT m.genre,
       COUNT(*)                          AS movies,
       SUM(m.total_watches)              AS watches,
       SUM(COALESCE(a.total_ratings, 0)) AS ratings,
       AVG(a.average_rating)             AS mean_rating,
       SUM(COALESCE(a.total_likes, 0))   AS likes
FROM mart_movies m
LEFT JOIN mart_ratings_aggregated a ON a.movie_id = m.movie_id
GROUP BY m.genre
"""


def metric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's nine named metrics over the whole of their marts."""
    return dashboard.metric_summary(Warehouse(spark, source_dir).marts)


def movies_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies per genre as stored, largest first, top 50."""
    return dashboard.movies_by_genre(Warehouse(spark, source_dir).marts["mart_movies"])


def average_rating_by_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the movies' average user rating per title, best first, top 20."""
    return dashboard.average_rating_by_movie(Warehouse(spark, source_dir).marts["mart_movies"])


def total_movies_watched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sum of distinct viewers over the movie mart."""
    return dashboard.total_movies_watched(Warehouse(spark, source_dir).marts["mart_movies"])


def users_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per state, largest first, top 50."""
    return dashboard.users_by_state(Warehouse(spark, source_dir).marts["mart_users"])


def interaction_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean interaction per (username, title), top 100 cells, min-max scaled."""
    return dashboard.interaction_heatmap(Warehouse(spark, source_dir).marts["mart_user_movie_matrix"])


def aggregated_ratings_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings, mean rating and mean like percentage per title, top 100."""
    return dashboard.aggregated_ratings_table(
        Warehouse(spark, source_dir).marts["mart_ratings_aggregated"])


def cross_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The charts as they look after selecting the Drama genre in the genre chart."""
    return dashboard.cross_filter(Warehouse(spark, source_dir).marts, "movies_by_genre",
                                  CROSS_FILTER_GENRES)


def ad_hoc_mart_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the example analyst query over the four marts registered as views."""
    return dashboard.query_marts(spark, Warehouse(spark, source_dir).marts, GENRE_ENGAGEMENT_SQL)


def list_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """All users numbered by key, with their public fields."""
    return catalog.list_users(Warehouse(spark, source_dir).tables["users"])


def browse_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One page of Drama movies, best IMDb score first (rows 6 to 25)."""
    return catalog.browse_movies(Warehouse(spark, source_dir).tables["movies"],
                                 BROWSE_GENRE, BROWSE_LIMIT, BROWSE_OFFSET)


def page_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matching movies and pages of ten for every genre filter and for none."""
    return catalog.page_summary(Warehouse(spark, source_dir).tables["movies"], PAGE_SIZE)


def lookup_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public records of the users named by the week's rating requests."""
    t = Warehouse(spark, source_dir).tables
    return catalog.lookup_users(t["users"], t["rating_events"])


def lookup_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public records of the movies named by the week's watch requests."""
    t = Warehouse(spark, source_dir).tables
    return catalog.lookup_movies(t["movies"], t["watch_events"])


def watched_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's watched catalogue movies, newest first."""
    t = Warehouse(spark, source_dir).tables
    return catalog.watched_history(t["watched_movies"], t["movies"])


def rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's ratings with title and genre, newest first."""
    t = Warehouse(spark, source_dir).tables
    return catalog.rating_history(t["ratings"], t["movies"])


def star_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """IMDb score and mean user rating of each movie as five-character star bars."""
    t = Warehouse(spark, source_dir).tables
    return catalog.star_ratings(t["movies"], t["ratings"])


def movie_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every movie's mean rating (0 when unrated) and the number of ratings."""
    t = Warehouse(spark, source_dir).tables
    return M.movie_popularity(t["movies"], t["ratings"])


def interaction_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating scored as 0.7 x rating + 0.3 x liked."""
    return M.interaction_scores(Warehouse(spark, source_dir).tables["ratings"])


def top_n_per_user(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Each user's ``n`` highest interaction scores in the interaction mart."""
    matrix = Warehouse(spark, source_dir).marts["mart_user_movie_matrix"]
    scores = matrix.where(F.col("interaction_score").isNotNull()) \
        .select("user_id", "movie_id", F.col("interaction_score").alias("score"))
    best = top_n(scores, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], n)
    return best.select("user_id", F.col("rank").cast("int"), "movie_id", "score")
