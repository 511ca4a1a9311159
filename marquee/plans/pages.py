"""What the app shows a user: history, ratings and recommendations on one page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog
from marquee.operators import recommend as R
from marquee.operators import runs
from marquee.sources.snapshots import materialize
from marquee.sources.tables import Tables

PLACES = 10


def user_pages(spark: SparkSession, source_dir: str, users: DataFrame | None = None) -> DataFrame:
    """The pages of ``users`` (user_id), by default of those who sent a rating this week.

    A page has three sections: 'watched' and 'rated' in full, newest first, and ten places
    'recommended'. Users are chosen before anything is joined, sorted or scored. Ids without a user
    give no page, and repeated ids give one.
    """
    t = Tables(spark, source_dir)
    asked = (t.rating_events if users is None else users).select("user_id").distinct()
    chosen = materialize(t.users.select("user_id").join(asked, "user_id", "left_semi"))
    model = runs.load_model(t.model_runs, t.user_factors, t.movie_factors)
    picks = R.recommend(model, t.movies, t.ratings, t.watched_movies, chosen, PLACES)
    genres = t.movies.select("movie_id", "genre")

    def section(name: str, rows: DataFrame, position: str = "position", **values: str) -> DataFrame:
        types = {"value": "double", "liked": "boolean", "source": "string", "happened_at": "timestamp_ntz"}
        return rows.select("user_id", F.lit(name).alias("section"), F.col(position).alias("position"),
                           "movie_id", "title", "genre",
                           *[(F.col(values[c]) if c in values else F.lit(None)).cast(kind).alias(c)
                             for c, kind in types.items()])

    watched = catalog.watched_history(t.watched_movies, t.movies, chosen)
    rated = catalog.rating_history(t.ratings, t.movies, chosen)
    return section("watched", watched, happened_at="watched_at") \
        .unionByName(section("rated", rated, value="rating", liked="liked", happened_at="rated_at")) \
        .unionByName(section("recommended", picks.join(genres, "movie_id"), "rank", value="score", source="source"))
