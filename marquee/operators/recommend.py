"""Recommendations for every user: from a factor model, with a popularity fallback.

The fallback never forms users x movies. A user's best ``n`` unwatched movies lie within
the first ``n + w`` places of the global popularity order, where ``w`` counts the
user's watched catalogue movies; so each user explodes only those ranks, joins them to
the ranked catalogue, drops its watched pairs and keeps the first ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.scores import dot
from marquee.operators.marts import movie_popularity
from marquee.operators.ranking import rank_within, top_n
from marquee.operators.runs import Model
from marquee.operators.scoring import top_n_scores
from marquee.sources.snapshots import materialize

MODEL_SOURCE = "ml_model_nmf"
FALLBACK_SOURCE = "fallback_sql"
RESCALE_TO = 5.0
BROADCAST_CATALOGUE_BYTES = 64 * 1024 * 1024
RECOMMENDATION_COLUMNS = ["user_id", "rank", "movie_id", "title", "score", "source"]


def predict_scores(model: Model, pairs: DataFrame) -> DataFrame:
    """``w · h`` for every (user, movie) pair of ``pairs`` covered by the model."""
    users = model.users.withColumnRenamed("features", "_w")
    movies = model.movies.withColumnRenamed("features", "_h")
    return (pairs.select("user_id", "movie_id").join(users, "user_id").join(movies, "movie_id")
            .select("user_id", "movie_id", dot("_w", "_h").alias("score")))


def rescale_scores(top: DataFrame, scale: float = RESCALE_TO) -> DataFrame:
    """``scale * score / max`` within each user's kept rows; unchanged if max <= 0."""
    best = F.max("score").over(Window.partitionBy("user_id"))
    return top.withColumn("score", F.when(best > 0, F.lit(scale) * (F.col("score") / best))
                          .otherwise(F.col("score")))


def exclude_watched(candidates: DataFrame, watched: DataFrame) -> DataFrame:
    """Candidate (user, movie) rows whose pair is not in the watch table."""
    return candidates.join(watched.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


def attach_movie_details(ranked: DataFrame, movies: DataFrame, columns: tuple[str, ...] = ("title",)) -> DataFrame:
    """Catalogue fields for ranked movie ids, after the top-N cut. Ids missing from the
    catalogue are dropped and not replaced, so the others keep their rank."""
    return ranked.join(movies.select("movie_id", *columns), "movie_id")


def recommend_offline(model: Model, matrix: DataFrame, n: int = 5,
                      users: DataFrame | None = None) -> DataFrame:
    """Top ``n`` raw scores per model user among movies whose training cell is not
    positive (absent or zero). ``users`` optionally narrows the users scored."""
    positive = matrix.where(F.col("value") > 0).select("user_id", "movie_id")
    return top_n_scores(_factors_of(model, users), model.movies, n, exclude=positive)


def _factors_of(model: Model, users: DataFrame | None) -> DataFrame:
    """The user factors of the chosen ``users`` (user_id), or all of them."""
    return model.users if users is None else model.users.join(users.select("user_id"), "user_id", "left_semi")


def recommend_model(model: Model, watched: DataFrame, movies: DataFrame, n: int = 5,
                    users: DataFrame | None = None) -> DataFrame:
    """Model top ``n`` per model user: unwatched model movies by score, rescaled to 0-5,
    then movies missing from the catalogue dropped (the others keep their rank).
    ``users`` optionally narrows the users scored."""
    top = top_n_scores(_factors_of(model, users), model.movies, n,
                       exclude=watched.select("user_id", "movie_id"))
    scaled = rescale_scores(top)
    return (attach_movie_details(scaled, movies)
            .withColumn("source", F.lit(MODEL_SOURCE))
            .select(*RECOMMENDATION_COLUMNS))


def popularity_ranking(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalogue numbered by popularity, then IMDb score (unrated first), then id."""
    pop = movie_popularity(movies, ratings).join(
        movies.select("movie_id", "title", F.col("imdb_rating").cast("double").alias("imdb_rating")),
        "movie_id")
    order = [F.col("popularity").desc(), F.col("imdb_rating").desc_nulls_first(), F.col("movie_id").asc()]
    return rank_within(pop, order, name="place")


def recommend_popular(movies: DataFrame, ratings: DataFrame, watched: DataFrame,
                      users: DataFrame, n: int = 5) -> DataFrame:
    """For every user of ``users``: the ``n`` most popular catalogue movies it has not
    watched, scored by their plain popularity."""
    ranked = popularity_ranking(movies, ratings)
    size = ranked.count()
    if size == 0:
        return ranked.sparkSession.createDataFrame(
            [], "user_id bigint, rank int, movie_id bigint, title string, score double, source string")
    pairs = watched.select("user_id", "movie_id").where(F.col("user_id").isNotNull())
    seen = pairs.join(movies.select("movie_id"), "movie_id", "left_semi") \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    reach = F.least(F.lit(n) + F.coalesce(F.col("_seen"), F.lit(0)), F.lit(size)).cast("bigint")
    wanted = (users.select("user_id").distinct().join(seen, "user_id", "left")
              .select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), reach)).alias("place")))
    catalogue = ranked.select("place", "movie_id", "title", "popularity")
    if size * 64 <= BROADCAST_CATALOGUE_BYTES:
        catalogue = F.broadcast(catalogue)
    candidates = exclude_watched(wanted.join(catalogue, "place"), pairs)
    best = top_n(candidates, ["user_id"], [F.col("place").asc()], n)
    return best.select("user_id", F.col("rank").cast("int"), "movie_id", "title",
                       F.col("popularity").alias("score"), F.lit(FALLBACK_SOURCE).alias("source"))


def recommend(model: Model | None, movies: DataFrame, ratings: DataFrame, watched: DataFrame,
              users: DataFrame, n: int = 5) -> DataFrame:
    """Model rows for users the model gives at least one row; popularity for the rest
    (no model, a user outside it, or nothing left after exclusions). A short model list
    is not topped up."""
    everyone = users.select("user_id").distinct()
    if model is None:
        return recommend_popular(movies, ratings, watched, everyone, n)
    # Stored, since it is read twice: a few rows for each user instead of scoring all pairs again.
    from_model = materialize(recommend_model(model, watched, movies, n, everyone))
    rest = everyone.join(from_model.select("user_id").distinct(), "user_id", "left_anti")
    return from_model.unionByName(recommend_popular(movies, ratings, watched, rest, n))


def recommendation_coverage(recs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per branch (and in total): users served, their share of all users, distinct
    movies recommended and their share of the catalogue, and rows."""
    n_users = users.select("user_id").distinct().count()
    n_movies = movies.select("movie_id").distinct().count()
    per_source = recs.groupBy("source").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("rows"))
    overall = recs.agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("rows")).select(F.lit("all").alias("source"), "*")
    both = per_source.unionByName(overall)
    return both.select(
        "source", F.col("users").cast("bigint"),
        F.try_divide(F.col("users"), F.lit(n_users)).cast("double").alias("user_share"),
        F.col("movies").cast("bigint"),
        F.try_divide(F.col("movies"), F.lit(n_movies)).cast("double").alias("catalogue_share"),
        F.col("rows").cast("bigint"))
