"""What the current model is used for beside the daily recommendations: users who joined after
training, similar movies, and a test against what was watched since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import backtest, fold_in, merges, runs, similar
from marquee.operators import recommend as R
from marquee.operators.factorization import interaction_matrix
from marquee.plans.layers import Warehouse
from marquee.sources.snapshots import materialize, new_token, publish, published, warehouse_root, write_snapshot
from marquee.sources.tables import Tables

#: The published layer that holds, for each run, the users added after its training.
FOLDED = "folded_users"


def _given_model(spark: SparkSession, source_dir: str) -> runs.Model | None:
    t = Tables(spark, source_dir)
    return runs.load_model(t.model_runs, t.user_factors, t.movie_factors)


def fold_in_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gives users whom the current model does not know factors of their own, from their ratings,
    and stores them beside the run's factors, where ``serving_model`` reads them. A second run
    replaces what the first stored."""
    schema = "run_id string, user_id bigint, features array<double>, squared_error double"
    model = _given_model(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], schema)
    house = Warehouse(spark, source_dir)
    folded = fold_in.fold_in_users(model, interaction_matrix(house.marts["mart_user_movie_matrix"]),
                                   house.tables.users)
    root = warehouse_root(spark, source_dir)
    path = f"{root}/{FOLDED}/run_id={model.run_id}/v={new_token()}"
    stored = write_snapshot(folded.withColumn("run_id", F.lit(model.run_id)).select(
        "run_id", "user_id", "features", "squared_error"), path, ["user_id"])
    publish(spark, root, FOLDED, {model.run_id: path})
    return stored


def serving_model(spark: SparkSession, source_dir: str) -> runs.Model | None:
    """The newest finished model with the users that were folded in since its training."""
    model = _given_model(spark, source_dir)
    path = published(spark, warehouse_root(spark, source_dir), FOLDED).get(model.run_id) if model else None
    return model if path is None else fold_in.with_folded_users(model, spark.read.parquet(path))


def recommend_with_folded_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folds in the users whom the model does not know, then recommends to everyone: they get
    personal recommendations before the next training run."""
    fold_in_users(spark, source_dir)
    t = Tables(spark, source_dir)
    return R.recommend(serving_model(spark, source_dir), t.movies, t.ratings, t.watched_movies, t.users)


def similar_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five movies closest to each movie in the current model."""
    model = _given_model(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], "movie_id bigint, rank int, similar_movie_id bigint, title string, "
                                         "similarity double")
    return similar.similar_movies(model.movies, Tables(spark, source_dir).movies)


def backtest_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current model and the popularity fallback, judged by the movies that users watched for
    the first time in the following week."""
    t = Tables(spark, source_dir)
    pairs = t.watched_movies.select("user_id", "movie_id")
    asked = t.watch_events.select("user_id", "movie_id").dropna().distinct()
    new = materialize(merges.of_known(asked, t.users, t.movies).join(pairs, ["user_id", "movie_id"], "left_anti"))
    active = new.select("user_id").distinct()
    model = _given_model(spark, source_dir)
    if model is None:
        from_model = spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint")
    else:
        from_model = R.recommend_model(model, t.watched_movies, t.movies, users=active)
    popular = R.recommend_popular(t.movies, t.ratings, t.watched_movies, active)
    keep = ["user_id", "rank", "movie_id"]
    return backtest.ranking_measures({R.MODEL_SOURCE: materialize(from_model.select(*keep)),
                                      R.FALLBACK_SOURCE: materialize(popular.select(*keep))}, new)
