"""Training, model inspection and recommendation jobs."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import factorization as NF
from marquee.operators import recommend as R
from marquee.operators import runs
from marquee.plans.layers import Warehouse
from marquee.sources import schemas
from marquee.sources.snapshots import materialize, run_folder, warehouse_root, write_snapshot
from marquee.sources.tables import Tables

PREVIEW_USERS = 3


def _matrix(house: Warehouse) -> DataFrame:
    return NF.interaction_matrix(house.marts["mart_user_movie_matrix"])


def _model(spark: SparkSession, source_dir: str) -> runs.Model | None:
    t = Tables(spark, source_dir)
    return runs.load_model(t.model_runs, t.user_factors, t.movie_factors)


def interaction_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sparse training matrix built from the interaction mart."""
    return _matrix(Warehouse(spark, source_dir))


def matrix_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, movies, cells, non-zero cells and sparsity of the training matrix."""
    return NF.matrix_stats(_matrix(Warehouse(spark, source_dir)))


def choose_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The factorisation rank as one row; fails with the matrix shape when below 1."""
    stats = NF.matrix_stats(_matrix(Warehouse(spark, source_dir))).first()
    k = NF.choose_rank(stats["num_users"], stats["num_movies"])
    return spark.createDataFrame([(k,)], "n_components int")


def fit(spark: SparkSession, v: DataFrame, max_iter: int = NF.MAX_ITER, tol: float = NF.TOL,
        seed: int = NF.SEED) -> tuple[NF.Factors, object]:
    """The factors and the shape of the stored matrix ``v``."""
    stats = NF.matrix_stats(v).first()
    k = NF.choose_rank(stats["num_users"], stats["num_movies"])
    return NF.nmf_fit(v, k, max_iter=max_iter, tol=tol, seed=seed), stats


def nmf_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits factors to the interaction matrix; returns them as ``side, id, features``."""
    factors, _ = fit(spark, materialize(_matrix(Warehouse(spark, source_dir))))
    model = runs.Model("", factors.users, factors.movies)
    return runs.model_rows(model, spark)


def latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest finished run of the recommender experiment."""
    return runs.latest_run(Tables(spark, source_dir).model_runs)


def load_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The factors of the newest finished run as (side, id, features)."""
    return runs.model_rows(_model(spark, source_dir), spark)


def reconstruction_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the newest finished model over all cells of its axes."""
    model = _model(spark, source_dir)
    if model is None:
        return spark.createDataFrame(
            [], "run_id string, cells bigint, rmse double, mae double, reconstruction_error double")
    metrics = NF.reconstruction_metrics(_matrix(Warehouse(spark, source_dir)), model.users, model.movies)
    return metrics.select(F.lit(model.run_id).alias("run_id"), "*")


def predict_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model score of every rated pair the newest model covers."""
    model = _model(spark, source_dir)
    ratings = Tables(spark, source_dir).ratings
    if model is None:
        return spark.createDataFrame([], "user_id bigint, movie_id bigint, score double")
    return R.predict_scores(model, ratings)


def recommend_offline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five unseen movies per model user by raw score."""
    model = _model(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, score double")
    return R.recommend_offline(model, _matrix(Warehouse(spark, source_dir)))


def recommend_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five unwatched movies per model user, rescaled to 0-5, with titles."""
    t = Tables(spark, source_dir)
    model = _model(spark, source_dir)
    if model is None:
        return spark.createDataFrame(
            [], "user_id bigint, rank int, movie_id bigint, title string, score double, source string")
    return R.recommend_model(model, t.watched_movies, t.movies)


def recommend_popular(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five unwatched movies by popularity for every user."""
    t = Tables(spark, source_dir)
    return R.recommend_popular(t.movies, t.ratings, t.watched_movies, t.users)


def recommend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving job: resolves the newest finished model, writes every user's top five
    (model where it gives rows, popularity otherwise) and returns them read back. A
    model whose factors cannot be read fails the job."""
    t = Tables(spark, source_dir)
    model = _model(spark, source_dir)
    if model is not None and (model.users.isEmpty() or model.movies.isEmpty()):
        raise ValueError(f"run {model.run_id} has no stored factors")
    recs = R.recommend(model, t.movies, t.ratings, t.watched_movies, t.users)
    return write_snapshot(recs, f"{run_folder(spark, 'recommend')}/recommendations", ["user_id", "rank"])


def train_on(spark: SparkSession, matrix_mart: DataFrame, root: str,
             experiment: str = runs.DEFAULT_EXPERIMENT, max_iter: int = NF.MAX_ITER,
             tol: float = NF.TOL, seed: int = NF.SEED,
             not_before: _dt.datetime | None = None) -> DataFrame:
    """Builds V, fits, stores the factors under a new run id, measures them, logs the run
    and a preview of offline recommendations for the lowest user ids. One row. A fit that
    fails is logged too, and fails the job. The run starts at ``not_before`` if the clock is
    behind it, so that a log written by a faster clock cannot make it look old."""
    now = lambda: max(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0),
                      not_before or _dt.datetime.min)
    start = now()
    run_id, run_name = uuid.uuid4().hex, f"training_{start:%Y%m%d_%H%M%S}"
    try:
        v = materialize(NF.interaction_matrix(matrix_mart))
        factors, stats = fit(spark, v, max_iter=max_iter, tol=tol, seed=seed)
    except Exception:
        end = now()
        runs.log_run(spark, root, run_id, experiment, run_name, runs.FAILED, start, end,
                     {"max_iter": max_iter, "algorithm": "NMF"}, {})
        raise
    model = runs.save_model(root, run_id, factors.users, factors.movies)
    m = NF.reconstruction_metrics(v, model.users, model.movies).first()
    shape = f"{stats['num_users']}x{stats['num_movies']}"
    params = {"n_components": factors.k, "init": "random", "max_iter": max_iter, "algorithm": "NMF",
              "matrix_shape": shape, "num_users": stats["num_users"], "num_movies": stats["num_movies"]}
    metrics = {"rmse": m["rmse"], "mae": m["mae"], "sparsity": stats["sparsity"],
               "reconstruction_error": m["reconstruction_error"]}
    first_users = [r.user_id for r in v.select("user_id").distinct().orderBy("user_id").limit(PREVIEW_USERS).collect()]
    of_first = F.col("user_id").isin(first_users)  # read from the stored tables, so that no other rows are moved
    preview = R.recommend_offline(runs.Model(run_id, model.users.where(of_first), model.movies), v.where(of_first))
    preview.coalesce(1).write.mode("errorifexists").json(f"{root}/artifacts/run_id={run_id}/preview")
    end = now()
    runs.log_run(spark, root, run_id, experiment, run_name, runs.FINISHED,
                 start, end, params, metrics)
    row = (run_id, runs.FINISHED, factors.k, stats["num_users"], stats["num_movies"], shape,
           stats["sparsity"], m["rmse"], m["mae"], m["reconstruction_error"])
    return spark.createDataFrame([row], "run_id string, status string, n_components int, num_users bigint, "
                                        "num_movies bigint, matrix_shape string, sparsity double, rmse double, "
                                        "mae double, reconstruction_error double")


def train_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training job over the whole input; adds its run and factors to those stored for the
    source folder and returns the logged run."""
    matrix_mart = Warehouse(spark, source_dir).marts["mart_user_movie_matrix"]
    return train_on(spark, matrix_mart, warehouse_root(spark, source_dir))


def recommend_from_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's top five from the newest model that was trained here on ``source_dir``."""
    root, t = warehouse_root(spark, source_dir), Tables(spark, source_dir)
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{root}/{name}")
    model = runs.load_model(read("model_runs", schemas.MODEL_RUNS),
                            read("user_factors", schemas.USER_FACTORS),
                            read("movie_factors", schemas.MOVIE_FACTORS))
    return R.recommend(model, t.movies, t.ratings, t.watched_movies, t.users)


def recommendation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users each branch serves and how much of the catalogue is recommended."""
    t = Tables(spark, source_dir)
    recs = materialize(R.recommend(_model(spark, source_dir), t.movies, t.ratings, t.watched_movies, t.users))
    return R.recommendation_coverage(recs, t.users, t.movies)
