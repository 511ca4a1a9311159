"""Training runs and stored models.

Runs are rows of an append-only ``model_runs`` table; factors are stored per run in
``user_factors`` and ``movie_factors`` tables partitioned by ``run_id``, so loading one
model reads only its partition (and on unpartitioned files the ``run_id`` filter is
pushed into the scan).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import schemas

DEFAULT_EXPERIMENT = "StreamHall-Collaborative-Filtering"
EXPERIMENT_KEYWORD = "streamhall"
FINISHED = "FINISHED"
FAILED = "FAILED"


@dataclass
class Model:
    """The factors of one run: ``users (user_id, features)``, ``movies (movie_id, features)``."""

    run_id: str
    users: DataFrame
    movies: DataFrame


def latest_run(runs: DataFrame, keyword: str = EXPERIMENT_KEYWORD) -> DataFrame:
    """The newest finished run of the experiment whose lower-cased name contains
    ``keyword``; equal start times go to the smaller ``run_id``. Zero or one row."""
    candidates = runs.where(F.lower("experiment").contains(keyword.lower())
                            & (F.col("status") == F.lit(FINISHED)))
    newest = candidates.orderBy(F.col("start_time").desc_nulls_last(), F.col("run_id").asc()).limit(1)
    return newest.select("run_id", "experiment", "run_name", "start_time",
                         F.col("params")["n_components"].try_cast("int").alias("n_components"))


def load_model(runs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
               keyword: str = EXPERIMENT_KEYWORD) -> Model | None:
    """The factors of ``latest_run``, or ``None`` when there is no finished run."""
    row = latest_run(runs, keyword).select("run_id").first()
    if row is None:
        return None
    run_id = row["run_id"]
    users = user_factors.where(F.col("run_id") == F.lit(run_id)).select("user_id", "features")
    movies = movie_factors.where(F.col("run_id") == F.lit(run_id)).select("movie_id", "features")
    return Model(run_id, users, movies)


def model_rows(model: Model | None, spark: SparkSession) -> DataFrame:
    """A model as long rows ``side, id, features``; no rows without a model."""
    if model is None:
        return spark.createDataFrame([], "side string, id bigint, features array<double>")
    return (model.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
            .unionByName(model.movies.select(F.lit("movie").alias("side"),
                                             F.col("movie_id").alias("id"), "features")))


def save_model(root: str, run_id: str, users: DataFrame, movies: DataFrame) -> Model:
    """Appends a run's factors to the factor tables under ``root``; returns them read back."""
    spark = users.sparkSession
    for name, df, key in (("user_factors", users, "user_id"), ("movie_factors", movies, "movie_id")):
        (df.select(F.lit(run_id).alias("run_id"), key, "features")
         .sortWithinPartitions(key)
         .write.mode("append").partitionBy("run_id").parquet(f"{root}/{name}"))
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{root}/{name}") \
        .where(F.col("run_id") == F.lit(run_id))
    return Model(run_id,
                 read("user_factors", schemas.USER_FACTORS).select("user_id", "features"),
                 read("movie_factors", schemas.MOVIE_FACTORS).select("movie_id", "features"))


def log_run(spark: SparkSession, root: str, run_id: str, experiment: str, run_name: str,
            status: str, start_time: _dt.datetime, end_time: _dt.datetime | None,
            params: dict[str, str], metrics: dict[str, float] | None) -> DataFrame:
    """Appends one run to ``<root>/model_runs`` and returns that row read back."""
    row = [(run_id, experiment, run_name, status, start_time, end_time,
            {k: str(v) for k, v in params.items()},
            None if metrics is None else {k: float(v) for k, v in metrics.items()})]
    df = spark.createDataFrame(row, schemas.MODEL_RUNS)
    df.coalesce(1).write.mode("append").parquet(f"{root}/model_runs")
    return spark.read.schema(schemas.MODEL_RUNS).parquet(f"{root}/model_runs") \
        .where(F.col("run_id") == F.lit(run_id))
