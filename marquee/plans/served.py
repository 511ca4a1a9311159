"""The recommendations that the app reads, and the jobs that write them.

One table per warehouse holds every user's list. The nightly training replaces it in full. Lists for
users who signed up since are written beside it and published together with it, so nobody else's rows
are written again. Of several lists for one user, the one written last counts. A job that fails
publishes nothing, so the lists and the model from before stay in use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import recommend as R
from marquee.operators import runs
from marquee.operators.factorization import MAX_ITER
from marquee.plans.batches import merge_requests
from marquee.plans.layers import Warehouse
from marquee.plans.model import train_on
from marquee.plans.refresh import NEXT_PATH
from marquee.sources import schemas
from marquee.sources.snapshots import (is_missing, new_token, publish, published, run_folder, warehouse_root,
                                       write_snapshot)
from marquee.sources.tables import Tables

LAYER, TABLE = "served", "recommendations"
SERVED_SCHEMA = ("user_id bigint, rank int, movie_id bigint, title string, score double, source string, "
                 "run_id string")


def served_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The published lists of all users; empty before the first were written."""
    paths = published(spark, root, LAYER).get(TABLE)
    if paths is None:
        return spark.createDataFrame([], SERVED_SCHEMA)
    lists, *added = [spark.read.schema(SERVED_SCHEMA).parquet(path) for path in paths.split(NEXT_PATH)]
    for later in added:
        lists = lists.join(later.select("user_id").distinct(), "user_id", "left_anti") \
            .select(*later.columns).unionByName(later)
    return lists


def serve(spark: SparkSession, root: str, lists: DataFrame, replace: bool) -> DataFrame:
    """Writes ``lists`` and publishes them: instead of all earlier ones, or beside them."""
    earlier = None if replace else published(spark, root, LAYER).get(TABLE)
    path = f"{root}/{TABLE}/v={new_token()}"
    columns = [f.name for f in StructType.fromDDL(SERVED_SCHEMA)]
    written = write_snapshot(lists.select(*columns), path, ["user_id", "rank"])
    publish(spark, root, LAYER, {TABLE: path if earlier is None else earlier + NEXT_PATH + path})
    return written


def _with_trained(spark: SparkSession, given: DataFrame, root: str, name: str, schema: StructType) -> DataFrame:
    """A table of the source folder's models with what was trained here since."""
    try:
        return given.unionByName(spark.read.schema(schema).parquet(f"{root}/{name}"))
    except AnalysisException as error:
        if is_missing(error):
            return given
        raise


def run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """All training runs: those of the given log, then those of this warehouse."""
    given = Tables(spark, source_dir).model_runs
    return _with_trained(spark, given, warehouse_root(spark, source_dir), "model_runs", schemas.MODEL_RUNS)


def newest_model(spark: SparkSession, source_dir: str) -> runs.Model | None:
    """The model of the newest finished run of ``run_log``."""
    t, root = Tables(spark, source_dir), warehouse_root(spark, source_dir)
    return runs.load_model(run_log(spark, source_dir),
                           _with_trained(spark, t.user_factors, root, "user_factors", schemas.USER_FACTORS),
                           _with_trained(spark, t.movie_factors, root, "movie_factors", schemas.MOVIE_FACTORS))


def retrain_and_serve(spark: SparkSession, source_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Nightly model job: trains on the current tables, logs the run as the newest, and replaces all
    users' recommendations by those of the new model. ``run_id`` is empty for users whose list comes
    from popularity."""
    t, root = Tables(spark, source_dir), warehouse_root(spark, source_dir)
    latest = run_log(spark, source_dir).agg(F.max("start_time")).first()[0]
    after = None if latest is None else latest.replace(microsecond=0) + _dt.timedelta(seconds=1)
    trained = train_on(spark, Warehouse(spark, source_dir).marts["mart_user_movie_matrix"], root,
                       max_iter=max_iter, not_before=after).first()
    model = newest_model(spark, source_dir)
    if model.run_id != trained["run_id"]:
        raise RuntimeError(f"run {trained['run_id']} was trained, but {model.run_id} is newer")
    lists = R.recommend(model, t.movies, t.ratings, t.watched_movies, t.users)
    of_model = F.when(F.col("source") == R.MODEL_SOURCE, F.lit(model.run_id))
    return serve(spark, root, lists.withColumn("run_id", of_model), replace=True)


def recommend_for_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the week's requests and adds lists by popularity for the users who signed up, so that
    they see recommendations before the next training."""
    t = Tables(spark, source_dir)
    merged = {name: table for name, (table, _) in
              merge_requests(t, run_folder(spark, "recommend_for_new_users")).items()}
    new = merged["users"].select("user_id").join(t.users.select("user_id"), "user_id", "left_anti")
    lists = R.recommend_popular(t.movies, merged["ratings"], merged["watched_movies"], new)
    return serve(spark, warehouse_root(spark, source_dir), lists.withColumn("run_id", F.lit(None).cast("string")),
                 replace=False).drop("run_id")
