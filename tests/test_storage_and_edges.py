"""Lasting tables of a source folder, and edge cases of single operators."""

import datetime as dt
import time

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_age
from marquee.operators import catalog, scoring
from marquee.operators import marts as M
from marquee.plans import model, refresh, warehouse
from marquee.plans.layers import Warehouse
from marquee.sources import schemas, snapshots
from marquee.sources.snapshots import published, warehouse_root


def test_a_second_load_replaces_the_first(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    root = warehouse_root(spark, source)
    first = refresh.load_raw_users(spark, source)
    before = published(spark, root, "raw")["users"]
    second = refresh.load_raw_users(spark, source)
    after = published(spark, root, "raw")["users"]
    assert before != after and first.count() == second.count() == spark.read.parquet(after).count()


def test_a_failed_build_leaves_the_old_marts(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    root = warehouse_root(spark, source)
    mart = warehouse.mart_movies(spark, source)
    warehouse.mart_users(spark, source)
    before = published(spark, root, "mart")
    raw = {t: Warehouse(spark, source).raw[t] for t in ("users", "movies", "watched_movies", "ratings")}
    raw["ratings"] = raw["ratings"].withColumn("liked", F.raise_error(F.lit("made up")).cast("int"))
    with pytest.raises(Exception, match="made up"):
        refresh.build_and_publish_marts(spark, root, raw)
    assert published(spark, root, "mart") == before
    assert refresh.published_marts(spark, root)["mart_movies"].count() == mart.count()


def test_staging_views_are_registered(spark, data_dir):
    view = warehouse.stg_movies(spark, f"{data_dir}/sf0.001")
    assert spark.table("stg_movies").count() == view.count()


def test_the_newest_training_is_served_and_failures_are_logged(spark, data_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(snapshots, "workspace", lambda spark: str(tmp_path))  # a log without other tests' runs
    source = f"{data_dir}/sf0.001"
    root = warehouse_root(spark, source)
    mart = Warehouse(spark, source).marts["mart_user_movie_matrix"]
    ids = []
    for _ in range(2):
        ids.append(model.train_on(spark, mart, root, max_iter=2).first().run_id)
        time.sleep(1.1)  # start times are whole seconds

    def fail(*args, **kwargs):
        raise RuntimeError("made up")

    monkeypatch.setattr(model, "fit", fail)
    with pytest.raises(RuntimeError):
        model.train_on(spark, mart, root)
    runs = spark.read.schema(schemas.MODEL_RUNS).parquet(f"{root}/model_runs")
    assert sorted(r.status for r in runs.collect()) == ["FAILED", "FINISHED", "FINISHED"]
    assert model.runs.latest_run(runs).first().run_id == ids[1]
    assert "ml_model_nmf" in {r.source for r in model.recommend_from_warehouse(spark, source).collect()}


def test_the_mart_stamp_does_not_depend_on_the_time_zone(spark, data_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        staged = Warehouse(spark, f"{data_dir}/sf0.001").staged
        stamp = M.mart_ratings_aggregated(staged["stg_ratings"], staged["stg_movies"], dt.datetime(2026, 1, 8))
        assert stamp.select(F.col("last_updated").cast("string")).first()[0] == "2026-01-08 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_an_age_with_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("35\n",), ("35",)], "age string").select(parse_age("age"))
    assert [r[0] for r in rows.collect()] == [0, 35]


def test_an_empty_catalogue_has_one_empty_page(spark):
    summary = catalog.page_summary(spark.createDataFrame([], schemas.MOVIES)).collect()
    assert [tuple(r) for r in summary] == [(None, 0, 1)]


def test_history_of_chosen_users(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    everyone = catalog.watched_history(read("watched_movies"), read("movies"))
    chosen = everyone.select("user_id").orderBy("user_id").distinct().limit(3)
    chosen = spark.createDataFrame(chosen.collect(), "user_id bigint")
    got = catalog.watched_history(read("watched_movies"), read("movies"), users=chosen).collect()
    assert sorted(map(str, got)) == sorted(map(str, everyone.join(chosen, "user_id").select(everyone.columns).collect()))


def test_equal_means_are_equal_numbers(spark):
    # made-up ratings whose sums depend on their order when added as doubles
    values = [1.1, 2.3, 3.7, 4.9, 1.3, 2.7]
    rows = [(m, v) for m, order in ((1, values), (2, values[::-1]), (3, sorted(values))) for v in order]
    ratings = spark.createDataFrame(rows, "movie_id long, rating double") \
        .withColumn("rating", F.col("rating").cast("decimal(2,1)"))
    assert len({r.popularity for r in M.movie_popularity(ratings.select("movie_id").distinct(), ratings).collect()}) == 1


def test_factors_of_different_length_fail(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0])], "user_id long, features array<double>")
    movies = spark.createDataFrame([(5, [1.0])], "movie_id long, features array<double>")
    with pytest.raises(PythonException, match="features"):
        scoring.top_n_scores(users, movies).collect()
