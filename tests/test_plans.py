"""Physical plans: pushdown reaches the scan, and nothing runs as a cross product or a
row-at-a-time Python UDF."""

import pytest

from marquee.operators import recommend, runs
from marquee.plans import model, reports
from marquee.plans.batches import MART_SORT_KEYS
from marquee.plans.layers import Warehouse
from marquee.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_factors_filter_is_pushed_into_the_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    model = runs.load_model(t.model_runs, t.user_factors, t.movie_factors)
    plan = _plan(model.users)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


@pytest.mark.parametrize("job", [reports.interaction_heatmap, reports.top_n_per_user,
                                 reports.movie_popularity, model.recommend_popular,
                                 model.recommend_model, model.recommend_offline])
def test_no_cartesian_products_or_python_row_udfs(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("mart", MART_SORT_KEYS)
def test_marts_join_by_keys(spark, data_dir, mart):
    # The plan before the mart is stored: a stored one is a plain scan.
    df = Warehouse(spark, f"{data_dir}/sf0.01").marts[mart]
    df.collect()
    plan = _plan(df)
    assert "Join" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "BatchEvalPython" not in plan


def test_recommend_scores_each_pair_once(spark, data_dir, monkeypatch):
    calls = []
    score = recommend.top_n_scores
    monkeypatch.setattr(recommend, "top_n_scores", lambda *a, **k: calls.append(1) or score(*a, **k))
    t = Tables(spark, f"{data_dir}/sf0.01")
    made = runs.load_model(t.model_runs, t.user_factors, t.movie_factors)
    recs = recommend.recommend(made, t.movies, t.ratings, t.watched_movies, t.users)
    recs.collect()
    assert len(calls) == 1 and "_score_block" not in _plan(recs) and "MapInArrow run" not in _plan(recs)


def test_mart_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(Warehouse(spark, f"{data_dir}/sf0.01").marts["mart_users"])
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


def test_top_n_is_limited_before_the_shuffle(spark, data_dir):
    df = reports.top_n_per_user(spark, f"{data_dir}/sf0.01")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_recommendation_coverage_adds_up(spark, data_dir):
    from marquee.plans import model
    rows = {r.source: r for r in model.recommendation_coverage(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rows) == {"ml_model_nmf", "fallback_sql", "all"}
    assert rows["all"].users == rows["ml_model_nmf"].users + rows["fallback_sql"].users
    assert rows["all"].rows == rows["ml_model_nmf"].rows + rows["fallback_sql"].rows
    assert 0 < rows["all"].user_share <= 1 and 0 < rows["all"].catalogue_share <= 1
