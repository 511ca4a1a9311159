"""Folding in users, similar movies and back-tests, on small tables made up for the test."""

from itertools import combinations

import numpy as np
import pytest

from marquee.operators import backtest, fold_in, similar
from marquee.operators.runs import Model
from marquee.plans import refresh, serving
from marquee.sources.snapshots import publish, write_snapshot
from marquee.sources.tables import Tables


def least_error(g, b):
    """The least ``w g w - 2 b w`` with ``w >= 0``, over all sets of positive factors."""
    best = 0.0
    for size in range(1, len(b) + 1):
        for support in map(list, combinations(range(len(b)), size)):
            w = np.linalg.lstsq(g[np.ix_(support, support)], b[support], rcond=None)[0]
            if (w >= 0).all():
                best = min(best, w @ g[np.ix_(support, support)] @ w - 2 * b[support] @ w)
    return best


@pytest.mark.parametrize("k", [1, 3, 7])
def test_solutions_have_the_least_error(k):
    rng = np.random.default_rng(k)
    h = rng.random((40, k)) * (rng.random((40, k)) < 0.6)
    if k == 7:
        h[:, 6] = h[:, 5]  # several solutions
        h[:, 4] = 0
    g = h.T @ h
    b = np.concatenate([rng.random((60, 40)) @ h, rng.normal(size=(60, k)), np.zeros((1, k))])
    w = fold_in.non_negative_solutions(g, b)
    assert (w >= 0).all()
    for row, found in zip(b, w):
        least = least_error(g, row)
        assert found @ g @ found - 2 * row @ found <= least + 1e-9 * (1 + abs(least))


def test_folded_users_fit_all_movies_of_the_model(spark):
    movies = {10: [1.0, 0.0], 11: [0.5, 1.0], 12: [0.0, 2.0], 13: [0.0, 0.0]}
    model = Model("r", spark.createDataFrame([(1, [1.0, 1.0])], "user_id long, features array<double>"),
                  spark.createDataFrame(list(movies.items()), "movie_id long, features array<double>"))
    cells = [(1, 10, 3.0), (2, 10, 3.0), (2, 12, 1.0), (2, 99, 3.0), (3, 99, 2.0), (4, 10, 0.0), (5, 11, 2.0), (6, 11, 2.0)]
    matrix = spark.createDataFrame(cells, "user_id long, movie_id long, value double")
    users = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, 7)], "user_id long")
    found = {r.user_id: r for r in fold_in.fold_in_users(model, matrix, users).collect()}
    assert found.keys() == {2, 5}  # 1 is known, 3 and 4 have no positive cell here, 6 is no user
    h = np.array(list(movies.values()))
    for user_id, v in ((2, [3.0, 0, 1.0, 0]), (5, [0, 2.0, 0, 0])):
        error = np.sum((np.array(v) - h @ np.array(found[user_id].features)) ** 2)
        assert abs(found[user_id].squared_error - error) < 1e-9
        assert error <= least_error(h.T @ h, np.array(v) @ h) + np.sum(np.square(v)) + 1e-9


def test_folded_users_are_served_by_the_model(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    folded = {r.user_id for r in serving.fold_in_users(spark, source).collect()}
    again = {r.user_id for r in serving.fold_in_users(spark, source).collect()}
    t = Tables(spark, source)
    known = {r.user_id for r in t.user_factors.collect()}
    assert folded and folded == again
    model = serving.serving_model(spark, source)
    assert model.users.count() == model.users.select("user_id").distinct().count()
    source_of = {r.user_id: r.source for r in serving.recommend_with_folded_users(spark, source).collect()}
    assert {source_of[u] for u in folded} == {"ml_model_nmf"}
    assert "fallback_sql" in source_of.values() and not folded & known - folded


@pytest.mark.parametrize("per_tile", [1000, 7, 3])
def test_similar_movies_equal_brute_force(spark, monkeypatch, per_tile):
    monkeypatch.setattr(similar, "STRIP", 4)
    rng = np.random.default_rng(3)
    h = rng.integers(0, 3, (40, 3)).astype(float)  # many movies with the same direction
    h[20:30] = h[:10] * 3.7
    factors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(h)], "movie_id long, features array<double>")
    movies = spark.createDataFrame([(i, f"t{i % 5}") for i in range(2, 45)], "movie_id long, title string")
    unit = {i: row / np.sqrt(row @ row) for i, row in enumerate(h) if i > 1 and row.any()}
    expected = set()
    for i in unit:
        order = sorted((-round(float(unit[i] @ unit[j]), 9), j) for j in unit if j != i)[:5]
        expected |= {(i, rank, j, f"t{j % 5}", -s) for rank, (s, j) in enumerate(order, 1)}
    found = similar.similar_movies(factors, movies, 5, per_tile).collect()
    assert {(*tuple(r)[:4], round(r.similarity, 9)) for r in found} == expected
    both = {(r.movie_id, r.similar_movie_id): r.similarity for r in found}
    assert all(both[b, a] == s for (a, b), s in both.items() if (b, a) in both)
    assert similar.similar_movies(factors.limit(0), movies).count() == 0


def test_ranking_measures(spark):
    recs = "user_id long, rank int, movie_id long"
    one = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10), (3, 1, 10)], recs)
    two = spark.createDataFrame([(1, 1, 20), (2, 1, 12), (2, 2, 10)], recs)
    watched = spark.createDataFrame([(1, 11), (1, 12), (2, 13), (3, 10), (4, 10)], "user_id long, movie_id long")
    found = {r.source: tuple(r)[1:] for r in backtest.ranking_measures({"one": one, "two": two}, watched).collect()}
    assert found == {"one": (2, 3, 1, 1 / 3, 0.25, 0.5, 0.25), "two": (2, 3, 0, 0.0, 0.0, 0.0, 0.0)}
    nobody = backtest.ranking_measures({"one": one, "two": two}, watched.limit(0)).collect()
    assert sorted(tuple(r) for r in nobody) == [("one", 0, 0, 0, *[None] * 4), ("two", 0, 0, 0, *[None] * 4)]


def test_an_empty_published_mart_is_reported(spark, data_dir, tmp_path):
    root = str(tmp_path)
    rows = spark.range(3).selectExpr("id AS user_id")
    paths = {}
    for name, df in (("mart_users", rows), ("mart_movies", rows.limit(0)), ("mart_ratings_aggregated", rows)):
        paths[name] = f"{root}/{name}"
        write_snapshot(df, paths[name])
    publish(spark, root, "mart", paths)
    found = {r.mart: (r.row_count, r.ok) for r in refresh.confirm_published_marts(spark, root).collect()}
    assert found == {"mart_users": (3, True), "mart_movies": (0, False), "mart_ratings_aggregated": (3, True),
                     "mart_user_movie_matrix": (0, False)}
    assert all(r.ok for r in refresh.check_marts_not_empty(spark, f"{data_dir}/sf0.001").collect())
