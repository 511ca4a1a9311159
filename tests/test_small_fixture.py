"""A small catalogue made up for the test, with values worked out by hand. It has watches
without a rating, ratings without a watch, a rating without a value and an idle user."""

import datetime as dt
from decimal import Decimal

import pytest

from marquee.operators import factorization as NF
from marquee.operators import catalog, recommend as R
from marquee.operators.runs import Model
from marquee.plans.layers import Warehouse
from marquee.sources import schemas

T0 = dt.datetime(2025, 3, 1)
USERS = {1: "AM", 2: "AM", 3: "SC", 4: "GO", 5: "GO", 6: "SC"}  # user 6 never did anything
MOVIES = {11: ("Comedy", "6.1"), 12: ("Comedy", "7.4"), 13: ("Mystery", "5.5"), 14: ("Mystery", "8.0"),
          15: ("Western", None), 16: ("Comedy", "6.1"), 17: ("Western", "7.9")}
WATCHED = [(1, 11), (1, 12), (2, 11), (2, 13), (3, 14), (4, 11), (5, 16)]
RATINGS = {(1, 11): ("2.5", False), (1, 12): ("4.5", True), (2, 11): ("3.5", False),
           (3, 14): (None, False), (4, 15): ("5.0", True), (5, 17): ("1.5", False)}


@pytest.fixture(scope="module")
def fixture(spark):
    number = lambda text: None if text is None else Decimal(text)
    users = spark.createDataFrame(
        [(u, f"guest{u}", f"guest{u}@test.invalid", f"Given{u}", f"Family{u}", f"Town{u}", state, "Brazil",
          30 + u, T0, T0) for u, state in USERS.items()], schemas.USERS)
    movies = spark.createDataFrame(
        [(m, f"Reel {m}", f"Plot {m}", genre, 2000 + m, f"Maker {m}", 80 + m, number(score), T0)
         for m, (genre, score) in MOVIES.items()], schemas.MOVIES)
    watched = spark.createDataFrame([(i, u, m, T0 + dt.timedelta(hours=i)) for i, (u, m) in enumerate(WATCHED, 1)],
                                    schemas.WATCHED_MOVIES)
    ratings = spark.createDataFrame([(i, u, m, number(r), liked, T0 + dt.timedelta(hours=i))
                                     for i, ((u, m), (r, liked)) in enumerate(RATINGS.items(), 1)], schemas.RATINGS)
    house = Warehouse(spark, "unused", sources={"users": users, "movies": movies,
                                                "watched_movies": watched, "ratings": ratings})
    return house, users, movies, watched, ratings


def test_interaction_mart(fixture):
    rows = {(r.user_id, r.movie_id): r for r in fixture[0].marts["mart_user_movie_matrix"].collect()}
    assert set(rows) == set(WATCHED) | set(RATINGS)
    assert {pair for pair, r in rows.items() if not r.watched} == {(4, 15), (5, 17)}
    scores = {pair: round(r.interaction_score, 6) for pair, r in rows.items() if r.interaction_score}
    assert scores == {(1, 11): 1.75, (1, 12): 3.45, (2, 11): 2.45, (4, 15): 3.8, (5, 17): 1.05}


def test_browse_page(fixture):
    page = catalog.browse_movies(fixture[2], None, limit=3, offset=2).orderBy("position").collect()
    assert [r.movie_id for r in page] == [17, 12, 11]


def _lists(rows):
    lists = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r.movie_id)
    return lists


def test_popularity_fallback(fixture):
    _, users, movies, watched, ratings = fixture
    got = _lists(R.recommend_popular(movies, ratings, watched, users, n=3).collect())
    assert got[1] == [15, 17, 14] and got[2] == [15, 12, 17] and got[4] == [15, 12, 17]
    assert got[6] == [15, 12, 11]


def test_matrix_shape_and_rank(fixture):
    stats = NF.matrix_stats(NF.interaction_matrix(fixture[0].marts["mart_user_movie_matrix"])).first()
    assert (stats.num_users, stats.num_movies) == (5, 7)
    assert stats.sparsity == pytest.approx(1 - 5 / 35)
    assert NF.choose_rank(stats.num_users, stats.num_movies) == 4


def test_model_recommendations_fall_back_per_user(spark, fixture):
    _, users, movies, watched, ratings = fixture
    # made-up factors; movie 99 is not in the catalogue, and user 1 has watched the others
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 2.0])],
                               "user_id long, features array<double>")
    mf = spark.createDataFrame([(11, [1.0, 0.0]), (12, [0.5, 0.5]), (99, [1.0, 1.0])],
                               "movie_id long, features array<double>")
    out = R.recommend(Model("made-up", uf, mf), movies, ratings, watched, users).collect()
    assert {r.user_id for r in out if r.source == "fallback_sql"} == {1, 4, 5, 6}
    assert _lists(out)[1] == [15, 17, 14, 16, 13]
    assert [(r.rank, r.movie_id, r.score) for r in out if r.user_id == 2] == [(1, 12, 0.0)]
    assert sorted((r.rank, r.movie_id, r.score) for r in out if r.user_id == 3) == [(2, 12, 2.5), (3, 11, 0.0)]
