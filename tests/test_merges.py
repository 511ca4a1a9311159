import datetime as dt
from decimal import Decimal

import pytest

from marquee.operators import merges
from marquee.sources import schemas
from marquee.sources.tables import Tables
from tests import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_dir, request):
    return Tables(spark, f"{data_dir}/{request.param}")


def test_insert_users_matches_one_request_at_a_time(tables):
    result = merges.insert_users(tables.users, tables.user_signups)
    got = {r.seq: (r.reason, None if r.user_id is None else (r.user_id, r.country, r.age))
           for r in result.decisions.collect()}
    assert got == brute.insert_users(_rows(tables.users), _rows(tables.user_signups))
    assert result.table.count() == tables.users.count() + sum(1 for v in got.values() if v[0] is None)


def test_mark_watched_matches_one_request_at_a_time(tables):
    result = merges.mark_watched(tables.watched_movies, tables.watch_events, tables.users, tables.movies)
    user_ids = {r.user_id for r in tables.users.select("user_id").collect()}
    movie_ids = {r.movie_id for r in tables.movies.select("movie_id").collect()}
    watched = _rows(tables.watched_movies)
    new, reasons = brute.mark_watched(watched, _rows(tables.watch_events), user_ids, movie_ids)
    want = {(w["user_id"], w["movie_id"]): (w["watched_id"], w["watched_at"]) for w in watched}
    want.update(new)
    got = {(r.user_id, r.movie_id): (r.watched_id, r.watched_at) for r in result.table.collect()}
    assert got == want
    assert {r.seq: r.reason for r in result.decisions.collect()} == reasons


def test_upsert_ratings_matches_one_request_at_a_time(tables):
    result = merges.upsert_ratings(tables.ratings, tables.rating_events, tables.users, tables.movies)
    user_ids = {r.user_id for r in tables.users.select("user_id").collect()}
    movie_ids = {r.movie_id for r in tables.movies.select("movie_id").collect()}
    want, reasons = brute.upsert_ratings(_rows(tables.ratings), _rows(tables.rating_events), user_ids, movie_ids)
    got = {(r.user_id, r.movie_id): [r.rating_id, r.rating, r.liked, r.rated_at] for r in result.table.collect()}
    assert got == want
    assert {r.seq: r.reason for r in result.decisions.collect()} == reasons


def test_replaying_a_batch_changes_nothing(spark, tables):
    first = merges.mark_watched(tables.watched_movies, tables.watch_events, tables.users, tables.movies)
    table = spark.createDataFrame(first.table.collect(), schemas.WATCHED_MOVIES)
    again = merges.mark_watched(table, tables.watch_events, tables.users, tables.movies).table
    assert sorted(again.collect()) == sorted(table.collect())
    rated = merges.upsert_ratings(tables.ratings, tables.rating_events, tables.users, tables.movies)
    rtable = spark.createDataFrame(rated.table.collect(), schemas.RATINGS)
    ragain = merges.upsert_ratings(rtable, tables.rating_events, tables.users, tables.movies).table
    assert sorted(ragain.collect()) == sorted(rtable.collect())
    users = merges.insert_users(tables.users, tables.user_signups).table
    utable = spark.createDataFrame(users.collect(), schemas.USERS)
    assert merges.insert_users(utable, tables.user_signups).decisions.where("accepted").count() == 0


T0 = dt.datetime(2026, 1, 2, 10, 0, 0)


def test_small_rating_batch_edge_cases(spark):
    users = spark.createDataFrame([(1, "ana", "ana@x", "Ana", "Lima", "Rio", "RJ", "Brazil", 30, T0, T0)],
                                  schemas.USERS)
    movies = spark.createDataFrame([(10, "A", None, "Drama", 2000, None, 90, Decimal("8.0"), T0)], schemas.MOVIES)
    ratings = spark.createDataFrame([(7, 1, 10, Decimal("2.0"), False, T0)], schemas.RATINGS)
    # made-up requests: out of range, too many decimals, a given flag against the rating,
    # an unknown movie, and a repeated delivery of one request
    batch = spark.createDataFrame([
        (1, 1, 10, 0.9, None, T0), (2, 1, 10, 5.1, None, T0), (3, 1, 10, 3.96, None, T0),
        (4, 1, 11, 4.0, None, T0), (5, 1, 10, 5.0, False, T0), (5, 1, 10, 5.0, False, T0),
        (6, None, 10, 4.0, None, T0), (7, 1, 10, None, True, T0),
    ], schemas.RATING_EVENTS)
    checked = {r.seq: (r.reason, r.rating_stored, r.liked_stored)
               for r in merges.validate_ratings(batch).collect()}
    assert checked[1][0] == "out_of_range" and checked[2][0] == "out_of_range"
    assert checked[3] == (None, Decimal("4.0"), False)
    assert checked[5] == (None, Decimal("5.0"), False)
    assert checked[6][0] == "missing_field" and checked[7][0] == "missing_field"
    result = merges.upsert_ratings(ratings, batch, users, movies)
    reasons = {r.seq: r.reason for r in result.decisions.collect()}
    assert reasons[4] == "unknown_movie" and len(reasons) == 7
    rows = result.table.collect()
    assert [(r.rating_id, r.rating, r.liked) for r in rows] == [(7, Decimal("5.0"), False)]


def test_small_signup_batch_edge_cases(spark):
    users = spark.createDataFrame([(5, "taken", "taken@x", "T", "U", "Rio", "RJ", "Brazil", 20, T0, T0)],
                                  schemas.USERS)
    # made-up sign-ups: a taken email, a near copy differing in case, an over-long state,
    # a missing city, a name taken by an earlier request that was itself rejected as taken
    batch = spark.createDataFrame([
        (1, "new1", "taken@x", "A", "B", "Rio", "RJ", None, "30", T0),
        (2, "Taken", "other@x", "A", "B", "Rio", "RJ", "", " 31 ", T0),
        (3, "new3", "n3@x", "A", "B", "Rio", "São Paulo", None, "1", T0),
        (4, "new4", "n4@x", "A", "B", None, "SP", None, "1", T0),
        (5, "new1", "n5@x", "A", "B", "Rio", "SP", "Chile", "٣٥", T0),
    ], schemas.USER_SIGNUPS)
    got = {r.seq: (r.reason, r.user_id, r.country, r.age)
           for r in merges.insert_users(users, batch).decisions.collect()}
    assert got[1][0] == "taken"
    assert got[2] == (None, 6, "Brazil", 0)
    assert got[3][0] == "too_long" and got[4][0] == "missing_field"
    assert got[5][0] == "taken"


def test_cascade_delete_splits_orphans(spark):
    users = spark.createDataFrame([(1, "a", "a@x", None, None, None, None, None, 0, T0, T0)], schemas.USERS)
    movies = spark.createDataFrame([(10, "A", None, None, None, None, None, None, T0)], schemas.MOVIES)
    watched = spark.createDataFrame([(1, 1, 10, T0), (2, 2, 10, T0), (3, 1, 11, T0), (4, 2, 11, T0)],
                                    schemas.WATCHED_MOVIES)
    kept, removed = merges.cascade_delete(watched, "watched", "watched_id", users, movies)
    assert [r.watched_id for r in kept.collect()] == [1]
    assert sorted((r.row_id, r.missing) for r in removed.collect()) == [(2, "user"), (3, "movie"), (4, "both")]


def test_large_batch_path_gives_the_same_tables(spark, data_dir, monkeypatch):
    t = Tables(spark, f"{data_dir}/odd")
    broadcast_watch = merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies).table.collect()
    broadcast_rate = merges.upsert_ratings(t.ratings, t.rating_events, t.users, t.movies).table.collect()
    monkeypatch.setattr(merges, "BROADCAST_ROWS", 0)
    shuffled_watch = merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies).table.collect()
    shuffled_rate = merges.upsert_ratings(t.ratings, t.rating_events, t.users, t.movies).table.collect()
    assert sorted(broadcast_watch) == sorted(shuffled_watch)
    assert sorted(broadcast_rate) == sorted(shuffled_rate)
