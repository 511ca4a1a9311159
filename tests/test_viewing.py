"""Sittings, ratings before a watch and distinct viewers, on tables made up for the test in which one
user holds a third of all rows."""

import datetime as dt
import random

import pytest

from marquee.operators import timelines, viewers

START = dt.datetime(2026, 1, 1)


@pytest.fixture
def watches():
    rnd = random.Random(8)
    rows = []
    for seq in range(900):
        user = 7 if seq % 3 == 0 else rnd.choice([None, *range(1, 40)])
        time = None if rnd.random() < 0.02 else START + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20, 30))
        rows.append((seq, user, rnd.choice([None, *range(5)]), time))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id long, movie_id long, watched_at timestamp_ntz").repartition(4)


@pytest.mark.parametrize("hours", [3, 24 * 30])
def test_sessions_equal_a_sequential_pass(spark, watches, hours):
    expected, last = {}, (None, None)
    for _, user, movie, time in sorted((r for r in watches if r[1] and r[3]), key=lambda r: (r[1], r[3])):
        if user != last[0]:
            session = 0
        if user != last[0] or time - last[1] > dt.timedelta(hours=hours):
            session += 1
            expected[user, session] = [time, time, 0, set()]
        found = expected[user, session]
        found[1], found[2] = time, found[2] + 1
        found[3] |= {movie} - {None}
        last = user, time
    rows = timelines.viewing_sessions(table(spark, watches), hours).collect()
    assert {(r.user_id, r.session): (r.started_at, r.ended_at, r.requests, r.movies) for r in rows} == {
        key: (a, b, n, len(movies)) for key, (a, b, n, movies) in expected.items()}
    assert timelines.viewing_sessions(table(spark, watches).limit(0)).count() == 0


@pytest.mark.parametrize("n_ratings", [0, 3, 400])
def test_rating_before_watch_equals_brute_force(spark, watches, n_ratings):
    rnd = random.Random(n_ratings)
    ratings = [(rnd.choice([None, 7, 7, *range(1, 40)]), i, float(rnd.randrange(1, 6)),
                None if i % 50 == 9 else START + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20, 30)), i % 2, i)
               for i in range(n_ratings)]
    given = spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at timestamp_ntz, "
                                           "priority int, id long")
    found = {r.seq: (r.user_id, r.movie_id, r.watched_at, r.rated_movie_id, r.rated_at)
             for r in timelines.rating_before_watch(table(spark, watches), given).collect()}
    expected = {}
    for seq, user, movie, time in watches:
        before = [(at, priority, i, m) for u, m, _, at, priority, i in ratings if u and u == user and at and time and at < time]
        last = max(before, default=(None, None, None, None))
        expected[seq] = (user, movie, time, last[3], last[0])
    assert found == expected


def test_daily_summaries_answer_any_span(spark, watches, tmp_path):
    users = spark.createDataFrame([(i, "SP" if i % 2 else None) for i in range(1, 30)], "user_id long, state string")
    movies = spark.createDataFrame([(i, ["Drama", "drama", None][i % 3]) for i in range(4)], "movie_id long, genre string")
    path, late = str(tmp_path / "summaries"), 600
    viewers.add_daily_summaries(table(spark, watches[:late]), users, movies, path)
    before = set(spark.read.parquet(path).inputFiles())
    viewers.add_daily_summaries(table(spark, watches[late:] + watches[:50]), users, movies, path)
    stored = spark.read.parquet(path)
    assert before < set(stored.inputFiles())
    for first, last in ((None, None), (dt.date(2026, 1, 3), dt.date(2026, 1, 5)), (dt.date(2027, 1, 1), None)):
        groups = {}
        for _, user, movie, time in watches:
            if user and user < 30 and movie is not None and movie < 4 and time and \
                    (first is None or time.date() >= first) and (last is None or time.date() <= last):
                genre, state = ["Drama", "drama", None][movie % 3], "SP" if user % 2 else None
                for key in (("all", None, None), ("genre", genre, None), ("state", None, state), ("both", genre, state)):
                    groups.setdefault(key, set()).add(user)
        found = {(r.level, r.genre, r.state): r.viewers for r in viewers.distinct_viewers(stored, first, last).collect()}
        assert found.keys() == groups.keys()
        assert all(abs(n - len(groups[key])) <= max(1, 0.05 * len(groups[key])) for key, n in found.items())
