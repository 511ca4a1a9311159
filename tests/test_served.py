"""The stored recommendations after training, after a failed training and for new users."""

import datetime as dt

import pytest

from marquee.operators import retention
from marquee.operators.factorization import interaction_matrix
from marquee.plans import batches, model, pages, served
from marquee.plans.layers import Warehouse
from marquee.sources.snapshots import warehouse_root, workspace
from marquee.sources.tables import Tables


def lists(df):
    found = {}
    for r in df.orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r)
    return found


def test_each_training_serves_its_own_model(spark, data_dir, monkeypatch):
    source = f"{data_dir}/sf0.001"
    root, t = warehouse_root(spark, source), Tables(spark, source)
    before = {r.run_id for r in served.run_log(spark, source).collect()}
    first = lists(served.retrain_and_serve(spark, source, max_iter=3))
    second = lists(served.retrain_and_serve(spark, source, max_iter=3))
    new = [r for r in served.run_log(spark, source).collect() if r.run_id not in before]
    assert len(new) == 2 and {r.run_id for r in served.run_log(spark, source).collect()} > before
    newest = served.newest_model(spark, source).run_id
    ids = lambda found: {r.run_id for rows in found.values() for r in rows if r.source == "ml_model_nmf"}
    assert ids(second) == {newest} and ids(first) == {r.run_id for r in new} - {newest}

    cells = interaction_matrix(Warehouse(spark, source).marts["mart_user_movie_matrix"]).collect()
    movies = {r.movie_id for r in cells} & {r.movie_id for r in t.movies.collect()}
    watched = {(r.user_id, r.movie_id) for r in t.watched_movies.collect()}
    popular = lists(model.recommend_popular(spark, source))
    assert second.keys() == {r.user_id for r in t.users.collect()}
    for user, rows in second.items():
        if rows[0].run_id is None:
            assert [r[:6] for r in rows] == [tuple(r) for r in popular[user]]
            continue
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True) and 0 <= scores[-1] and scores[0] <= 5
        assert all(r.movie_id in movies and (user, r.movie_id) not in watched for r in rows)
    assert all(second[u][0].run_id is None for u in second.keys() - {r.user_id for r in cells})

    def fail(*args, **kwargs):
        raise ValueError("no rank fits")
    monkeypatch.setattr(model, "fit", fail)
    with pytest.raises(ValueError):
        served.retrain_and_serve(spark, source)
    assert lists(served.served_recommendations(spark, root)) == second
    assert served.newest_model(spark, source).run_id == newest


def test_new_users_get_popular_movies_beside_the_other_lists(spark, data_dir):
    source = f"{data_dir}/odd"
    root, t = warehouse_root(spark, source), Tables(spark, source)
    old = served.serve(spark, root, spark.createDataFrame(
        [(1, 1, 5, "kept", 1.0, "fallback_sql", None)], served.SERVED_SCHEMA), replace=True).collect()
    found = lists(served.recommend_for_new_users(spark, source))
    tables = {name: table.collect() for name, (table, _) in
              batches.merge_requests(t, f"{workspace(spark)}/test_new_users").items()}
    new = {r.user_id for r in tables["users"]} - {r.user_id for r in t.users.collect()}
    rated = {}
    for r in tables["ratings"]:
        if r.rating is not None:
            rated.setdefault(r.movie_id, []).append(r.rating)
    means = {m: float(sum(v) / len(v)) for m, v in rated.items()}
    order = sorted(t.movies.collect(), key=lambda m: (-means.get(m.movie_id, 0), m.imdb_rating is not None,
                                                      -(m.imdb_rating or 0), m.movie_id))
    watched = {(r.user_id, r.movie_id) for r in tables["watched_movies"]}
    assert new and found.keys() == new
    for user, rows in found.items():
        best = [m for m in order if (user, m.movie_id) not in watched][:5]
        assert [(r.rank, r.movie_id, r.title) for r in rows] == \
            [(i, m.movie_id, m.title) for i, m in enumerate(best, 1)]
        assert [r.score for r in rows] == pytest.approx([means.get(m.movie_id, 0) for m in best])
    served.recommend_for_new_users(spark, source)  # once more: still one list for each user
    everyone = lists(served.served_recommendations(spark, root))
    assert everyone.keys() == new | {1} and everyone[1] == old
    assert all(len(rows) == len(found[user]) for user, rows in everyone.items() if user != 1)


def test_a_page_does_not_depend_on_the_other_users(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    everyone = pages.user_pages(spark, source).collect()
    user = everyone[0].user_id
    alone = pages.user_pages(spark, source, spark.createDataFrame([(user,), (user,), (-1,), (None,)], "user_id long"))
    assert sorted(map(str, alone.collect())) == sorted(str(r) for r in everyone if r.user_id == user)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_retried_requests_end_as_if_sign_ups_had_come_first(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    t = Tables(spark, source)
    retried = batches.retry_rejected_requests(spark, source).collect()
    places = spark._jvm.org.apache.hadoop.fs.Path(f"{workspace(spark)}/retry_rejected_requests")
    runs = places.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(places)
    run = max(str(status.getPath()) for status in runs)
    merged = batches.merge_requests(t, f"{workspace(spark)}/test_retries_{folder}")
    first = {"watch_events": batches.merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies),
             "rating_events": batches.merges.upsert_ratings(t.ratings, t.rating_events, t.users, t.movies)}
    for table, key, batch in (("watched_movies", "watched_id", "watch_events"), ("ratings", "rating_id", "rating_events")):
        wanted, rejected = merged[table]
        got = spark.read.parquet(f"{run}/{table}")
        assert sorted(map(str, got.drop(key).collect())) == sorted(map(str, wanted.drop(key).collect()))
        assert got.select(key).distinct().count() == got.count()
        reasons = {r.seq: r.reason for r in rejected.collect()}
        assert {r.seq: (r.first_reason, r.reason) for r in retried if r.batch == batch} == \
            {r.seq: (r.reason, reasons.get(r.seq)) for r in first[batch].rejected.collect()}
        left = spark.read.parquet(f"{run}/quarantine/{batch}").collect()
        assert {r.seq: r.reason for r in left} == reasons
    assert all(r.first_reason == r.reason or r.first_reason == "unknown_user" for r in retried)


def test_retention_counts_months_without_viewers(spark):
    day = lambda month, d=5: dt.datetime(2025 + (month - 1) // 12, (month - 1) % 12 + 1, d)
    users = spark.createDataFrame([(1, day(11)), (2, day(11, 30)), (3, day(13)), (4, None), (5, day(15))],
                                  "user_id long, created_at timestamp_ntz")
    watched = spark.createDataFrame([(1, day(12)), (1, day(12, 9)), (1, day(10)), (3, day(13)), (4, day(13)), (9, day(14)),
                                     (2, None)], "user_id long, watched_at timestamp_ntz")
    rows = {(str(r.cohort_month), r.months_since): (r.cohort_users, r.viewers, r.retention)
            for r in retention.viewer_retention(users, watched).collect()}
    assert rows == {("2025-11-01", 0): (2, 0, 0), ("2025-11-01", 1): (2, 1, 0.5), ("2025-11-01", 2): (2, 0, 0),
                    ("2025-11-01", 3): (2, 0, 0), ("2026-01-01", 0): (1, 1, 1), ("2026-01-01", 1): (1, 0, 0)}
    assert retention.viewer_retention(users, watched.where("user_id = 2")).count() == 0
