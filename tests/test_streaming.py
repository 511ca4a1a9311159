import tempfile

from pyspark.sql import functions as F

from marquee.operators import merges
from marquee.sources.tables import Tables
from marquee.streaming import merges as streaming


def _split_source(spark, source, table, parts):
    """A copy of ``source`` whose ``table`` is a folder of files written in order of
    descending seq, so later micro-batches carry earlier requests."""
    folder = tempfile.mkdtemp(prefix="marquee-stream-")
    t = Tables(spark, source)
    for name in ("users", "movies", "watched_movies", "ratings"):
        t[name].write.parquet(f"{folder}/{name}.parquet")
    events = t[table]
    bounds = events.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    edges = [hi - i * step for i in range(parts + 1)]
    return folder, events, edges


def _append(events, folder, table, upper, lower):
    chunk = events.where((F.col("seq") < upper) & (F.col("seq") >= lower))
    chunk.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _resumed(spark, source, table, job, parts=3):
    """The result of ``job`` after a first run saw one part of ``table`` and a restart the
    rest, and the folder of the stream."""
    folder, events, edges = _split_source(spark, source, table, parts)
    root = tempfile.mkdtemp(prefix="marquee-stream-state-")
    _append(events, folder, table, edges[0], edges[1])
    job(spark, folder, root=root, max_files_per_trigger=1).count()
    for i in range(1, parts):
        _append(events, folder, table, edges[i], edges[i + 1])
    return job(spark, folder, root=root, max_files_per_trigger=1), root


def _reasons(requests):
    return {r.seq: r.reason for r in requests.collect()}


def test_watch_stream_matches_batch_and_resumes(spark, data_dir):
    source = f"{data_dir}/odd"
    folder, events, edges = _split_source(spark, source, "watch_events", 4)
    root = tempfile.mkdtemp(prefix="marquee-stream-state-")
    for i in range(2):
        _append(events, folder, "watch_events", edges[i], edges[i + 1])
    streaming.stream_watch_events(spark, folder, root=root, max_files_per_trigger=1).count()
    for i in range(2, 4):
        _append(events, folder, "watch_events", edges[i], edges[i + 1])
    got = streaming.stream_watch_events(spark, folder, root=root, max_files_per_trigger=1)
    t = Tables(spark, source)
    want = merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies).table
    key = lambda df: sorted((r.user_id, r.movie_id, r.watched_at) for r in df.collect())
    assert key(got) == key(want)
    ids = [r.watched_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    again = streaming.stream_watch_events(spark, folder, root=root, max_files_per_trigger=1)
    assert key(again) == key(want)
    judged = merges.reference_reasons(t.watch_events, t.users, t.movies)
    assert _reasons(streaming.rejections(spark, root)) == _reasons(judged.where("reason IS NOT NULL"))


def test_rating_stream_matches_batch_after_a_restart(spark, data_dir):
    source = f"{data_dir}/odd"
    got, root = _resumed(spark, source, "rating_events", streaming.stream_rating_events)
    t = Tables(spark, source)
    want = merges.upsert_ratings(t.ratings, t.rating_events, t.users, t.movies).table
    key = lambda df: sorted((r.user_id, r.movie_id, r.rating, r.liked, r.rated_at) for r in df.collect())
    assert key(got) == key(want)
    judged = merges.judge_ratings(t.rating_events, t.users, t.movies)
    assert _reasons(streaming.rejections(spark, root)) == _reasons(judged.where("reason IS NOT NULL"))


def test_signup_stream_judges_in_seq_order_across_batches_and_a_restart(spark, data_dir):
    source = f"{data_dir}/odd"
    got, _ = _resumed(spark, source, "user_signups", streaming.stream_user_signups)
    t = Tables(spark, source)
    want = merges.insert_users(t.users, t.user_signups).table
    key = lambda df: sorted((r.username, r.email, r.country, r.age) for r in df.collect())
    assert key(got) == key(want)


def test_watch_stream_with_rocksdb_state(spark, data_dir):
    from marquee.session import cluster_conf
    conf = cluster_conf(1, 8)
    keys = ["spark.sql.streaming.stateStore.providerClass",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"]
    for key in keys:
        spark.conf.set(key, conf[key])
    try:
        source = f"{data_dir}/sf0.001"
        got = streaming.stream_watch_events(spark, source)
        t = Tables(spark, source)
        want = merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies).table
        key = lambda df: sorted((r.user_id, r.movie_id, r.watched_at) for r in df.collect())
        assert key(got) == key(want)
    finally:
        for key in keys:
            spark.conf.unset(key)
