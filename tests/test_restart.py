"""A stream that stops after a micro-batch and resumes gives what one merge gives."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import merges
from marquee.sources.tables import Tables
from marquee.streaming import restarts
from marquee.streaming.merges import rejections


@pytest.mark.parametrize("folder, rows_per_file", [("odd", 5_000_000), ("sf0.001", 150)])
def test_restart_equals_merges(spark, data_dir, tmp_path, folder, rows_per_file):
    source, root = f"{data_dir}/{folder}", str(tmp_path)
    t = Tables(spark, source)
    rows = restarts.replay_with_restart(spark, source, root, rows_per_file=rows_per_file).collect()

    def merged(events):
        table = merges.mark_watched(t.watched_movies, events, t.users, t.movies).table
        return {(r.user_id, r.movie_id): r.watched_at for r in table.collect()}

    assert {(r.user_id, r.movie_id): r.watched_at for r in rows} == merged(t.watch_events)
    at_stop = merged(t.watch_events.where(F.pmod("seq", F.lit(4)) < 2))
    assert {(r.user_id, r.movie_id): r.watched_at_stop for r in rows if r.stored_at_stop} == at_stop
    assert all(r.watched_at_stop is None for r in rows if not r.stored_at_stop)
    assert len({r.watched_id for r in rows}) == len(rows)

    attempts = spark.read.parquet(f"{root}/changes").select("batch", "attempt").distinct().collect()
    assert sorted(r.batch for r in attempts) == [0, 1, 2, 3]  # none was applied twice
    rejected = merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies).rejected
    assert {(r.seq, r.reason) for r in rejections(spark, root).collect()} == {(r.seq, r.reason) for r in rejected.collect()}


def test_other_errors_of_a_stopped_stream_are_raised(spark, data_dir, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("no space left")
    monkeypatch.setattr("marquee.streaming.merges._write", fail)
    with pytest.raises(Exception, match="no space left"):
        restarts.replay_with_restart(spark, f"{data_dir}/sf0.001", str(tmp_path))
