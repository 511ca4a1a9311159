"""Updated marts equal a full rebuild, and rows that did not change are not written again."""

import pytest

from marquee.plans import incremental
from marquee.plans.batches import MART_SORT_KEYS, merge_requests
from marquee.plans.layers import OPERATIONAL, Warehouse
from marquee.plans.refresh import build_and_publish_marts, published_marts
from marquee.sources.tables import Tables


def rows(mart):
    return sorted(map(str, mart.drop("last_updated").collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_updates_equal_a_rebuild(spark, data_dir, tmp_path, folder):
    source, root = f"{data_dir}/{folder}", str(tmp_path)
    t = Tables(spark, source)
    given = build_and_publish_marts(spark, root, Warehouse(spark, source).raw)
    files = {name: set(mart.inputFiles()) for name, mart in given.items()}
    merged = {name: table for name, (table, _) in merge_requests(t, root).items()}
    tables = {name: merged.get(name, t[name]) for name in OPERATIONAL}
    rebuilt = Warehouse(spark, source, sources=tables).marts
    pairs = t.watch_events.select("user_id", "movie_id").union(t.rating_events.select("user_id", "movie_id"))
    new = tables["users"].select("user_id").join(t.users, "user_id", "left_anti")

    changes = incremental.update_marts(spark, root, tables, pairs, new).collect()
    updated = published_marts(spark, root)
    for name, key in MART_SORT_KEYS.items():
        assert rows(updated[name]) == rows(rebuilt[name])
        assert files[name] <= set(updated[name].inputFiles())
        before = {tuple(r[c] for c in key): str(r) for r in given[name].drop("last_updated").collect()}
        after = {tuple(r[c] for c in key): str(r) for r in rebuilt[name].drop("last_updated").collect()}
        expected = {k: "updated" if k in before else "added" for k, row in after.items() if before.get(k) != row}
        assert {tuple(r[c] for c in key): r.change for r in changes if r.mart == name} == expected
    assert {r.change for r in changes} == {"added", "updated"}
    assert incremental.update_marts(spark, root, tables, pairs, new).count() == 0


def test_means_and_repeated_keys_are_compared(spark):
    schema = "user_id long, username string, average_rating double"
    old = spark.createDataFrame([(1, "a", 0.1 + 0.2), (2, "b", 1.0), (3, "c", None), (4, "d", 1.0), (4, "e", 1.0),
                                 (5, "f", 2.0)], schema)
    new = spark.createDataFrame([(1, "a", 0.3), (2, "b", 1.1), (3, "c", 2.0), (4, "d", 1.0), (4, "d", 1.0),
                                 (5, "f", 2.0), (6, None, None)], schema)
    changed = incremental._changed_rows(new, old, ["user_id"]).collect()
    assert sorted(tuple(r)[:3] for r in changed if r.user_id < 6) == [
        (2, "b", 1.1), (3, "c", 2.0), (4, "d", 1.0), (4, "d", 1.0)]
    assert {(r.user_id, r.change) for r in changed if r.change} == {
        (2, "updated"), (3, "updated"), (4, "updated"), (6, "added")}
    assert len([r for r in changed if r.change]) == 4


def test_a_failed_update_leaves_the_old_marts(spark, data_dir, tmp_path, monkeypatch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    build_and_publish_marts(spark, str(tmp_path), Warehouse(spark, t.location).raw)
    before = {name: mart.count() for name, mart in published_marts(spark, str(tmp_path)).items()}
    monkeypatch.setattr(incremental, "write_snapshot", lambda *_: 1 / 0)
    pair = spark.createDataFrame([(-1, -2)], "user_id long, movie_id long")  # made up
    watched = t.watched_movies.unionByName(pair.selectExpr("-1L watched_id", "*", "NULL watched_at"))
    tables = {name: t[name] for name in OPERATIONAL} | {"watched_movies": watched}
    with pytest.raises(ZeroDivisionError):
        incremental.update_marts(spark, str(tmp_path), tables, pair, pair.select("user_id"))
    assert {name: mart.count() for name, mart in published_marts(spark, str(tmp_path)).items()} == before
