import tempfile
from types import SimpleNamespace

import pytest

from marquee.sources import snapshots
from marquee.sources.snapshots import publish, published, write_snapshot


def test_publish_points_readers_at_the_newest_complete_version(spark):
    root = tempfile.mkdtemp(prefix="marquee-publish-")
    assert published(spark, root, "mart") == {}
    a = write_snapshot(spark.range(3), f"{root}/marts/x/v=1", ["id"])
    publish(spark, root, "mart", {"x": f"{root}/marts/x/v=1"}, token="0001")
    write_snapshot(spark.range(5), f"{root}/marts/x/v=2", ["id"])
    assert published(spark, root, "mart") == {"x": f"{root}/marts/x/v=1"}
    publish(spark, root, "mart", {"x": f"{root}/marts/x/v=2"}, token="0002")
    assert spark.read.parquet(published(spark, root, "mart")["x"]).count() == 5
    assert a.count() == 3


def test_empty_snapshot_is_readable(spark):
    root = tempfile.mkdtemp(prefix="marquee-empty-")
    out = write_snapshot(spark.range(0), f"{root}/t", ["id"])
    assert out.count() == 0 and out.columns == ["id"]


def test_a_snapshot_never_replaces_an_existing_path(spark):
    import pytest
    from pyspark.errors import AnalysisException

    root = tempfile.mkdtemp(prefix="marquee-keep-")
    write_snapshot(spark.range(2), f"{root}/t", ["id"])
    with pytest.raises(AnalysisException):
        write_snapshot(spark.range(9), f"{root}/t", ["id"])
    assert spark.read.parquet(f"{root}/t").count() == 2


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: default))
    with pytest.raises(ValueError, match="all machines share"):
        snapshots.ensure_checkpoint_dir(session)
