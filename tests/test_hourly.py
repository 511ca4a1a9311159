"""Hourly counts do not depend on where micro-batches are cut, nor on stops and repeated attempts."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import sql as reference_sql
from marquee.sources import schemas
from marquee.sources.tables import Tables
from marquee.streaming import hourly
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_equal_sql_however_the_stream_is_cut(spark, data_dir, tmp_path, folder):
    expected = duck(f"{data_dir}/{folder}", reference_sql.statement("stream_hourly_watches"))
    assert_same(hourly.stream_hourly_watches(spark, f"{data_dir}/{folder}"), expected)

    events = Tables(spark, f"{data_dir}/{folder}").watch_events
    cuts = [0, 40, 41, 700, None]
    bounds = [events.agg(F.min("seq")).first()[0] + c if c is not None else 2 ** 62 for c in cuts]
    root = str(tmp_path)
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        # The last request of a part comes again with the next one.
        part = events.where((F.col("seq") >= low - (number > 0)) & (F.col("seq") < high))
        part.repartition(1).write.parquet(f"{root}/requests/part{number}")
        stream = spark.readStream.schema(schemas.SOURCE_TABLES["watch_events"]).parquet(f"{root}/requests/*")
        counts = hourly.count_watch_stream(spark, stream, root)
    assert_same(counts, expected)
    late = expected[0].index("late")
    assert hourly.late_requests(spark, root).count() == sum(row[late] for row in expected[1])

    # What an interrupted attempt leaves is not named by the progress, so it does not count.
    counts.limit(5).write.parquet(f"{root}/counts/batch=9-interrupted")
    assert_same(hourly.hourly_watches(spark, root), expected)
