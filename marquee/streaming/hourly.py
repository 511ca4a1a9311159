"""Watch requests per movie and hour, counted as they arrive, with very late ones set apart.

A request is late by the times of all requests before it, so each micro-batch needs the latest
time of the batches before, and nothing else. It is stored with the last seq as one row, which is
written after the batch's counts and names their folder. Readers use only folders that are named,
so a micro-batch that was interrupted or runs again counts once. Within a batch, the latest time so
far is found range by range, so a batch may be of any size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.merges import requests_once
from marquee.sources.snapshots import is_missing, materialize, new_token, run_folder
from marquee.streaming.merges import request_stream, start_stream

LATE_AFTER = dt.timedelta(hours=24)
_PROGRESS = "batch bigint, folder string, last_seq bigint, latest timestamp_ntz"
_COUNTS = "movie_id bigint, hour_start timestamp_ntz, watches bigint, late bigint"


def _latest_so_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the largest ``micros`` of the rows before, within a sorted range (NULL for its first row)."""
    latest = np.iinfo(np.int64).min
    for batch in batches:
        if batch.num_rows:
            running = np.maximum.accumulate(np.append(latest, batch.column("micros").to_numpy()))
            before, latest = running[:-1], running[-1]
            known = pa.array(before, mask=before == np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([*batch.columns, known], [*batch.schema.names, "before"])


def with_lateness(requests: DataFrame, latest: dt.datetime | None, late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Stores ``requests`` (seq, movie_id, watched_at) with ``is_late``: whether a request of lower seq, or
    ``latest``, is more than ``late_after`` newer."""
    micros = lambda time: F.unix_micros(time.cast("timestamp"))
    ordered = requests.select("seq", "movie_id", "watched_at", micros(F.col("watched_at")).alias("micros")) \
        .orderBy("seq").withColumn("part", F.spark_partition_id())
    found = materialize(ordered.mapInArrow(_latest_so_far, "seq bigint, movie_id bigint, watched_at timestamp_ntz, "
                                                           "micros bigint, part int, before bigint"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    parts = found.groupBy("part").agg(F.max("micros").alias("most")) \
        .select(F.col("part").alias("of"), F.max("most").over(earlier).alias("most"))
    newest = F.greatest("before", "most", micros(F.lit(latest).cast("timestamp_ntz")))
    return found.join(F.broadcast(parts), F.col("part") == F.col("of")).select(
        "seq", "movie_id", "watched_at",
        F.coalesce(newest - F.col("micros") > late_after // dt.timedelta(microseconds=1), F.lit(False)).alias("is_late"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return spark.createDataFrame([], schema)
        raise


def count_watch_stream(spark: SparkSession, events: DataFrame, root: str,
                       late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Counts a stream of watch requests, which arrive by seq, and returns ``hourly_watches``. A later call
    with the same ``root`` goes on where this one ended."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        before = _read(spark, f"{root}/progress", _PROGRESS).where(F.col("batch") < batch_id) \
            .orderBy(F.col("batch").desc()).select("last_seq", "latest").first()
        last_seq, latest = before or (None, None)
        counted = requests_once(batch).where("movie_id IS NOT NULL AND watched_at IS NOT NULL")
        if last_seq is not None:  # a copy of the last request may come with the next batch
            counted = counted.where(F.col("seq") > last_seq)
        judged = materialize(with_lateness(counted, latest, late_after))
        folder = f"batch={batch_id}-{new_token()}"
        judged.groupBy("movie_id", F.date_trunc("hour", "watched_at").cast("timestamp_ntz").alias("hour_start")) \
            .agg(F.count_if(~F.col("is_late")).alias("watches"), F.count_if("is_late").alias("late")) \
            .write.parquet(f"{root}/counts/{folder}")
        judged.where("is_late").select("seq", "movie_id", "watched_at").write.parquet(f"{root}/late/{folder}")
        seq, newest = judged.agg(F.max("seq"), F.max("watched_at")).first()
        newest = max((t for t in (newest, latest) if t), default=None)
        row = [(batch_id, folder, seq if seq is not None else last_seq, newest)]
        spark.createDataFrame(row, _PROGRESS).coalesce(1).write.mode("append").parquet(f"{root}/progress")

    start_stream(events, f"{root}/checkpoints/hourly", apply).awaitTermination()
    return hourly_watches(spark, root)


def _of_finished_batches(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    folders = [f"{root}/{table}/{r.folder}" for r in _read(spark, f"{root}/progress", _PROGRESS)
               .groupBy("batch").agg(F.max("folder").alias("folder")).collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def hourly_watches(spark: SparkSession, root: str) -> DataFrame:
    """Per movie and hour: requests in time (watches) and late ones, over all finished micro-batches."""
    return _of_finished_batches(spark, root, "counts", _COUNTS).groupBy("movie_id", "hour_start") \
        .agg(F.sum("watches").alias("watches"), F.sum("late").alias("late"))


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """The late requests of all finished micro-batches."""
    return _of_finished_batches(spark, root, "late", "seq bigint, movie_id bigint, watched_at timestamp_ntz")


def stream_hourly_watches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watch requests per movie and hour, from the request table read as a stream."""
    root = run_folder(spark, "stream_hourly_watches")
    return count_watch_stream(spark, request_stream(spark, source_dir, "watch_events"), root)
