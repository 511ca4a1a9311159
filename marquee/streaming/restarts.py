"""Stopping a stream after a chosen micro-batch and going on later, with the table at both times."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.merges import PAIR, max_id
from marquee.sources import schemas
from marquee.sources.snapshots import materialize, run_folder
from marquee.sources.tables import Tables
from marquee.streaming.merges import merge_watch_stream, streamed_watches

ROWS_PER_FILE = 5_000_000


def write_micro_batches(requests: DataFrame, batch_of: Column, batches: int, folder: str,
                        rows_per_file: int = ROWS_PER_FILE) -> int:
    """Writes ``requests`` so that a stream over ``<folder>/*`` gets them in ``batches`` micro-batches,
    by the number ``batch_of`` from 0.

    Returns how many files the stream is to take at a time: each micro-batch has that many, filled
    up with empty ones, and is newer than the one before.
    """
    spark = requests.sparkSession
    sizes = requests.groupBy(batch_of.alias("batch")).count().where(F.col("batch").between(0, batches - 1))
    files = max(1, math.ceil((sizes.agg(F.max("count")).first()[0] or 0) / rows_per_file))
    for number in range(batches):
        path = f"{folder}/part{number}"
        requests.where(batch_of == number).repartition(files).write.parquet(path)
        for _ in range(files - len(spark.read.parquet(path).inputFiles())):
            requests.limit(0).write.mode("append").parquet(path)
    return files


def replay_with_restart(spark: SparkSession, source_dir: str, root: str, batches: int = 4, stop_after: int = 1,
                        rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Streams ``watch_events`` in ``batches`` micro-batches, by seq modulo their number. The first run
    stops after ``stop_after``; a second one resumes from the stored progress.

    Returns the watch table afterwards, with stored_at_stop (whether the pair was there at the stop)
    and watched_at_stop (its time then).
    """
    t = Tables(spark, source_dir)
    files = write_micro_batches(t.watch_events, F.pmod("seq", F.lit(batches)), batches, f"{root}/requests",
                                rows_per_file)

    def run(last_batch: int | None) -> DataFrame:
        events = spark.readStream.schema(schemas.SOURCE_TABLES["watch_events"]) \
            .option("maxFilesPerTrigger", files).parquet(f"{root}/requests/*")
        return merge_watch_stream(spark, events, t.watched_movies, t.users, t.movies, root, last_batch)

    run(stop_after)
    firsts = streamed_watches(spark, t.users, t.movies, root)
    at_stop = materialize(firsts.select(*PAIR, F.col("watched_at").alias("then"), F.lit(True).alias("stored")))
    final = run(None)
    # Pairs that were given stay as they are, so only those of the stream have to be looked up.
    given = F.col("watched_id") <= max_id(t.watched_movies, "watched_id")
    return final.join(at_stop, PAIR, "left").select(
        "watched_id", *PAIR, "watched_at", (given | F.col("stored").isNotNull()).alias("stored_at_stop"),
        F.when(given, F.col("watched_at")).otherwise(F.col("then")).alias("watched_at_stop"))


def stream_watch_events_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watch table after a stream that was stopped half-way and resumed."""
    return replay_with_restart(spark, source_dir, run_folder(spark, "stream_watch_events_restart"))
