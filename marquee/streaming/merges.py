"""Structured Streaming versions of the three change merges.

The request tables are read as file streams with their declared schemas. Progress and
state live in each query's checkpoint, so a restart with the same folder resumes without
losing or repeating a request. Nothing is ever deleted.

* Watches and ratings are streaming aggregations per (user, movie) in update mode:
  the state store keeps, per pair, the request with the lowest seq (watches) or the
  highest seq and the lowest seq (ratings), so a winner arriving in a later micro-batch
  still wins. Each micro-batch writes only the pairs it changed. Whether a pair's user and
  movie exist is checked when the current table is read: no stream joins its requests to
  them, so a movie that draws a large share of the requests slows no task down.
* A second query over the same requests writes those that are rejected, looking up only
  the distinct users and movies of each micro-batch.
* Sign-ups are judged in seq order across batches, so a late batch can carry a request
  that takes a name first; the state is the log of requests and the current users table
  is the batch merge over the whole log, taking each seq once.

Every micro-batch writes a folder of its own for each attempt. A batch that runs again
therefore repeats rows, which all readers take once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from marquee.operators import merges
from marquee.sources import schemas
from marquee.sources.snapshots import is_missing, new_token, run_folder
from marquee.sources.tables import Tables


def request_stream(spark: SparkSession, location: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """``<location>/<table>.parquet`` (a file or a folder of files) as a stream."""
    reader = spark.readStream.schema(schemas.SOURCE_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{location.rstrip('/')}/{table}.parque[t]")


def _write(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one batch's output as a new attempt folder of ``folder``."""
    df.write.mode("errorifexists").parquet(f"{folder}/batch={batch_id}/attempt={new_token()}")


def start_stream(events: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None],
                 mode: str = "append") -> StreamingQuery:
    """Starts a query that gives everything available to ``apply`` in micro-batches."""
    return (events.writeStream.outputMode(mode).foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


class _LastBatch:
    """Ends a query before it applies any micro-batch after ``last``. The next query with the same
    checkpoint goes on with that one, since it was planned but never completed."""

    def __init__(self, last: int | None):
        self.last, self.reached = last, 0

    def limit(self, apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def checked(batch: DataFrame, batch_id: int) -> None:
            if self.last is not None and batch_id > self.last:
                self.reached += 1
                raise StopIteration(f"stopped after micro-batch {self.last}")
            apply(batch, batch_id)
        return checked

    def wait(self, queries: list[StreamingQuery]) -> None:
        """Waits for the end of all ``queries``; only an error other than the stop is raised."""
        failed = []
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                failed.append(error)
        if len(failed) > self.reached:
            raise failed[0]


def _merge_pairs(judged: DataFrame, winners: Callable[[DataFrame], DataFrame], users: DataFrame,
                 movies: DataFrame, root: str, last_batch: int | None = None) -> None:
    """Writes the changed ``winners`` of the requests without a ``reason``, and all requests
    that are rejected."""
    def keep(changed: DataFrame, batch_id: int) -> None:
        _write(changed, f"{root}/changes", batch_id)

    def reject(batch: DataFrame, batch_id: int) -> None:
        _write(merges.rejected_requests(batch, users, movies), f"{root}/quarantine", batch_id)

    stop = _LastBatch(last_batch)
    stop.wait([start_stream(winners(judged.where("reason IS NULL")), f"{root}/checkpoints/changes",
                            stop.limit(keep), "update"),
               start_stream(judged, f"{root}/checkpoints/quarantine", stop.limit(reject))])


def rejections(spark: SparkSession, root: str) -> DataFrame:
    """The rejected requests of the stream under ``root`` with their ``reason``."""
    return merges.requests_once(spark.read.parquet(f"{root}/quarantine").drop("batch", "attempt"))


def _changes(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/changes").drop("batch", "attempt")
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def merge_watch_stream(spark: SparkSession, events: DataFrame, watched: DataFrame, users: DataFrame,
                       movies: DataFrame, root: str, last_batch: int | None = None) -> DataFrame:
    """Merges a stream of watch requests; returns the current watch table. With ``last_batch``, the
    stream stops after that micro-batch, and a later call with the same ``root`` goes on."""
    judged = events.withColumn("reason", merges.missing_key())
    _merge_pairs(judged, merges.first_watches, users, movies, root, last_batch)
    return current_watched(spark, watched, users, movies, root)


def current_watched(spark: SparkSession, watched: DataFrame, users: DataFrame, movies: DataFrame,
                    root: str) -> DataFrame:
    """The base watch table with every known pair's first request of the stream."""
    firsts = streamed_watches(spark, users, movies, root)
    return watched if firsts is None else merges.insert_new_watches(watched, firsts)


def streamed_watches(spark: SparkSession, users: DataFrame, movies: DataFrame, root: str) -> DataFrame | None:
    """The first request so far of each known pair of the stream, or None before any request."""
    changes = _changes(spark, root)
    return None if changes is None else merges.of_known(merges.first_watches(changes), users, movies)


def merge_rating_stream(spark: SparkSession, events: DataFrame, ratings: DataFrame, users: DataFrame,
                        movies: DataFrame, root: str) -> DataFrame:
    """Merges a stream of rating requests; returns the current rating table."""
    judged = merges.validate_ratings(events, once=False)
    _merge_pairs(judged, merges.last_ratings, users, movies, root)
    return current_ratings(spark, ratings, users, movies, root)


def current_ratings(spark: SparkSession, ratings: DataFrame, users: DataFrame, movies: DataFrame,
                    root: str) -> DataFrame:
    """The base rating table with every known pair's last valid request of the stream."""
    changes = _changes(spark, root)
    if changes is None:
        return ratings.select("rating_id", "user_id", "movie_id", "rating", "liked", "rated_at")
    winners = merges.of_known(merges.last_ratings(changes), users, movies)
    return merges.apply_ratings(ratings, winners.select(*merges.WINNER_COLUMNS))


def merge_signup_stream(spark: SparkSession, events: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Merges a stream of sign-up requests; returns the current users table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        requests = merges.requests_once(batch)
        _write(requests, f"{root}/log", batch_id)
        early = requests.withColumn("reason", merges.early_signup_reason()).where("reason IS NOT NULL")
        _write(early, f"{root}/quarantine", batch_id)

    start_stream(events, f"{root}/checkpoints/log", apply).awaitTermination()
    return current_users(spark, users, root)


def current_users(spark: SparkSession, users: DataFrame, root: str) -> DataFrame:
    """Users with the whole request log merged in seq order (replayed batches repeat
    the same seq, which the merge takes once)."""
    try:
        log = spark.read.parquet(f"{root}/log").drop("batch", "attempt")
    except AnalysisException as error:
        if is_missing(error):
            return users
        raise
    result = merges.insert_users(users, log)
    result.rejected.write.mode("errorifexists").parquet(f"{root}/judged/{new_token()}")
    return result.table


def stream_watch_events(spark: SparkSession, source_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies ``watch_events`` as a stream; returns the watch table afterwards."""
    t = Tables(spark, source_dir)
    root = root or run_folder(spark, "stream_watch_events")
    events = request_stream(spark, source_dir, "watch_events", max_files_per_trigger)
    table = merge_watch_stream(spark, events, t.watched_movies, t.users, t.movies, root)
    return table.select("watched_id", "user_id", "movie_id", "watched_at")


def stream_rating_events(spark: SparkSession, source_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies ``rating_events`` as a stream; returns the rating table afterwards."""
    t = Tables(spark, source_dir)
    root = root or run_folder(spark, "stream_rating_events")
    events = request_stream(spark, source_dir, "rating_events", max_files_per_trigger)
    table = merge_rating_stream(spark, events, t.ratings, t.users, t.movies, root)
    return table.select("rating_id", "user_id", "movie_id", "rating", "liked", "rated_at")


def stream_user_signups(spark: SparkSession, source_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies ``user_signups`` as a stream; returns the users table afterwards."""
    t = Tables(spark, source_dir)
    root = root or run_folder(spark, "stream_user_signups")
    events = request_stream(spark, source_dir, "user_signups", max_files_per_trigger)
    table = merge_signup_stream(spark, events, t.users, root)
    return table.select("user_id", "username", "email", "first_name", "last_name", "city", "state",
                        "country", "age", "created_at")
