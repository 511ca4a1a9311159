"""Events in the order of time, user by user: what was known before, and sittings.

Both jobs need a row's predecessor. A window per user would put a heavy account into one task.
Here a global sort by user and time cuts the rows into ranges of about equal size, so such an
account is spread over many tasks. Each task looks at its own rows in one pass. What the first
rows of a range need from the ranges before is one row for each range, which is sent to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ranking import rank_within
from marquee.sources.snapshots import materialize

SESSION_GAP_HOURS = 3

RATED = ["rated_movie_id", "rating", "rated_at"]
_WATCHES = ("part int, is_carry boolean, is_open boolean, seq bigint, user_id bigint, movie_id bigint, "
            "watched_at timestamp_ntz, rated_movie_id bigint, rating decimal(2,1), rated_at timestamp_ntz")


def _carry_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives every watch of a sorted range the last rating of its user before it.

    ``is_open`` marks watches of the range's first user that have none so far. A last row,
    ``is_carry``, holds the rating that the range's last user had at the end.
    """
    first, user, carried, names = None, None, {}, None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        users = batch.column("user_id").to_numpy()
        if first is None:
            first, names = users[0], ["part", "is_carry", "is_open", "seq", "user_id", "movie_id", "watched_at", *RATED]
            carried = {c: pa.nulls(1, batch.column(c).type) for c in (*RATED, "seq", "movie_id", "watched_at")}
            nothing = {c: carried[c] for c in ("seq", "movie_id", "watched_at")}
        is_rating = batch.column("is_rating").to_numpy(zero_copy_only=False)
        place = np.arange(1, n + 1)  # place 0 is what the batch before carried over
        changed = np.append(user is None or users[0] != user, users[1:] != users[:-1])
        start = np.maximum.accumulate(np.where(changed, place, 0))
        last = np.maximum.accumulate(np.where(is_rating, place, 0))
        index = pa.array(last, mask=last < start)
        known = {c: pa.concat_arrays([carried[c], batch.column(c)]).take(index) for c in RATED}
        carried = {c: known[c].slice(n - 1) for c in RATED}
        user = users[-1]
        open_ = pa.array((users == first) & known["rated_at"].is_null().to_numpy(zero_copy_only=False))
        rows = pa.RecordBatch.from_arrays(
            [batch.column("part"), pa.array(np.zeros(n, bool)), open_, *(batch.column(c) for c in names[3:7]),
             *(known[c] for c in RATED)], names)
        yield rows.filter(pa.array(~is_rating))
        part = batch.column("part").slice(n - 1)
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [part, pa.array([True]), pa.array([False]), nothing["seq"], pa.array([user], pa.int64()),
             nothing["movie_id"], nothing["watched_at"], *(carried[c] for c in RATED)], names)


def rating_before_watch(watches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each of ``watches`` (seq, user_id, movie_id, watched_at) with the last of ``ratings`` that the
    same user gave, on any movie, strictly before it.

    ``ratings`` has user_id, movie_id, rating, rated_at and two columns that order ratings of the
    same time, ``priority`` and ``id``: the highest is the last. Those without a user or a time are
    ignored. A watch without an earlier rating, a user or a time has NULLs for the rating.
    """
    none = {"movie_id": "bigint", "watched_at": "timestamp_ntz", "seq": "bigint"}
    timed = watches.where("user_id IS NOT NULL AND watched_at IS NOT NULL").select(
        "user_id", F.col("watched_at").alias("time"), F.lit(False).alias("is_rating"), F.lit(0).alias("priority"),
        F.lit(0).cast("bigint").alias("id"), "seq", "movie_id", "watched_at",
        F.lit(None).cast("bigint").alias("rated_movie_id"), F.lit(None).cast("decimal(2,1)").alias("rating"),
        F.lit(None).cast("timestamp_ntz").alias("rated_at"))
    given = ratings.where("user_id IS NOT NULL AND rated_at IS NOT NULL").select(
        "user_id", F.col("rated_at").alias("time"), F.lit(True).alias("is_rating"), F.col("priority").cast("int"),
        F.col("id").cast("bigint"), *(F.lit(None).cast(kind).alias(c) for c, kind in none.items()),
        F.col("movie_id").alias("rated_movie_id"), F.col("rating").cast("decimal(2,1)").alias("rating"), "rated_at")
    # At one time, watches come first: a rating of the same time is not before them.
    ordered = timed.unionByName(given).orderBy("user_id", "time", "is_rating", "priority", "id") \
        .withColumn("part", F.spark_partition_id())
    found = materialize(ordered.mapInArrow(_carry_ratings, _WATCHES))

    # The last rating in earlier ranges, for the first user of each range.
    rated = F.struct(*RATED)
    ends = found.where("is_carry").select("part", "user_id", F.when(F.col("rated_at").isNotNull(), rated).alias("rated"),
                                          F.lit(False).alias("asks"))
    asks = found.where("is_open").select("part", "user_id").distinct().select(
        "part", "user_id", F.lit(None).cast(ends.schema["rated"].dataType).alias("rated"), F.lit(True).alias("asks"))
    before = Window.partitionBy("user_id").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    earlier = ends.unionByName(asks).withColumn("earlier", F.last("rated", ignorenulls=True).over(before)) \
        .where("asks AND earlier IS NOT NULL").select(F.col("part").alias("of"), F.col("user_id").alias("by"), "earlier")
    joined = found.where("NOT is_carry").join(
        F.broadcast(earlier), F.col("is_open") & (F.col("part") == F.col("of")) & (F.col("user_id") == F.col("by")), "left")
    columns = ["seq", "user_id", "movie_id", "watched_at"]
    untimed = watches.where("user_id IS NULL OR watched_at IS NULL").select(
        *columns, *(F.lit(None).cast(found.schema[c].dataType).alias(c) for c in RATED))
    return joined.select(*columns, *(F.coalesce(c, F.col("earlier")[c]).alias(c) for c in RATED)).unionByName(untimed)


def _number_runs(gap: int):
    """Numbers the runs of a sorted range: a run ends where the user changes or ``gap`` microseconds
    are exceeded."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user = time = None
        run = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            users, times = batch.column("user_id").to_numpy(), batch.column("time").to_numpy()
            starts = np.append(user is None or users[0] != user or times[0] - time > gap,
                               (users[1:] != users[:-1]) | (times[1:] - times[:-1] > gap))
            runs = run + np.cumsum(starts)
            user, time, run = users[-1], times[-1], int(runs[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, pa.int64())], [*batch.schema.names, "run"])

    return number


def viewing_sessions(watches: DataFrame, gap_hours: float = SESSION_GAP_HOURS) -> DataFrame:
    """Sittings of each user: ``watches`` (user_id, movie_id, watched_at) that follow each other within
    ``gap_hours``. Rows without a user or a time are ignored.

    Returns user_id, session (from 1, by time), started_at, ended_at, requests and movies (distinct ones).
    """
    gap = round(gap_hours * 3_600_000_000)
    micros = F.unix_micros(F.col("watched_at").cast("timestamp"))
    ordered = watches.where("user_id IS NOT NULL AND watched_at IS NOT NULL") \
        .select("user_id", "movie_id", "watched_at", micros.alias("time")).orderBy("user_id", "time") \
        .withColumn("part", F.spark_partition_id())
    schema = T.StructType([*ordered.schema.fields, T.StructField("run", T.LongType())])
    runs = materialize(ordered.mapInArrow(_number_runs(gap), schema))

    # A range's first run goes on with the last one before it if user and time allow. It may
    # span whole ranges; ``head`` is where it starts. One row for each range.
    ends = runs.groupBy("part").agg(F.min(F.struct("user_id", "time")).alias("first"),
                                    F.max(F.struct("user_id", "time")).alias("last"), F.max("run").alias("runs"))
    by_part = Window.orderBy("part")
    before = F.lag("last").over(by_part)
    goes_on = F.coalesce((before["user_id"] == F.col("first")["user_id"])
                         & (F.col("first")["time"] - before["time"] <= gap), F.lit(False))
    starts_here = F.when(~F.col("goes_on") | (F.col("runs") > 1), F.struct("part", F.col("runs").alias("run")))
    heads = ends.withColumn("goes_on", goes_on).withColumn(
        "head", F.last(starts_here, ignorenulls=True).over(by_part.rowsBetween(Window.unboundedPreceding, -1))) \
        .where("goes_on").select(F.col("part").alias("of"), "head")
    sessions = runs.join(F.broadcast(heads), (F.col("part") == F.col("of")) & (F.col("run") == 1), "left") \
        .withColumn("head", F.coalesce("head", F.struct("part", "run"))) \
        .groupBy("user_id", "head").agg(
            F.min("watched_at").alias("started_at"), F.max("watched_at").alias("ended_at"),
            F.count(F.lit(1)).alias("requests"), F.count_distinct("movie_id").alias("movies"))
    return rank_within(sessions.drop("head"), [F.col("started_at")], ["user_id"], "session").select(
        "user_id", F.col("session").cast("int"), "started_at", "ended_at", "requests", "movies")
