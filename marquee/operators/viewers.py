"""How many different people watched, for any span of days, from small daily summaries.

A summary is a sketch of the users who watched on one day, for one genre and one state. Sketches
can be merged without counting anyone twice, so groups and spans need no look at the requests. Each
day has files of its own. Requests that arrive later add a sketch beside those of their day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 %.
SKETCH_SIZE = 14
LEVELS = {"all": [], "genre": ["genre"], "state": ["state"], "both": ["genre", "state"]}


def add_daily_summaries(watches: DataFrame, users: DataFrame, movies: DataFrame, path: str) -> None:
    """Adds summaries of ``watches`` (user_id, movie_id, watched_at) to the table at ``path``. Unknown
    users and movies are left out. Files that are there stay as they are."""
    known = watches.where("watched_at IS NOT NULL").select("user_id", "movie_id", F.to_date("watched_at").alias("day")) \
        .distinct().join(movies.select("movie_id", "genre"), "movie_id").select("user_id", "day", "genre").distinct() \
        .join(users.select("user_id", "state"), "user_id")
    known.groupBy("day", "genre", "state").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("viewers")) \
        .repartition("day").write.mode("append").partitionBy("day").parquet(path)


def distinct_viewers(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Estimated viewers from ``first`` to ``last`` day, by genre, state, both and overall."""
    if first is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first))
    if last is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last))
    merged = summaries.groupBy("genre", "state").agg(F.hll_union_agg("viewers").alias("viewers"))
    parts = []
    for level, by in LEVELS.items():
        groups = merged.groupBy(*by).agg(F.hll_union_agg("viewers").alias("viewers"), F.count(F.lit(1)).alias("n"))
        named = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in ("genre", "state")]
        parts.append(groups.where("n > 0").select(F.lit(level).alias("level"), *named,
                                                  F.hll_sketch_estimate("viewers").alias("viewers")))
    return reduce(DataFrame.unionByName, parts)
