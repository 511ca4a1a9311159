"""Bringing published marts up to date without rebuilding them.

A week's requests touch few users, movies and pairs. Only their rows are computed again, from the
facts of these keys, and only rows that differ from the published ones are written, as a small table
beside the old files. One publication names old and new files of all four marts, so readers
change from one state to the next at once, and a failed run changes nothing for them. A full refresh
starts again from one table for each mart.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.marts import DEFAULT_AS_OF
from marquee.plans.batches import MART_SORT_KEYS, merge_requests
from marquee.plans.layers import OPERATIONAL, Warehouse
from marquee.plans.refresh import NEXT_PATH, build_and_publish_marts, published_marts
from marquee.sources.snapshots import materialize, new_token, publish, published, run_folder, write_snapshot
from marquee.sources.tables import Tables

PAIR = ["user_id", "movie_id"]


#: Means, whose last digits depend on the order in which their rows were summed.
MEANS = {"average_rating", "average_user_rating", "like_percentage"}
#: Means are equal within this share of their size.
TOLERANCE = 1e-9


def _changed_rows(new: DataFrame, old: DataFrame, key: list[str]) -> DataFrame:
    """All ``new`` rows of each key whose rows differ from the ``old`` ones, not counting the time of the
    refresh. The first row of each such key says in ``change`` whether it was added or updated.

    Rows move once, to the others of their key, and equal ones are counted on both sides.
    """
    apart = [c for c in new.columns if c in MEANS or c == "last_updated"]
    exact = [c for c in new.columns if c not in apart]
    both = new.withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False))).repartition(*key)
    counted = both.groupBy(*exact).agg(
        F.count_if("_new").alias("_now"), F.count_if(~F.col("_new")).alias("_before"),
        *[F.max(F.when(F.col("_new"), F.col(c))).alias(c) for c in apart],
        *[F.max(F.when(~F.col("_new"), F.col(c))).alias(f"_old_{c}") for c in apart if c in MEANS])
    same = F.col("_now") == F.col("_before")
    for c in MEANS.intersection(apart):
        near = F.abs(F.col(c) - F.col(f"_old_{c}")) <= TOLERANCE * F.greatest(F.abs(c), F.abs(f"_old_{c}"))
        same &= F.coalesce(near, F.col(c).isNull() & F.col(f"_old_{c}").isNull())
    of_key = Window.partitionBy(*key)
    flagged = counted.select(
        *new.columns, "_now", F.max(~same).over(of_key).alias("_differs"), F.sum("_before").over(of_key).alias("_known"),
        F.row_number().over(of_key.orderBy((F.col("_now") == 0).asc())).alias("_row"))
    change = F.when(F.col("_known") == 0, "added").otherwise("updated")
    return flagged.where("_differs AND _now > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_now")))) \
        .select(*new.columns, F.when((F.col("_row") == 1) & (F.col("_copy") == 1), change).alias("change"))


def update_marts(spark: SparkSession, root: str, tables: dict[str, DataFrame], pairs: DataFrame,
                 new_users: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Updates the marts published under ``root`` to the operational ``tables``, which differ from those
    they were built from at most in ``pairs`` (user_id, movie_id) and in ``new_users`` (user_id).

    Returns the keys whose rows changed: mart, user_id, movie_id and change (added or updated).
    """
    # Facts may have been stored under an id before it was given to a user.
    facts = tables["watched_movies"].select(*PAIR).unionByName(tables["ratings"].select(*PAIR))
    pairs = materialize(pairs.unionByName(facts.join(new_users, "user_id", "left_semi")).dropna().distinct())
    # Stored, since each of them narrows several tables.
    users = materialize(pairs.select("user_id").unionByName(new_users.select("user_id")).distinct())
    movies = materialize(pairs.select("movie_id").distinct())
    touched = {"mart_users": users, "mart_movies": movies, "mart_ratings_aggregated": movies,
               "mart_user_movie_matrix": pairs}
    before, paths = published_marts(spark, root), published(spark, root, "mart")
    token, changes = new_token(), []
    for name, keys in touched.items():
        key = MART_SORT_KEYS[name]
        narrowed = {t: df.join(keys, key, "left_semi") if set(key) <= set(df.columns) else df for t, df in tables.items()}
        rows = Warehouse(spark, root, as_of, narrowed).marts[name]
        path = f"{root}/marts/{name}/changes={token}"
        changed = write_snapshot(_changed_rows(rows, before[name].join(keys, key, "left_semi"), key), path, key)
        if not changed.isEmpty():
            paths[name] += NEXT_PATH + path
        changes.append(changed.where("change IS NOT NULL").select(F.lit(name).alias("mart"), *[
            F.col(c) if c in key else F.lit(None).cast("bigint").alias(c) for c in PAIR], "change"))
    publish(spark, root, "mart", paths, token)
    return reduce(DataFrame.unionByName, changes)


def incremental_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the marts of the given tables, merges the week's requests, and updates the marts. Returns
    what changed."""
    t, root = Tables(spark, source_dir), run_folder(spark, "incremental_marts")
    build_and_publish_marts(spark, root, Warehouse(spark, source_dir).raw)
    merged = {name: table for name, (table, _) in merge_requests(t, root).items()}
    return update_marts(spark, root, {name: merged.get(name, t[name]) for name in OPERATIONAL},
                        t.watch_events.select(*PAIR).unionByName(t.rating_events.select(*PAIR)),
                        merged["users"].select("user_id").join(t.users.select("user_id"), "user_id", "left_anti"))
