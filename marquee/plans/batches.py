"""Jobs that merge the week's change requests into the operational tables.

Every run writes its outputs as fresh snapshots in a new folder, quarantines rejected
requests with their reason and returns its result read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import merges
from marquee.plans.layers import Warehouse
from marquee.sources.schemas import RAW_SORT_KEYS
from marquee.sources.snapshots import publish, run_folder, write_snapshot
from marquee.sources.tables import Tables

MART_SORT_KEYS = {
    "mart_users": ["user_id"],
    "mart_movies": ["movie_id"],
    "mart_ratings_aggregated": ["movie_id"],
    "mart_user_movie_matrix": ["user_id", "movie_id"],
}


def _quarantine(result: merges.MergeResult, folder: str, batch: str) -> DataFrame:
    return write_snapshot(result.rejected, f"{folder}/quarantine/{batch}", ["seq"])


def insert_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the week's sign-ups; returns one decision per request."""
    t = Tables(spark, source_dir)
    result = merges.insert_users(t.users, t.user_signups)
    folder = run_folder(spark, "insert_users")
    write_snapshot(result.table, f"{folder}/users", ["user_id"])
    _quarantine(result, folder, "user_signups")
    return write_snapshot(result.decisions, f"{folder}/decisions", ["seq"])


def mark_watched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the week's watch requests; returns the new watch table."""
    t = Tables(spark, source_dir)
    result = merges.mark_watched(t.watched_movies, t.watch_events, t.users, t.movies)
    folder = run_folder(spark, "mark_watched")
    _quarantine(result, folder, "watch_events")
    return write_snapshot(result.table, f"{folder}/watched_movies", RAW_SORT_KEYS["watched_movies"])


def validate_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity, reason and stored values of each of the week's rating requests."""
    checked = merges.validate_ratings(Tables(spark, source_dir).rating_events)
    return checked.select("seq", "valid", "reason", "rating_stored", "liked_stored")


def upsert_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the week's rating requests; returns the new rating table."""
    t = Tables(spark, source_dir)
    result = merges.upsert_ratings(t.ratings, t.rating_events, t.users, t.movies)
    folder = run_folder(spark, "upsert_ratings")
    _quarantine(result, folder, "rating_events")
    return write_snapshot(result.table, f"{folder}/ratings", RAW_SORT_KEYS["ratings"])


def batch_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected requests per batch and reason, each batch judged against the given tables."""
    t = Tables(spark, source_dir)
    judged = [("user_signups", merges.judge_signups(t.users, t.user_signups)),
              ("watch_events", merges.reference_reasons(t.watch_events, t.users, t.movies)),
              ("rating_events", merges.judge_ratings(t.rating_events, t.users, t.movies))]
    parts = [df.where("reason IS NOT NULL").select(F.lit(name).alias("batch"), "reason", "seq")
             for name, df in judged]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejected.groupBy("batch", "reason").agg(F.count_distinct("seq").cast("bigint").alias("requests"))


def cascade_delete_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removes watches and ratings whose user or movie is gone; returns the removed rows."""
    t = Tables(spark, source_dir)
    folder = run_folder(spark, "cascade_delete")
    removed = []
    for fact, id_col in (("watched_movies", "watched_id"), ("ratings", "rating_id")):
        label = "watched" if fact == "watched_movies" else "rating"
        kept, gone = merges.cascade_delete(t[fact], label, id_col, t.users, t.movies)
        write_snapshot(kept, f"{folder}/{fact}", RAW_SORT_KEYS[fact])
        removed.append(write_snapshot(gone, f"{folder}/removed/{fact}", ["row_id"]))
    return removed[0].unionByName(removed[1])


def merge_requests(t: Tables, folder: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Merges sign-ups, then watches and ratings against the new users. Writes each new table and
    its rejected requests under ``folder`` and returns both, by table."""
    signups = merges.insert_users(t.users, t.user_signups)
    users = write_snapshot(signups.table, f"{folder}/tables/users", ["user_id"])
    watches = merges.mark_watched(t.watched_movies, t.watch_events, users, t.movies)
    watched = write_snapshot(watches.table, f"{folder}/tables/watched_movies", RAW_SORT_KEYS["watched_movies"])
    rates = merges.upsert_ratings(t.ratings, t.rating_events, users, t.movies)
    ratings = write_snapshot(rates.table, f"{folder}/tables/ratings", RAW_SORT_KEYS["ratings"])
    return {"users": (users, _quarantine(signups, folder, "user_signups")),
            "watched_movies": (watched, _quarantine(watches, folder, "watch_events")),
            "ratings": (ratings, _quarantine(rates, folder, "rating_events"))}


def retry_rejected_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the week's watch and rating requests, then the sign-ups, and judges what was rejected
    once more: requests often arrive before their user does.

    Requests that have become valid are merged into the new tables and leave the quarantine, the others
    stay there with their latest reason. One row per request that was rejected at first.
    """
    t, folder = Tables(spark, source_dir), run_folder(spark, "retry_rejected_requests")
    users = write_snapshot(merges.insert_users(t.users, t.user_signups).table, f"{folder}/users", ["user_id"])
    parts = []
    for batch, table, merge in (("watch_events", "watched_movies", merges.mark_watched),
                                ("rating_events", "ratings", merges.upsert_ratings)):
        first = merge(t[table], t[batch], t.users, t.movies)
        stored = write_snapshot(first.table, f"{folder}/first/{table}", RAW_SORT_KEYS[table])
        rejected = write_snapshot(first.rejected, f"{folder}/first/quarantine/{batch}", ["seq"])
        second = merge(stored, rejected.select(*t[batch].columns), users, t.movies)
        write_snapshot(second.table, f"{folder}/{table}", RAW_SORT_KEYS[table])
        kept = _quarantine(second, folder, batch)
        parts.append(rejected.select("seq", F.col("reason").alias("first_reason"))
                     .join(kept.select("seq", "reason"), "seq", "left")
                     .select(F.lit(batch).alias("batch"), "seq", "first_reason", "reason"))
    return parts[0].unionByName(parts[1])


def apply_daily_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily merge job: sign-ups, then watches and ratings against the new users, then
    the four marts from the new tables, published only after every merge succeeded.

    Returns one row per written table with its rows and, for merged tables, the number
    of rejected requests.
    """
    t = Tables(spark, source_dir)
    folder = run_folder(spark, "apply_daily_batches")
    merged = merge_requests(t, folder)
    summary = [(name, table, rejected) for name, (table, rejected) in merged.items()]

    house = Warehouse(spark, source_dir, sources={
        "movies": t.movies, **{name: table for name, (table, _) in merged.items()}})
    paths = {}
    for name, mart in house.marts.items():
        paths[name] = f"{folder}/marts/{name}"
        summary.append((name, write_snapshot(mart, paths[name], MART_SORT_KEYS[name]), None))
    publish(spark, folder, "mart", paths)

    rows = []
    for name, table, rejected in summary:
        rej = rejected.select(F.count_distinct("seq")).first()[0] if rejected is not None else None
        rows.append((name, table.count(), rej))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rejected bigint")
