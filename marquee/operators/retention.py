"""How many users of each sign-up month still watch something new in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _month(time: str):
    """Months since year 0, so that months can be subtracted."""
    return F.year(time) * 12 + F.month(time) - 1


def viewer_retention(users: DataFrame, watched: DataFrame) -> DataFrame:
    """One row for each month of sign-up and each month from then to the latest watch.

    ``viewers`` are the cohort's users with a first watch of any movie in that month. Months without
    viewers have rows too. Users without ``created_at`` and watches without ``watched_at`` are left
    out; without any watch there are no rows. Watches are reduced to one per user and month
    before they are joined, so heavy accounts weigh no more than others.
    """
    joined = users.where("created_at IS NOT NULL").select("user_id", _month("created_at").alias("cohort"))
    active = watched.where("watched_at IS NOT NULL").select("user_id", _month("watched_at").alias("month")).distinct()
    last = watched.agg(F.max(_month("watched_at")).alias("last"))  # one row
    viewers = joined.join(active, "user_id").where("month >= cohort").groupBy("cohort", "month") \
        .agg(F.count_distinct("user_id").alias("viewers"))
    months = joined.groupBy("cohort").agg(F.count_distinct("user_id").alias("cohort_users")) \
        .join(F.broadcast(last), F.col("cohort") <= F.col("last")) \
        .select("cohort", "cohort_users", F.explode(F.sequence("cohort", "last")).alias("month"))
    found = F.coalesce("viewers", F.lit(0).cast("bigint"))
    return months.join(viewers, ["cohort", "month"], "left").select(
        F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_users",
        found.alias("viewers"), (found / F.col("cohort_users")).alias("retention"))
