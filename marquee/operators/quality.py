"""Data checks: the operational schema's rules as violation counts, and table counts.

Every check is a lazy one-row aggregate; all of them are unioned into one result so a
single action evaluates them. Row-level rules of a table share one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.schemas import MOVIE_TEXT_LIMITS, USER_TEXT_LIMITS

PAIR = ["user_id", "movie_id"]


def _rule(df: DataFrame, table: str, rule: str, count) -> DataFrame:
    return df.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def shared_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose non-NULL value of ``cols`` appears in another row, as a one-row count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    groups = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(F.sum("n").alias("v"))


def _shared(df, table, rule, cols):
    return shared_rows(df, cols).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                        F.coalesce("v", F.lit(0)).cast("bigint").alias("violations"))


def _primary_key(df, table, key):
    """Rows whose key is NULL or shared with another row, in one grouped pass."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return _rule(groups, table, f"pk_{key}", F.sum(bad))


def _row_rules(df: DataFrame, table: str, rules: dict[str, object]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"'{table}' AS table_name",
                             f"stack({len(rules)}, {stacked}) AS (rule, violations)")


def _missing_parent(df, table, key, parent, rule):
    orphans = df.where(F.col(key).isNotNull()).join(parent.select(key).distinct(), key, "left_anti")
    return _rule(orphans, table, rule, F.count(F.lit(1)))


def check_constraints(users: DataFrame, movies: DataFrame, watched: DataFrame,
                      ratings: DataFrame) -> DataFrame:
    """Violations per (table, rule), every rule listed even with none."""
    def longer(c, n):
        return F.length(c) > n

    parts = [
        _primary_key(users, "users", "user_id"),
        _shared(users, "users", "unique_username", ["username"]),
        _shared(users, "users", "unique_email", ["email"]),
        _row_rules(users, "users", {
            "not_null_username": F.col("username").isNull(),
            "not_null_email": F.col("email").isNull(),
            **{f"length_{c}": longer(c, n) for c, n in USER_TEXT_LIMITS.items()},
        }),
        _primary_key(movies, "movies", "movie_id"),
        _row_rules(movies, "movies", {
            "not_null_title": F.col("title").isNull(),
            **{f"length_{c}": longer(c, n) for c, n in MOVIE_TEXT_LIMITS.items()},
        }),
    ]
    for table, df, key in (("watched_movies", watched, "watched_id"), ("ratings", ratings, "rating_id")):
        rules = {"not_null_user_id": F.col("user_id").isNull(), "not_null_movie_id": F.col("movie_id").isNull()}
        if table == "ratings":
            rules["range_rating"] = (F.col("rating") < 1) | (F.col("rating") > 5)
        parts += [
            _primary_key(df, table, key),
            _row_rules(df, table, rules),
            _shared(df, table, "unique_pair", PAIR),
            _missing_parent(df, table, "user_id", users, "fk_user"),
            _missing_parent(df, table, "movie_id", movies, "fk_movie"),
        ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_counts(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Row count of every table of every layer (``{layer: {table: df}}``), one row each."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, tables in layers.items() for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
