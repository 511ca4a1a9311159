"""The raw layer: full extracts masked and typed for the warehouse.

Personal data is masked here, before anything is written: emails become a short hash
and names keep their first character. Decimals become doubles, flags 0/1 integers and
timestamps whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.masking import mask_email, mask_name
from marquee.functions.parsing import whole_seconds


def mask_users(users: DataFrame) -> DataFrame:
    """Hashes ``email`` and masks ``first_name`` and ``last_name``; other columns pass."""
    return users.withColumns({
        "email": mask_email("email"),
        "first_name": mask_name("first_name"),
        "last_name": mask_name("last_name"),
    })


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Casts an extract of ``table`` to the warehouse types of the raw layer."""
    if table == "users":
        return df.select("user_id", "username", "email", "first_name", "last_name", "city",
                         "state", "country", "age",
                         whole_seconds("created_at").alias("created_at"))
    if table == "movies":
        return df.select("movie_id", "title", "description", "genre", "release_year",
                         "director", "duration_minutes",
                         F.col("imdb_rating").cast("double").alias("imdb_rating"),
                         whole_seconds("created_at").alias("created_at"))
    if table == "watched_movies":
        return df.select("watched_id", "user_id", "movie_id",
                         whole_seconds("watched_at").alias("watched_at"))
    if table == "ratings":
        return df.select("rating_id", "user_id", "movie_id",
                         F.col("rating").cast("double").alias("rating"),
                         F.col("liked").cast("int").alias("liked"),
                         whole_seconds("rated_at").alias("rated_at"))
    raise ValueError(f"no raw layout for table {table!r}")


def raw_users(users: DataFrame) -> DataFrame:
    """Users as the raw layer stores them: masked, without ``updated_at``."""
    return conform_raw(mask_users(users), "users")


def raw_table(df: DataFrame, table: str) -> DataFrame:
    """Any of the four operational tables as the raw layer stores it."""
    return raw_users(df) if table == "users" else conform_raw(df, table)
