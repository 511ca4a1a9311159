"""Public JSON records of users and movies, written as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_RECORD = ["user_id", "username", "email", "first_name", "last_name", "city", "state",
               "country", "age"]
MOVIE_RECORD = ["movie_id", "title", "description", "genre", "release_year", "director",
                "duration_minutes", "imdb_rating"]
RECORDS = {"user": ("user_id", USER_RECORD), "movie": ("movie_id", MOVIE_RECORD)}


def records(df: DataFrame, kind: str) -> DataFrame:
    """``(id, record)``: the public fields of each row as a JSON object, NULLs as null."""
    key, fields = RECORDS[kind]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(key, record.alias("record"))


def export_records(df: DataFrame, kind: str, path: str) -> DataFrame:
    """Writes the records of ``kind`` ('user' or 'movie') as a JSON-lines folder and
    returns ``(id, record)`` read back from the files."""
    key, _ = RECORDS[kind]
    records(df, kind).select(F.col("record").alias("value")).write.mode("errorifexists").text(path)
    lines = df.sparkSession.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
                        F.col("value").alias("record"))
