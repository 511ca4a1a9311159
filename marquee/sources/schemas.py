"""Declared schemas of the source tables, change batches and model tables.

Source tables are read with these schemas instead of inferring one, so a file with
a drifted column type fails at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("director", T.StringType()),
    T.StructField("duration_minutes", T.IntegerType()),
    T.StructField("imdb_rating", T.DecimalType(3, 1)),
    T.StructField("created_at", NTZ),
])

WATCHED_MOVIES = T.StructType([
    T.StructField("watched_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("watched_at", NTZ),
])

RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DecimalType(2, 1)),
    T.StructField("liked", T.BooleanType()),
    T.StructField("rated_at", NTZ),
])

USER_SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("created_at", NTZ),
])

WATCH_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("watched_at", NTZ),
])

RATING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("liked", T.BooleanType()),
    T.StructField("rated_at", NTZ),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", NTZ),
    T.StructField("end_time", NTZ),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])

USER_FACTORS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

MOVIE_FACTORS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

SOURCE_TABLES = {
    "users": USERS,
    "movies": MOVIES,
    "watched_movies": WATCHED_MOVIES,
    "ratings": RATINGS,
    "user_signups": USER_SIGNUPS,
    "watch_events": WATCH_EVENTS,
    "rating_events": RATING_EVENTS,
    "model_runs": MODEL_RUNS,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
}

# Column lists of the full extract of each operational table; users leaves out updated_at.
EXTRACT_COLUMNS = {
    "users": ["user_id", "username", "email", "first_name", "last_name", "city", "state",
              "country", "age", "created_at"],
    "movies": ["movie_id", "title", "description", "genre", "release_year", "director",
               "duration_minutes", "imdb_rating", "created_at"],
    "watched_movies": ["watched_id", "user_id", "movie_id", "watched_at"],
    "ratings": ["rating_id", "user_id", "movie_id", "rating", "liked", "rated_at"],
}

# Key and sort order of each raw table, used when a snapshot is written.
RAW_SORT_KEYS = {
    "users": ["user_id"],
    "movies": ["movie_id"],
    "watched_movies": ["user_id", "movie_id"],
    "ratings": ["user_id", "movie_id"],
}

# Maximum lengths, in characters, of the text columns of the operational schema.
USER_TEXT_LIMITS = {
    "username": 100, "email": 255, "first_name": 100, "last_name": 100,
    "city": 100, "state": 2, "country": 100,
}
MOVIE_TEXT_LIMITS = {"title": 255, "genre": 100, "director": 255}
