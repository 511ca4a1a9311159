"""Merges of a batch of change requests into the operational tables.

A batch carries ``seq`` (arrival order; repeated deliveries share a seq and are
identical) and an event time. Every merge returns the whole new table, one decision
row per request, and the rejected requests with their ``reason`` for quarantine.

Per-key winners are found with grouped ``min_by``/``max_by`` (combined map-side, so a
hot key costs one partial row per task), and new surrogate keys come from an exact
distributed numbering in ``seq`` order, never from a single-task window. Requests are
reduced to one row per pair before users and movies are checked; repeated deliveries do
not change a pair's winner, so only the reported requests are reduced to one per ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_age, store_rating
from marquee.operators.ranking import rank_within
from marquee.sources.schemas import USER_TEXT_LIMITS
from marquee.sources.snapshots import materialize

PAIR = ["user_id", "movie_id"]
# A batch side is broadcast to the base table only below this many rows (checked by a
# count); larger batches use shuffled joins.
BROADCAST_ROWS = 2_000_000
REQUIRED_SIGNUP_FIELDS = ["username", "email", "first_name", "last_name", "city", "state"]
DEFAULT_COUNTRY = "Brazil"
MISSING_FIELD = "missing_field"
TOO_LONG = "too_long"
TAKEN = "taken"
UNKNOWN_USER = "unknown_user"
UNKNOWN_MOVIE = "unknown_movie"
OUT_OF_RANGE = "out_of_range"


@dataclass
class MergeResult:
    """The outcome of one merge."""

    table: DataFrame       # the whole new table
    decisions: DataFrame   # one row per distinct seq
    rejected: DataFrame    # rejected requests: their columns plus ``reason``


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def max_id(df: DataFrame, column: str) -> int:
    """The largest existing surrogate key (0 for an empty table), as a driver scalar."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order: list[Column], id_col: str, base: int) -> DataFrame:
    """Gives ``rows`` keys ``base + 1, base + 2, ...`` in ``order`` (which must be total)."""
    numbered = rank_within(rows, order, name="_n")
    return numbered.withColumn(id_col, (F.lit(base) + F.col("_n")).cast("bigint")).drop("_n")


def requests_once(batch: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a request are dropped."""
    return batch.dropDuplicates(["seq"])


def small_enough(df: DataFrame, rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``rows`` (default ``BROADCAST_ROWS``) rows.

    Merges ask this once, of the raw batch: its row count bounds every key set and
    every set of winners derived from it.
    """
    rows = BROADCAST_ROWS if rows is None else rows
    return df.count() <= rows


def _known(df: DataFrame, key: str, flag: str, probe: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``df`` flagged ``flag``.

    With ``probe``, only keys that its rows name are kept. Spark broadcasts these when their
    measured size allows, so a small batch filters the dimension without shuffling it.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    if probe is not None:
        keys = keys.join(probe.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")
    return keys.distinct().withColumn(flag, F.lit(True))


def judge_signups(users: DataFrame, batch: DataFrame) -> DataFrame:
    """Sign-up requests once per seq with their ``reason`` (NULL when accepted).

    The first matching reason rejects a request: a required field is NULL; a text value
    is longer than its column allows; its username or email equals (exactly) one of an
    existing user or of an earlier request that passed the first two checks.
    """
    req = requests_once(batch).withColumn("_early", early_signup_reason())
    passed = req.where(F.col("_early").isNull())
    first_name = passed.groupBy("username").agg(F.min("seq").alias("_first_username"))
    first_email = passed.groupBy("email").agg(F.min("seq").alias("_first_email"))
    tagged = (req.join(_known(users, "username", "_username_taken", passed), "username", "left")
              .join(_known(users, "email", "_email_taken", passed), "email", "left")
              .join(first_name, "username", "left")
              .join(first_email, "email", "left"))
    taken = (F.coalesce(F.col("_username_taken"), F.lit(False))
             | F.coalesce(F.col("_email_taken"), F.lit(False))
             | F.coalesce(F.col("seq") > F.col("_first_username"), F.lit(False))
             | F.coalesce(F.col("seq") > F.col("_first_email"), F.lit(False)))
    judged = tagged.withColumn("reason", F.coalesce(F.col("_early"), F.when(taken, F.lit(TAKEN))))
    return judged.drop("_early", "_username_taken", "_email_taken", "_first_username", "_first_email")


def early_signup_reason() -> Column:
    """Why a sign-up request is rejected by itself, whoever else signs up."""
    missing = _any([F.col(c).isNull() for c in REQUIRED_SIGNUP_FIELDS])
    too_long = _any([F.coalesce(F.length(c) > n, F.lit(False)) for c, n in USER_TEXT_LIMITS.items()])
    return F.when(missing, F.lit(MISSING_FIELD)).when(too_long, F.lit(TOO_LONG))


def insert_users(users: DataFrame, batch: DataFrame) -> MergeResult:
    """Merges sign-up requests into ``users``.

    Requests that ``judge_signups`` accepts get ``max(user_id) + rank`` by seq, country
    ``Brazil`` when not given and the age's integer value (0 when it is not all decimal
    digits).
    """
    judged = materialize(judge_signups(users, batch))  # read for the table and the rejections

    accepted = assign_ids(judged.where(F.col("reason").isNull()), [F.col("seq").asc()],
                          "user_id", max_id(users, "user_id"))
    accepted = accepted.withColumns({
        "country": F.when(F.col("country").isNull() | (F.col("country") == ""), F.lit(DEFAULT_COUNTRY))
                    .otherwise(F.col("country")),
        "age": parse_age("age"),
    })
    new_rows = accepted.select("user_id", "username", "email", "first_name", "last_name", "city",
                               "state", "country", "age", "created_at",
                               F.col("created_at").alias("updated_at"))
    table = users.unionByName(new_rows.select(*users.columns))
    rejected = judged.where(F.col("reason").isNotNull())
    decided = (rejected.select("seq", F.lit(False).alias("accepted"), "reason",
                               F.lit(None).cast("bigint").alias("user_id"), "username", "email",
                               F.lit(None).cast("string").alias("country"),
                               F.lit(None).cast("int").alias("age"), "created_at")
               .unionByName(accepted.select("seq", F.lit(True).alias("accepted"),
                                            F.lit(None).cast("string").alias("reason"), "user_id",
                                            "username", "email", "country", "age", "created_at")))
    return MergeResult(table, decided, rejected)


def missing_key() -> Column:
    """``missing_field`` for a request that names no user or no movie, else NULL."""
    return F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit(MISSING_FIELD))


def reference_reasons(req: DataFrame, users: DataFrame, movies: DataFrame,
                      earlier: str | None = None) -> DataFrame:
    """Adds ``reason``: an earlier reason if any, else missing key, unknown user or movie."""
    tagged = (req.join(_known(users, "user_id", "_known_user"), "user_id", "left")
              .join(_known(movies, "movie_id", "_known_movie"), "movie_id", "left"))
    reason = (missing_key().when(F.col("_known_user").isNull(), F.lit(UNKNOWN_USER))
              .when(F.col("_known_movie").isNull(), F.lit(UNKNOWN_MOVIE)))
    if earlier is not None:
        reason = F.coalesce(F.col(earlier), reason)
    out = tagged.withColumn("reason", reason).drop("_known_user", "_known_movie")
    return out.drop(earlier) if earlier is not None else out


def rejected_requests(judged: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The requests that have a ``reason`` already or name an unknown user or movie.

    Only distinct keys are compared with ``users`` and ``movies``. The unknown ones are
    stored first, so their size is known and Spark need not shuffle the requests for a few.
    """
    named = judged.where(F.col("reason").isNull()).drop("reason")

    def unknown(table: DataFrame, key: str, reason: str) -> DataFrame:
        keys = named.select(key).distinct().join(table.select(key), key, "left_anti")
        return materialize(keys.withColumn(f"_{reason}", F.lit(reason)))

    found = named.join(unknown(users, "user_id", UNKNOWN_USER), "user_id", "left") \
        .join(unknown(movies, "movie_id", UNKNOWN_MOVIE), "movie_id", "left") \
        .withColumn("reason", F.coalesce(f"_{UNKNOWN_USER}", f"_{UNKNOWN_MOVIE}"))
    return judged.where(F.col("reason").isNotNull()) \
        .unionByName(found.where(F.col("reason").isNotNull()).select(*judged.columns))


def of_known(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose user and movie exist."""
    return pairs.join(users.select("user_id"), "user_id", "left_semi") \
        .join(movies.select("movie_id"), "movie_id", "left_semi").select(*pairs.columns)


def first_watches(valid: DataFrame) -> DataFrame:
    """Per (user, movie): the lowest seq and that request's ``watched_at`` (NULL kept).

    Also combines partial results: rows of earlier winners merge like requests.
    """
    return valid.groupBy(*PAIR).agg(F.min("seq").alias("seq"),
                                    F.min_by("watched_at", "seq").alias("watched_at"))


def insert_new_watches(watched: DataFrame, firsts: DataFrame, few: bool | None = None) -> DataFrame:
    """``watched`` plus one row per pair of ``firsts`` it lacks, numbered by seq."""
    known = watched.select(*PAIR).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    few = small_enough(firsts) if few is None else few
    if few:
        # Only pairs of the batch can collide: find them with a broadcast of the batch,
        # so the base table is scanned but never shuffled.
        known = known.join(F.broadcast(firsts.select(*PAIR)), PAIR, "left_semi")
    fresh = firsts.join(known, PAIR, "left_anti")
    new_rows = assign_ids(fresh, [F.col("seq").asc()], "watched_id", max_id(watched, "watched_id"))
    return watched.unionByName(new_rows.select(*watched.columns))


def mark_watched(watched: DataFrame, batch: DataFrame, users: DataFrame,
                 movies: DataFrame) -> MergeResult:
    """Inserts each new (user, movie) pair once, with the ``watched_at`` of its lowest
    valid seq; repeats and pairs already watched change nothing. Requests naming no
    user or movie, an unknown user or an unknown movie are rejected."""
    firsts = of_known(first_watches(batch), users, movies)
    judged = reference_reasons(batch, users, movies)
    decisions = judged.select("seq", F.col("reason").isNull().alias("valid"), "reason")
    return MergeResult(insert_new_watches(watched, firsts, small_enough(batch)), requests_once(decisions),
                       requests_once(judged.where(F.col("reason").isNotNull())))


def validate_ratings(batch: DataFrame, once: bool = True) -> DataFrame:
    """One row per request: validity, reason and the rating and flag as they are stored.

    A request needs a user, a movie and a rating in 1..5 (as sent). The stored rating is
    rounded to one decimal; ``liked`` defaults to ``rating >= 4`` on the unrounded value.
    ``once=False`` keeps repeated deliveries (for streams, where the per-pair winners
    are insensitive to copies of a request).
    """
    req = requests_once(batch) if once else batch
    reason = (F.when(F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull(),
                     F.lit(MISSING_FIELD))
              .when((F.col("rating") < 1) | (F.col("rating") > 5), F.lit(OUT_OF_RANGE)))
    judged = req.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return judged.withColumns({
        "valid": ok,
        "rating_stored": F.when(ok, store_rating("rating")),
        "liked_stored": F.when(ok, F.coalesce(F.col("liked"), F.col("rating") >= 4)),
    })


def judge_ratings(requests: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``validate_ratings`` on every delivery, with unknown users, then movies, rejected too."""
    validated = validate_ratings(requests, once=False).withColumnRenamed("reason", "_early")
    return reference_reasons(validated, users, movies, earlier="_early")


WINNER_COLUMNS = ["user_id", "movie_id", "seq", "rating_stored", "liked_stored", "rated_at", "first_seq"]


def last_ratings(valid: DataFrame) -> DataFrame:
    """Per (user, movie): the values of the highest valid seq and the lowest valid seq.

    Accepts requests (``seq``) or earlier winners (``seq`` and ``first_seq``), so
    partial results of several batches combine into the same answer.
    """
    first = F.col("first_seq") if "first_seq" in valid.columns else F.col("seq")
    # One value each instead of a struct: Spark then aggregates by hashing, without a sort.
    wins = [F.max_by(c, "seq").alias(c) for c in ("rating_stored", "liked_stored", "rated_at")]
    return valid.groupBy(*PAIR).agg(F.max("seq").alias("seq"), *wins, F.min(first).alias("first_seq"))


def apply_ratings(ratings: DataFrame, winners: DataFrame, few: bool | None = None) -> DataFrame:
    """``ratings`` with each winner applied: an existing pair keeps its ``rating_id`` and
    takes the winner's values, a new pair gets ``max(rating_id) + rank`` by first seq.

    When the winners are few they are broadcast: matched and untouched rows come from
    map-side joins and the base table is never shuffled; otherwise one outer join.
    """
    wins = winners.select(*PAIR, "rating_stored", "liked_stored",
                          F.col("rated_at").alias("_win_rated_at"), "first_seq")
    take = lambda new, old: F.when(F.col("first_seq").isNotNull(), F.col(new)).otherwise(F.col(old))
    columns = ["rating_id", *PAIR, take("rating_stored", "rating").alias("rating"),
               take("liked_stored", "liked").alias("liked"),
               take("_win_rated_at", "rated_at").alias("rated_at")]
    few = small_enough(wins) if few is None else few
    if few:
        existing = ratings.join(F.broadcast(wins), PAIR, "left").select(*columns)
        matched = ratings.select(*PAIR).join(F.broadcast(wins.select(*PAIR)), PAIR, "left_semi")
        fresh = wins.join(matched, PAIR, "left_anti")
    else:
        merged = ratings.join(wins, PAIR, "full_outer")
        existing = merged.where(F.col("rating_id").isNotNull()).select(*columns)
        fresh = merged.where(F.col("rating_id").isNull()).select(
            *PAIR, "first_seq", "rating_stored", "liked_stored", "_win_rated_at")
    fresh = fresh.select(*PAIR, "first_seq", F.col("rating_stored").alias("rating"),
                         F.col("liked_stored").alias("liked"), F.col("_win_rated_at").alias("rated_at"))
    new_rows = assign_ids(fresh, [F.col("first_seq").asc()], "rating_id", max_id(ratings, "rating_id"))
    return existing.unionByName(new_rows.select(*existing.columns))


def upsert_ratings(ratings: DataFrame, batch: DataFrame, users: DataFrame,
                   movies: DataFrame) -> MergeResult:
    """Last write wins per (user, movie): the valid request with the highest seq sets
    rating, flag and time; an existing pair keeps its ``rating_id``, a new pair gets
    ``max(rating_id) + rank`` by the seq of its first valid request."""
    valid = validate_ratings(batch, once=False).where("valid")
    winners = of_known(last_ratings(valid), users, movies).select(*WINNER_COLUMNS)
    judged = judge_ratings(batch, users, movies)
    decisions = judged.select("seq", F.col("reason").isNull().alias("valid"), "reason",
                              "rating_stored", "liked_stored")
    return MergeResult(apply_ratings(ratings, winners, small_enough(batch)), requests_once(decisions),
                       requests_once(judged.where(F.col("reason").isNotNull())))


def cascade_delete(fact: DataFrame, fact_name: str, id_col: str, users: DataFrame,
                   movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits a fact table into rows whose user and movie exist and removed orphans.

    Returns ``(kept, removed)``; ``removed`` has ``fact, row_id, user_id, movie_id,
    missing`` with missing 'user', 'movie' or 'both'.
    """
    tagged = (fact.join(_known(users, "user_id", "_u"), "user_id", "left")
              .join(_known(movies, "movie_id", "_m"), "movie_id", "left"))
    missing = (F.when(F.col("_u").isNull() & F.col("_m").isNull(), F.lit("both"))
               .when(F.col("_u").isNull(), F.lit("user"))
               .when(F.col("_m").isNull(), F.lit("movie")))
    tagged = materialize(tagged.withColumn("missing", missing).drop("_u", "_m"))  # joined once, read twice
    kept = tagged.where(F.col("missing").isNull()).select(*fact.columns)
    removed = tagged.where(F.col("missing").isNotNull()).select(
        F.lit(fact_name).alias("fact"), F.col(id_col).alias("row_id"), *PAIR, "missing")
    return kept, removed
