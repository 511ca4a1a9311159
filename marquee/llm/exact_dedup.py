"""Exact de-duplication that no group of copies can slow down.

Texts are grouped by their SHA-256 digest and their whole content, so equal digests alone
never merge two documents. Spark first combines the copies within each task, which
leaves one row per task and text to shuffle. The few digests that hold more than one in
``BUCKETS`` of all rows are dealt further over ``SALTS`` groups each; the winners of these
are combined in a second, small step.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

#: A digest is hot when it has more than one in BUCKETS of all rows, so at most BUCKETS
#: digests (32 bytes each) are ever broadcast.
BUCKETS = 2_000
SALTS = 64
#: Stands for a missing doc_id where rows are compared; no other one is smaller.
_NO_ID = -2 ** 63


def normalized(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after A-Z became lower case. Returns doc_id,
    keep_id (the largest doc_id of the group, null if it has none), group_size, kept and
    text_sha256. Of repeated rows with the same doc_id and text, ``kept`` is true for one.
    Null texts form a group with empty ones. Other columns are ignored.
    """
    rows = docs.select("doc_id", normalized(F.col("text")).alias("content")) \
        .select("doc_id", "content", F.unhex(F.sha2("content", 256)).alias("digest"))
    # The row number tells repeated rows apart; it is stored, so it stays the same.
    keys = materialize(rows.select("doc_id", "digest",
                                   F.monotonically_increasing_id().alias("row")))
    hot = F.broadcast(keys.groupBy("digest").count()
                      .where(F.col("count") * BUCKETS > keys.count()).select("digest"))

    best = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    plain = rows.join(hot, "digest", "left_anti").groupBy("digest", "content").agg(*best)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    salted = rows.join(hot, "digest", "left_semi").select("*", salt) \
        .groupBy("digest", "content", "salt").agg(*best) \
        .groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"),
                                          F.sum("group_size").alias("group_size"))
    first = keys.groupBy("digest").agg(
        F.max_by("row", F.coalesce("doc_id", F.lit(_NO_ID))).alias("keep_row"))
    # Stored without the content: from here on a digest stands for one text, or the job fails.
    groups = materialize(plain.unionByName(salted).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
        F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("two texts share a SHA-256 digest")))
        .cast("boolean").alias("clash")).join(first, "digest")).drop("clash")

    # The few hot groups are sent to their rows, so that no task gets all rows of one digest.
    found = keys.join(hot, "digest", "left_anti").join(groups, "digest") \
        .unionByName(keys.join(F.broadcast(groups.join(hot, "digest", "left_semi")), "digest"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest doc_id.

    All columns stay. Rows without a doc_id give way to an equal text that has one.
    """
    lost = duplicate_groups(docs).where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))) \
        .select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"),
                       F.sha2(normalized(F.col("text")), 256).alias("digest"))
    same = Window.partitionBy("id", "digest").orderBy("id", "digest")
    return rows.join(lost, ["id", "digest"], "left_anti") \
        .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")


def duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return duplicate_groups(read_table(spark, source_dir, "documents"))
