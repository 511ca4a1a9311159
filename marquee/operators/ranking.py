"""Ordering, numbering and top-k.

``rank_within`` numbers rows in a total order, optionally within groups, without moving
a whole group into one task: a global sort range-partitions the rows, so a group that
holds a third of the table is spread over many sorted partitions. Each partition numbers
its own rows as it writes them. Only a group that continues from earlier partitions needs
an offset, so there is at most one offset per partition, and the sorted rows never move
again.

``top_n`` keeps the best ``n`` rows of each group with ``row_number``; Spark plans a
partial group limit before the shuffle, so a hot group sends at most ``n`` rows per map
task. ``top_k`` is a global top-k report with a rank column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.snapshots import materialize


def _count_up(by: list[str], name: str):
    """Adds ``name``: the place of each row in its run of equal ``by`` values, from 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0  # the group that the previous batch ended with, and its rows so far
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.zeros(batch.num_rows, bool)
            for column in map(batch.column, by):
                now, before = column[1:], column[:-1]
                starts[1:] |= pc.fill_null(pc.not_equal(now, before), False).to_numpy(zero_copy_only=False)
                starts[1:] |= pc.xor(now.is_null(), before.is_null()).to_numpy(zero_copy_only=False)
            rows = np.arange(batch.num_rows)
            place = rows - np.maximum.accumulate(np.where(starts, rows, 0)) + 1
            if [batch.column(c)[0].as_py() for c in by] == last:
                place[:np.argmax(starts) if starts.any() else len(rows)] += count
            last, count = [batch.column(c)[-1].as_py() for c in by], int(place[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, name])

    return run


def rank_within(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Adds ``name`` (bigint, from 1): the place of each row in ``order`` within ``by``.

    ``order`` must be a total order inside each group (end it with a unique key) for
    the numbering to be reproducible.
    """
    by = list(by)
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in by], *order) \
        .withColumn("_part", F.spark_partition_id())
    if by:
        schema = T.StructType([*ordered.schema.fields, T.StructField("_place", T.LongType())])
        numbered = ordered.mapInArrow(_count_up(by, "_place"), schema)
    else:  # the lower 33 bits of this id count the rows of a partition
        numbered = ordered.withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1)) + 1)
    # Stored, so the numbers do not depend on how the table is split when it is read back.
    tagged = materialize(numbered)

    # Per partition: the group it starts with, and the group it ends with and its rows there.
    group = F.struct(F.lit(0).alias("_"), *by)
    ends = tagged.groupBy("_part").agg(F.min(group).alias("first"), F.max(group).alias("last"),
                                       F.max_by("_place", F.struct(group, "_place")).alias("rows"))
    runs = ends.select("_part", F.col("last").alias("group"), "rows", F.lit(False).alias("starts")) \
        .unionByName(ends.select("_part", F.col("first").alias("group"), F.lit(0).cast("bigint").alias("rows"),
                                 F.lit(True).alias("starts")))
    earlier = Window.partitionBy("group").orderBy("_part").rangeBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_before", F.sum("rows").over(earlier)).where("starts AND _before > 0") \
        .select(F.col("_part").alias("_of"), F.col("group").alias("_group"), "_before")
    found = (F.col("_part") == F.col("_of")) & (group == F.col("_group"))
    return tagged.join(F.broadcast(offsets), found, "left") \
        .withColumn(name, F.col("_place") + F.coalesce("_before", F.lit(0))) \
        .select(*df.columns, name)


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
          name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``by`` group in ``order``, numbered 1..n (int)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their rank 1..k (int).

    The cut is a distributed take-ordered; only the ``k`` kept rows are numbered.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
         name: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of ``df`` in ``order``, with their position."""
    numbered = top_k(df, order, offset + limit, name)
    return numbered.where(F.col(name) > offset).withColumn(name, F.col(name).cast("bigint"))
