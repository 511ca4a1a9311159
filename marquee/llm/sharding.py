"""Dealing documents to shards that can grow without reshuffling.

Shards are the leaves of a tree of regions, racks and shards, each with a weight. A
document descends the tree: at every level each child draws -ln(u) / weight, with u a hash
of the document and the child's name, and the smallest draw wins. So a child is chosen in
proportion to its weight, and when weights change, documents move only into subtrees that
gained weight or out of those that lost it. A shard that stands in a new region of its own
therefore takes documents only into itself, and nothing moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards numbered from 0, as many in every rack and racks in every region."""
    return [Shard((region * racks + rack) * shards + shard, f"region-{region}", f"rack-{rack}")
            for region in range(regions) for rack in range(racks) for shard in range(shards)]


def with_new_region(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``layout`` and one more shard in a region of its own."""
    number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(number, f"region-of-{number}", "rack-0", weight)]


def _choose(key: Column, path: str, options: dict[str, tuple[float, Column]]) -> Column:
    """The outcome of the option with the smallest weighted draw for ``key``."""
    if len(options) == 1:
        return next(iter(options.values()))[1]
    draws = []
    for name, (weight, _) in options.items():
        hashed = F.xxhash64(key, F.lit(f"{path}/{name}"))
        uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / 2 ** 53
        draws.append(-F.log(uniform) / weight)
    least = F.least(*draws)
    return reduce(lambda rest, option: F.when(option[0] == least, option[1]).otherwise(rest),
                  list(zip(draws, (outcome for _, outcome in options.values())))[::-1][1:],
                  list(options.values())[-1][1])


def shard_of(key: Column, layout: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to."""
    regions: dict[str, dict[str, list[Shard]]] = {}
    for shard in layout:
        regions.setdefault(shard.region, {}).setdefault(shard.rack, []).append(shard)
    by_region = {}
    for region, racks in regions.items():
        by_rack = {}
        for rack, shards in racks.items():
            leaves = {str(s.number): (s.weight, F.lit(s.number)) for s in shards}
            by_rack[rack] = (sum(s.weight for s in shards), _choose(key, f"{region}/{rack}", leaves))
        by_region[region] = (sum(weight for weight, _ in by_rack.values()), _choose(key, region, by_rack))
    return _choose(key, "", by_region)


def assign_shards(docs: DataFrame, layout: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text) and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and ROW_BYTES), text_crc32, shard, slot
    (from 0, without gaps within a shard) and grown_shard, the shard under ``grown``. A
    null text has no bytes. The doc_id alone decides, so repeated rows and rows without a
    doc_id share a shard. Other columns are ignored.
    """
    key = F.coalesce("doc_id", F.lit(-1))
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, layout).alias("shard"), shard_of(key, grown).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    # Rows are numbered within the task that read them; counts of earlier tasks are added.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count() \
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "part"]) \
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("start") + F.col("place")).alias("slot"), "grown_shard")


def shards_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if a 25th were added."""
    layout = even_layout(regions=2, racks=3, shards=4)
    docs = read_table(spark, source_dir, "documents")
    return assign_shards(docs, layout, with_new_region(layout)).withColumn("law", F.lit("key"))
