"""Near-duplicate documents: every two texts whose word shingles are similar enough.

1. Each text becomes its set of shingles (runs of ``words`` words). Documents with the same
   set form a class, and one of them stands for all from here on.
2. A sketch of ``COORDINATES`` values estimates similarity. In each round, every shingle is
   thrown into one bin; a bin keeps its least value, and values of later rounds are larger.
   After as many rounds as there are bins, round r puts all shingles into bin r, so every
   coordinate is filled. A long text fills all bins in the first round and costs one hash per
   shingle, yet the estimate is as concentrated as that of independent minima.
3. Bands of coordinates are compared. Their number makes the chance to miss a pair at the
   threshold less than ``MISSED``.
4. Classes that share a band are verified on their full sets. Within a group, each class is
   compared with those not yet connected to it, and only the links that join two parts
   leave the task: at most one per class, never all pairs. Large groups are cut into blocks,
   and each pair of blocks is a group of its own.
5. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.wordwise import slices
from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

COORDINATES = 192
MISSED = 1e-6
#: Shingles of a group that one task compares at once (8 bytes each, plus the texts).
BLOCK_SHINGLES = 4_000_000

_EMPTY = np.iinfo(np.uint64).max


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the finaliser of SplitMix64)."""
    x = x + np.uint64(((seed + 1) * 0x9E3779B97F4A7C15) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words of ``text``.

    A-Z count as lower case; words are separated by ASCII white space. A text with fewer
    words has one shingle, all of it; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b"\n".join(found), seed=1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    count = len(found) - words + 1
    runs = _mix(hashes[:count], 0)
    for i in range(1, words):
        runs = _mix(runs ^ hashes[i:i + count], i)
    return np.unique(runs)


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """One sketch per non-empty set, as rows of ``coordinates`` 64-bit values."""
    sketch = np.full((len(sets), coordinates), _EMPTY)
    flat = sketch.reshape(-1)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for round_ in range(2 * coordinates):
        hashed = _mix(values, round_)
        if round_ < coordinates:
            bins = (hashed >> np.uint64(32)) % np.uint64(coordinates)
        else:
            bins = np.uint64(round_ - coordinates)
        value = np.uint64(round_ << 54) | (_mix(hashed, 1) >> np.uint64(10))
        np.minimum.at(flat, owner * coordinates + bins.astype(np.int64), value)
        open_ = (sketch == _EMPTY).any(axis=1)[owner]
        if not open_.any():
            break
        values, owner = values[open_], owner[open_]
    return sketch


def band_rows(threshold: float, coordinates: int = COORDINATES) -> int:
    """The most coordinates per band with which a pair at ``threshold`` shares no band
    with a chance under MISSED."""
    return max(rows for rows in range(1, 17)
               if rows == 1 or (1 - threshold ** rows) ** (coordinates // rows) < MISSED)


def _sketch_documents(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, the digest of the set, and the hashes of the sketch's bands."""
    bands = COORDINATES // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, hashes = [], [], []
            for texts in slices(batch.column("text")):
                sets = [shingle_set(text, words) for text in texts]
                full = [s for s in sets if len(s)]
                keys = sketches(full)[:, :bands * rows].reshape(len(full), bands, rows)
                mixed = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands))
                for i in range(rows):
                    mixed = _mix(mixed ^ keys[:, :, i], i)
                of_set = iter(mixed.view(np.int64))
                sizes += [len(s) for s in sets]
                digests += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                            for s in sets]
                hashes += [next(of_set) if len(s) else None for s in sets]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_shingles": pa.array(sizes, pa.int64()),
                                   "class": pa.array(digests, pa.binary()),
                                   "bands": pa.array(hashes, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, class binary, bands array<bigint>")


def _links_in_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what similar sets connect, at most one per set.

    Starts from one set, compares it with all that are not yet connected, goes on from
    those it reached, and takes a new start when none is left.
    """
    links: list[tuple[int, int]] = []
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(len(values), np.int64)
    left = np.arange(len(sets))  # not yet reached
    reached: list[int] = []
    codes_left, owner_left = codes, np.repeat(left, sizes)
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
        one = reached.pop()
        own = codes[ends[one] - sizes[one]:ends[one]]
        mark[own] = 1
        shared = np.bincount(owner_left, weights=mark[codes_left], minlength=len(sets))[left]
        mark[own] = 0
        near = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
        if near.any():
            new = left[near].tolist()
            links += [(one, other) for other in new]
            reached += new
            left = left[~near]
        if near.any() or len(left) < np.count_nonzero(np.bincount(owner_left)) // 2:
            waiting = np.zeros(len(sets), bool)
            waiting[left] = True
            keep = waiting[owner_left]
            codes_left, owner_left = codes_left[keep], owner_left[keep]
    return links


def _verify(candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the texts of each group of ``candidates`` (grp, doc_id, text)."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked() -> pa.RecordBatch:
            pairs = _links_in_group(sets, percent) if len(sets) > 1 else []
            return pa.record_batch({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()),
                                    "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

        group, ids, sets = None, [], []
        for batch in batches:
            groups, doc_ids = batch.column("grp").to_pylist(), batch.column("doc_id").to_pylist()
            texts = (text for part in slices(batch.column("text")) for text in part)
            for of, doc_id, text in zip(groups, doc_ids, texts):
                if of != group:
                    yield linked()
                    group, ids, sets = of, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text, words))
        yield linked()

    # In a fixed order, so that a task that runs again finds the same links.
    return candidates.repartition("grp").sortWithinPartitions("grp", "doc_id") \
        .mapInArrow(verify, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates among ``docs`` (doc_id, text).

    Two texts are linked when their sets of ``words``-word shingles share at least ``percent``
    % of their union. Returns a row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, its own included) and kept (doc_id is
    component_id). Rows without words, and those without a doc_id, are linked with nothing
    and kept. A doc_id on several rows stands for all of them. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    sketched = materialize(_sketch_documents(texts, words, band_rows(percent / 100)))
    classes = materialize(sketched.where("class IS NOT NULL").groupBy("class")
                          .agg(F.min("doc_id").alias("first")))
    leaders = sketched.join(classes, (sketched["class"] == classes["class"])
                            & (sketched["doc_id"] == classes["first"])) \
        .select("doc_id", "n_shingles", F.explode("bands").alias("band"))

    # Bands shared by the same classes are one group. Its members' hashes tell which these are.
    members = [F.sum(F.xxhash64("doc_id", F.lit(seed)).cast("decimal(20,0)")).alias(f"members_{seed}")
               for seed in (1, 2)]
    groups = leaders.groupBy("band") \
        .agg(F.count(F.lit(1)).alias("classes"), F.sum("n_shingles").alias("shingles"), *members) \
        .where("classes > 1").groupBy("members_1", "members_2") \
        .agg(F.min("band").alias("band"), F.first("shingles").alias("shingles"))
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    in_groups = leaders.join(groups.select("band", blocks.alias("blocks")), "band") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", F.struct("band", F.least(own, "other"), F.greatest(own, "other")).alias("grp"))
    in_groups = materialize(in_groups.distinct())

    # A merge join at every size: how much text moves then follows the input.
    links = _verify(in_groups.hint("merge").join(texts, "doc_id"), words, percent)
    parts = connected_components(links)
    component = classes.join(parts, F.col("first") == F.col("node"), "left") \
        .select("class", F.coalesce("component", "first").alias("component"))
    return sketched.join(materialize(component), "class", "left") \
        .withColumn("component_id", F.coalesce("component", "doc_id")) \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                .alias("component_id"),
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay."""
    dropped = near_duplicate_groups(docs, words, percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), words=3, percent=85)
