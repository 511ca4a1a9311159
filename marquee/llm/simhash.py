"""Near-duplicate documents by SimHash: texts whose 64-bit fingerprints differ in few bits.

1. Every run of words is hashed, and each bit of a text's fingerprint is what most hashes have
   there. Equal fingerprints are one from here on.
2. Two fingerprints that differ in at most ``most`` bits agree in all but ``most`` of the parts
   that the 64 bits are cut into. So every choice of parts that may be the equal ones deals the
   fingerprints to groups, and no near pair is missed. There are more parts, and thus smaller
   groups, the more fingerprints there are.
3. Inside a group, a table holds each fingerprint's Hamming distances to ``PIVOTS``, some fixed
   reference fingerprints. By the triangle inequality, near fingerprints have nearly the same
   distance to every pivot. A pair is discarded when any of these distances differs by more
   than ``most``, and only pairs that survive are compared bit by bit.
4. A fingerprint is compared with those of its group that are not yet connected to it, so at most
   one link for each fingerprint leaves a task, never all pairs. Large groups are cut into
   blocks, and each pair of blocks is a group of its own.
5. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.wordwise import slices
from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

WORDS = 4
BITS = 4
SEED = 42
#: Reference fingerprints: random numbers, the same in every run.
PIVOTS = np.random.default_rng(64).integers(0, 2 ** 64, 16, np.uint64)
#: Fingerprints of a group that one task compares at once (32 bytes each).
BLOCK = 50_000
#: A group has about so many fingerprints at most if they are spread evenly.
GROUP = 256
MOST_PARTS = 12


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of the runs of ``words`` words of ``text``, repeats included.

    A-Z count as lower case; words are separated by ASCII white space. A text with fewer
    words is one run; one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = list(accumulate(len(word) + 1 for word in found))
    starts = [0, *ends[:-1]]
    runs = zip(starts, ends[words - 1:]) if len(found) >= words else [(0, ends[-1])]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id and the fingerprint of every whole text, as a signed 64-bit number."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, words) for texts in slices(batch.column("text")) for text in texts],
                             np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": found.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(hash_texts, "doc_id bigint, print bigint")


def equal_parts(count: int, most: int) -> list[int]:
    """Masks of the bits that may be equal in two near fingerprints: any near pair agrees in
    all bits of one of them. ``count`` fingerprints give groups of about ``GROUP`` or fewer."""
    def bits(parts: int) -> int:
        return 64 * (parts - most) // parts

    parts = next((p for p in range(most + 1, MOST_PARTS) if count / 2 ** bits(p) <= GROUP), MOST_PARTS)
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [2 ** high - 2 ** low for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, parts - most)]


def near_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Places of near fingerprints, so that the links connect all that is connected.

    Starts from one, compares it with all that are not yet reached, goes on from those that it
    reached, and takes a new start when none is left. At most one link for each fingerprint.
    """
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left = np.argsort(distances[:, 0], kind="stable")  # so near ones lie in one stretch
    first = distances[left, 0]
    links: list[tuple[int, int]] = []
    reached: list[int] = []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left, first = left[1:], first[1:]
        one = reached.pop()
        low, high = np.searchsorted(first, (distances[one, 0] - most, distances[one, 0] + most + 1))
        others = left[low:high]
        apart = np.abs(distances[others] - distances[one]).max(axis=1, initial=0)
        places = np.flatnonzero(apart <= most)
        places = places[np.bitwise_count(prints[others[places]] ^ prints[one]) <= most]
        if len(places):
            new = others[places].tolist()
            links += [(one, other) for other in new]
            reached += new
            left, first = np.delete(left, low + places), np.delete(first, low + places)
    return links


def _link_groups(grouped: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between near fingerprints of each group of ``grouped`` (mask, bits, one,
    other, print)."""
    key = ["mask", "bits", "one", "other"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None  # the group that the previous batch ended with

        def linked(groups: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [prints[near_links(prints, most)].reshape(-1, 2) for prints in groups if len(prints) > 1]
            found = np.concatenate([np.empty((0, 2), np.uint64), *pairs]).view(np.int64)
            return pa.record_batch({"a": found[:, 0], "b": found[:, 1]})

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in key])
            prints = batch.column("print").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            groups = np.split(prints, cuts)
            if last is None or (keys[:, 0] == last).all():
                held.append(groups.pop(0))
            if groups:
                yield linked([np.concatenate(held), *groups[:-1]] if held else groups[:-1])
                held = [groups[-1]]
            last = keys[:, -1]
        if held:
            yield linked([np.concatenate(held)])

    return grouped.repartition(*key).sortWithinPartitions(*key, "print").mapInArrow(link, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, words: int = WORDS, most: int = BITS) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) whose fingerprints are linked, where those that differ
    in at most ``most`` bits have a link.

    Returns a row per input row: doc_id, print (the fingerprint as a signed number) and
    component_id, the smallest doc_id reachable over links, its own included. Null and empty
    texts have fingerprint 0 and are linked like any other. A row without a doc_id links
    others, and has the component_id of its group, if any has an id. Other columns are ignored.
    """
    hashed = materialize(with_simhash(docs, words))
    prints = materialize(hashed.groupBy("print").agg(F.min("doc_id").alias("first")))
    masks = equal_parts(prints.count(), most)
    signed = [mask - 2 ** 64 if mask >= 2 ** 63 else mask for mask in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in signed])).alias("mask", "m")) \
        .select("print", "mask", F.col("print").bitwiseAND(F.col("m")).alias("bits"))

    # Groups of one need no task, and large ones are cut.
    sizes = materialize(keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("print"), blocks)
    grouped = keyed.join(sizes, ["mask", "bits"]) \
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))) \
        .select("mask", "bits", F.least(own, "with").alias("one"), F.greatest(own, "with").alias("other"), "print")
    parts = connected_components(_link_groups(grouped, most))

    of_print = prints.join(parts, F.col("print") == F.col("node"), "left") \
        .select("print", "first", F.coalesce("component", "print").alias("component"))
    least = of_print.groupBy("component").agg(F.min("first").alias("component_id"))
    component = materialize(of_print.join(least, "component").select("print", "component_id"))
    return hashed.join(component, "print").select("doc_id", "print", "component_id")


def near_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal digits, and its group."""
    found = simhash_groups(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
