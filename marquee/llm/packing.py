"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes its token ids and one closing id. Longer ones are cut into pieces
of a whole sequence, of which the first may be shorter. Pieces then go, as they come, into
the open sequence with the least room that still takes them (best fit). They are looked at
``LOOK_AHEAD`` at a time, so that short pieces can fill what long ones leave. Only a fixed
number of sequences is open at a time; one more closes the fullest. The open
sequences are found through a bitset with one bit for each amount of free space, so
placing a piece takes the same time however many are open.

Short pieces are dealt evenly to packing tasks of ``PIECES_PER_TASK`` pieces on average,
which keeps what a task holds bounded and leaves at most its last open sequences partly
filled. Pieces of a whole sequence need no packing.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import LinearBpe, read_ranks
from marquee.llm.wordwise import SPLIT_PATTERN, slices
from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

#: Ranks of the byte-level BPE vocabulary with 50,256 tokens.
VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
#: So many pieces are placed at a time, the longest first.
LOOK_AHEAD = 1_000
PIECES_PER_TASK = 100_000
CLOSING_ID = 0
#: A mark that the vocabulary has beside its ranks, and its id.
MARK, MARK_ID = "<|endoftext|>", 50256
#: White space of this length is more than the fast tokenizer can split.
_LONG_SPACE = 100_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "sequence_id bigint, offset bigint")


class BestFit:
    """Bounded-space online best fit for sequences of ``size`` tokens."""

    def __init__(self, size: int, open_sequences: int):
        self.size, self.limit = size, open_sequences
        self.room = 0  # bit f is set while a sequence with f free places is open
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.sequences = 0

    def _take(self, free: int) -> int:
        sequence = self.by_room[free].pop()
        if not self.by_room[free]:
            self.room ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens, 1 to ``size``."""
        fitting = self.room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.sequences
            self.sequences += 1
        left = free - length
        if left:
            self.by_room[left].append(sequence)
            self.room |= 1 << left
            self.open += 1
            if self.open > self.limit:  # the fullest has the least room
                self._take((self.room & -self.room).bit_length() - 1)
        return sequence, self.size - free


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    """One vocabulary per Python worker."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _patient_tokenizer(path: str) -> LinearBpe:
    """The same vocabulary for texts that the other one cannot split."""
    return LinearBpe(read_ranks(path))


def token_ids(text: str, vocabulary: str) -> array:
    """Ids of ``text``, of any length, with ``MARK`` as an id of its own."""
    ids = array("I")
    for number, part in enumerate(text.split(MARK)):
        if number:
            ids.append(MARK_ID)
        if len(part) >= _LONG_SPACE and any(len(m[0]) >= _LONG_SPACE for m in re.finditer(r"\s+", part)):
            ids.frombytes(_patient_tokenizer(vocabulary).encode_chunk(part))
        else:
            ids.extend(_tokenizer(vocabulary).encode_ordinary(part))
    return ids


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``n_tokens`` tokens."""
    first = n_tokens % size or size
    starts = [0, *range(first, n_tokens, size)]
    return list(zip(starts, [b - a for a, b in zip(starts, [*starts[1:], n_tokens])]))


def tokenize_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document (doc_id, text), with the checksum of their ids."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = batch.column("doc_id").to_pylist()
            texts = (text for part in slices(batch.column("text")) for text in part)
            for doc_id, text in zip(ids, texts):
                tokens = token_ids(text or "", vocabulary)
                tokens.append(CLOSING_ID)
                packed = memoryview(tokens.tobytes())
                for piece, (start, length) in enumerate(cut(len(tokens), size)):
                    crc = zlib.crc32(packed[4 * start:4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc))
            yield _table(rows, PIECES)

    return docs.select("doc_id", "text").mapInArrow(tokenize, PIECES)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    types = [pa.int32() if kind == "int" else pa.int64() for kind in kinds]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], list(names))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS,
                open_sequences: int = OPEN_SEQUENCES,
                per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Gives each piece a sequence and its offset there. ``pieces`` is a stored table, since
    it is read more than once and rows are dealt out by their place in it."""
    short = pieces.where(F.col("length") < size)
    tasks = short.count() // per_task + 1
    names = [column.split()[0] for column in PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, task = BestFit(size, open_sequences), None
        for batch in batches:
            for at in range(0, batch.num_rows, LOOK_AHEAD):
                rows = batch.slice(at, LOOK_AHEAD).to_pylist()
                task = rows[0]["task"] if task is None else task
                for row in sorted(rows, key=lambda row: -row["length"]):
                    sequence, row["offset"] = bins.place(row["length"])
                    row["sequence_id"] = (sequence * tasks + task) * 2
                yield _table([tuple(map(row.get, names)) for row in rows], PACKED)

    # One partition for each task number: a task must see all rows of its number and no others.
    # It takes them in a fixed order, so a task that runs again packs them as before.
    dealt = short.withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("task", F.pmod("row", F.lit(tasks)))
    packed = dealt.repartitionById(tasks, F.col("task").cast("int")).sortWithinPartitions("row") \
        .mapInArrow(pack, PACKED)
    whole = pieces.where(F.col("length") == size).select(
        "*", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(whole)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32, sequence_id (unique, not gapless) and offset (place in the
    sequence, gapless from 0). A null or empty text is its closing id alone. Repeated rows
    are packed as often as they come; other columns are ignored.
    """
    return pack_pieces(materialize(tokenize_pieces(docs, vocabulary, size)), size)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, source_dir, "documents"), path)
