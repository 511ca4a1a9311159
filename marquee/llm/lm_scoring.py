"""Scoring documents with a masked language model.

A small network predicts each word from the ``REACH`` words on either side of it, never
from itself. The sum of the log-probabilities of a document's words is its pseudo
log-likelihood. Every distinct word of the corpus is counted, in a table that grows with it.
Words are grouped by frequency into at most ``CLASSES`` classes of about equal weight, and by their
last letters into ``ENDINGS`` endings, which tell much of a word's language and grammar. The network
sees both of each neighbour. It predicts the word's class, then its ending, and the word's own count says
how likely it is among the words that share both.

No worker holds all words. Documents are dealt to blocks, and within a block each distinct
word has a number. The counts are joined to the numbered words of each block, and then
replace the words in its documents.

Training is spread over the corpus: every task trains a copy of the same initial network on
all of its documents, and the copies are averaged, weighted by the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.wordwise import slices
from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

CLASSES = 128
ENDINGS = 64
#: How many bytes from its end make a word's ending.
ENDING_BYTES = 3
REACH = 2
WIDTH = 24
#: Words per step, so few that their numbers stay in the processor's cache.
STEP = 512
RATE = 0.01
#: A block ends with the text that brings it to so many distinct words.
BLOCK_WORDS = 2 ** 19

#: Stands for the places before the first and after the last word.
_OUTSIDE = CLASSES * ENDINGS


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def number_words(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` and the distinct words of each block of them.

    A document is a row with block, doc_id and ``words``, the numbers of its words as 32-bit
    integers. A word is a row with block, number, word (a 64-bit hash, whose highest bits are the
    ending) and n, how often the block has it. Words are separated by ASCII white space.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers, counts = _Numbers(), np.zeros(0, np.int64)

        def words() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            endings = np.fromiter((xxhash.xxh64_intdigest(word[-ENDING_BYTES:]) for word in numbers), np.uint64, len(numbers))
            hashes = hashes // ENDINGS + endings % ENDINGS * (2 ** 64 // ENDINGS)
            return _rows(len(numbers), block=np.full(len(numbers), block), number=np.arange(len(numbers), dtype=np.int32),
                         word=hashes.view(np.int64), n=counts)

        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                ids, rows, blocks = batch.column("doc_id").slice(at, len(texts)), [], []
                at += len(texts)
                for text in texts:
                    if len(numbers) >= BLOCK_WORDS:
                        counts = _added(counts, rows[len(rows) - blocks.count(block):], len(numbers))
                        yield words()
                        block, numbers, counts = block + 1, _Numbers(), np.zeros(0, np.int64)
                    split = (text or "").encode("utf-8", "replace").split()
                    rows.append(np.fromiter(map(numbers.__getitem__, split), np.int32, len(split)))
                    blocks.append(block)
                counts = _added(counts, rows[len(rows) - blocks.count(block):], len(numbers))
                yield _rows(len(rows), block=blocks, doc_id=ids, words=[row.tobytes() for row in rows])
        if numbers:
            yield words()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "block bigint, doc_id bigint, words binary, number int, word bigint, n bigint")


_COLUMNS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("words", pa.binary()),
                      ("number", pa.int32()), ("word", pa.int64()), ("n", pa.int64())])


def _rows(size: int, **columns) -> pa.RecordBatch:
    """Rows of ``number_words``; columns that are not given are null."""
    return pa.record_batch([pa.nulls(size, field.type) if field.name not in columns
                            else columns[field.name] if isinstance(columns[field.name], pa.Array)
                            else pa.array(columns[field.name], field.type) for field in _COLUMNS], schema=_COLUMNS)


def _added(counts: np.ndarray, rows: list[np.ndarray], size: int) -> np.ndarray:
    """``counts`` with the words of ``rows``, for ``size`` numbers."""
    total = np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=size)
    total[:len(counts)] += counts
    return total


def count_words(numbered: DataFrame) -> DataFrame:
    """(block, number, n, kind) for each word of each block. The kind holds how often the word
    occurs in all blocks, times ``ENDINGS``, plus its ending."""
    ending = F.shiftrightunsigned("word", 65 - ENDINGS.bit_length())
    return numbered.where("number IS NOT NULL").select(
        "block", "number", "n", (F.sum("n").over(Window.partitionBy("word")) * ENDINGS + ending).alias("kind"))


@dataclass
class Vocabulary:
    """What is known of each kind of word."""
    kinds: np.ndarray    # in ascending order
    places: np.ndarray   # class times ``ENDINGS``, plus ending
    share: np.ndarray    # log-probability of one word among those of the same class and ending
    endings: np.ndarray  # log-probability of each ending within each class

    @classmethod
    def of(cls, kinds: np.ndarray, mass: np.ndarray) -> Vocabulary:
        """``mass`` is how much of the text the words of each of ``kinds`` take together."""
        order = np.argsort(kinds)
        kinds, mass = kinds[order], mass[order].astype(float)
        totals, of = np.unique(kinds // ENDINGS, return_inverse=True)
        weight = np.bincount(of, mass, len(totals))
        middle = weight[::-1].cumsum()[::-1] - weight / 2  # the most frequent come first
        classes = (middle / max(mass.sum(), 1) * CLASSES).astype(np.uint16)
        places = (classes[of] * ENDINGS + kinds % ENDINGS).astype(np.uint16)
        taken = np.bincount(places, mass, CLASSES * ENDINGS)
        endings = taken.reshape(CLASSES, ENDINGS) / np.maximum(taken.reshape(CLASSES, ENDINGS).sum(axis=1, keepdims=True), 1)
        return cls(kinds, places, np.log(totals[of] / taken[places]), np.log(endings + 1e-12).astype(np.float32))


def classify(numbered: DataFrame, counted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, places, share): the place of each word in the ``vocabulary``, two bytes each, and the
    sum of the words' log-probabilities among those of the same place."""
    known = numbered.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, kinds, places, share = None, [], np.zeros(0, np.uint16), np.zeros(0)
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            ends = [*(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)] if len(blocks) else []
            for start, end in zip([0, *ends], ends):
                part = batch.slice(start, end - start)
                if blocks[start] != of:
                    of, kinds = blocks[start], []
                    places, share = np.zeros(0, np.uint16), np.zeros(0)
                words = len(part) - part.column("kind").null_count  # they come first, by number
                if words:
                    kinds.append(part.column("kind").slice(0, words).to_numpy())
                if words == len(part):
                    continue
                if kinds:
                    found = np.searchsorted(known.value.kinds, np.concatenate(kinds))
                    places, share, kinds = known.value.places[found], known.value.share[found], []
                rows = [np.frombuffer(row, np.int32) for row in part.column("words").slice(words).to_pylist()]
                yield pa.record_batch({"doc_id": part.column("doc_id").slice(words),
                                       "places": pa.array([places[row].tobytes() for row in rows], pa.binary()),
                                       "share": pa.array([float(share[row].sum()) for row in rows], pa.float64())})

    rows = numbered.where("number IS NULL").select("block", "doc_id", "words", "number", F.lit(None).cast("bigint").alias("kind"))
    words = counted.select("block", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("binary").alias("words"),
                           "number", "kind")
    return rows.unionByName(words).repartition("block") \
        .sortWithinPartitions("block", F.col("number").asc_nulls_last()) \
        .mapInArrow(look_up, "doc_id bigint, places binary, share double")


def _chances(scores: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place."""
    np.minimum(scores, 80, out=scores)  # far beyond any trained score; keeps 32-bit sums finite
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


class WindowNetwork:
    """Probabilities of a word's class and ending from the classes and endings around it.

    ``endings`` are the log-probabilities of endings within each class, whatever stands around. The
    network learns how the neighbours change them. All its weights lie in one array, ``flat``.
    """

    #: Rows of the input table for each place around the word: classes, then endings.
    ROWS = CLASSES + 1 + ENDINGS

    def __init__(self, endings: np.ndarray) -> None:
        self._endings = endings
        shapes = [(2 * REACH * self.ROWS, WIDTH), (1, WIDTH), (WIDTH, CLASSES), (1, CLASSES), (WIDTH, ENDINGS)]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        random = np.random.default_rng(0)  # every task starts from the same network
        self.flat = random.normal(0, 0.1, ends[-1]).astype(np.float32)
        self._slope, self._mean, self._square = (np.zeros_like(self.flat) for _ in range(3))
        self._views = [[part.reshape(shape) for part, shape in zip(np.split(array, ends[:-1]), shapes)]
                       for array in (self.flat, self._slope)]
        self._steps = 0

    def load(self, flat: np.ndarray) -> WindowNetwork:
        self.flat[:] = flat
        return self

    def _forward(self, around: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
        near, hidden, out, bias, end = self._views[0]
        first = np.arange(len(around))[:, None] * self.ROWS
        rows = np.concatenate([first + around // ENDINGS, first + CLASSES + 1 + around % ENDINGS])
        state = near.take(rows[0], axis=0) + hidden
        for row in rows[1:]:
            state += near.take(row, axis=0)
        np.tanh(state, out=state)
        return rows, state, _chances(state @ out + bias), _chances(state @ end + self._endings[target // ENDINGS])

    def log_chance(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target's class and ending."""
        _, _, classes, endings = self._forward(around, target)
        own = np.arange(len(target))
        return np.log(classes[own, target // ENDINGS] + 1e-30) + np.log(endings[own, target % ENDINGS] + 1e-30)

    def learn(self, around: np.ndarray, target: np.ndarray) -> None:
        """One step of Adam on the cross-entropy of a batch."""
        rows, state, classes, endings = self._forward(around, target)
        own = np.arange(len(target))
        classes[own, target // ENDINGS] -= 1
        endings[own, target % ENDINGS] -= 1
        _, _, out, _, end = self._views[0]
        back = (classes @ out.T + endings @ end.T) * (1 - state ** 2)
        near, hidden, out, bias, end = self._views[1]
        cells = ((rows * WIDTH)[:, :, None] + np.arange(WIDTH)).ravel()
        near.ravel()[:] = np.bincount(cells, np.tile(back.astype(np.float64).ravel(), len(rows)), near.size)
        hidden[:], bias[:] = back.sum(axis=0), classes.sum(axis=0)
        np.matmul(state.T, classes, out=out)
        np.matmul(state.T, endings, out=end)
        self._slope /= len(target)
        self._steps += 1
        self._mean += 0.1 * (self._slope - self._mean)
        self._square += 0.01 * (self._slope ** 2 - self._square)
        unbiased = np.sqrt(self._square / (1 - 0.99 ** self._steps)) + 1e-8
        self.flat -= RATE / (1 - 0.9 ** self._steps) * self._mean / unbiased


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The places in the vocabulary of the words around each word of all ``texts``, and its own."""
    gap = np.full(REACH, _OUTSIDE, np.int32)
    row = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
    own = np.flatnonzero(row != _OUTSIDE)
    offsets = [i for i in range(-REACH, REACH + 1) if i]
    return np.stack([row[own + i] for i in offsets]), row[own]


def _places(texts: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(text, np.uint16) for text in texts]


def train(classified: DataFrame, endings: np.ndarray) -> np.ndarray:
    """Weights of the network after every task has seen all of its documents once."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, words = WindowNetwork(endings), 0
        for batch in batches:
            for texts in slices(batch.column("places")):
                around, target = windows(_places(texts))
                for at in range(0, len(target), STEP):
                    network.learn(around[:, at:at + STEP], target[at:at + STEP])
                words += len(target)
        flat = network.flat.astype(np.float64)
        if words:
            yield pa.record_batch({"weight": pa.array(np.arange(len(flat))), "value": pa.array(flat * words),
                                   "words": pa.array(np.full(len(flat), words))})

    merged = classified.select("places").mapInArrow(fit, "weight bigint, value double, words bigint") \
        .groupBy("weight").agg((F.sum("value") / F.sum("words")).alias("value")).toPandas()
    return merged.sort_values("weight")["value"].to_numpy() if len(merged) else WindowNetwork(endings).flat


def score_documents(docs: DataFrame) -> DataFrame:
    """Pseudo log-likelihood of every whole text of ``docs`` (doc_id, text).

    The model is trained on the same documents. Returns doc_id, n_words, log_likelihood
    (natural logarithm, summed over the words) and perplexity (per word). Null and empty
    texts have no words, a likelihood of 0 and no perplexity. Repeated rows each give a row;
    other columns are ignored.
    """
    numbered = materialize(number_words(docs))
    counted = materialize(count_words(numbered))
    mass = counted.groupBy("kind").agg(F.sum("n").alias("mass")).toPandas()  # at most 64 rows for each frequency
    vocabulary = Vocabulary.of(mass["kind"].to_numpy(np.int64), mass["mass"].to_numpy(np.int64))
    classified = materialize(classify(numbered, counted, vocabulary))
    weights = docs.sparkSession.sparkContext.broadcast((vocabulary.endings, train(classified, vocabulary.endings)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, flat = weights.value
        network = WindowNetwork(endings).load(flat)
        for batch in batches:
            sizes, sums = [], []
            for texts in map(_places, slices(batch.column("places"))):
                around, target = windows(texts)
                chances = [network.log_chance(around[:, at:at + STEP], target[at:at + STEP])
                           for at in range(0, len(target), STEP)]
                owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                sizes += [len(t) for t in texts]
                sums += np.bincount(owner, np.concatenate([*chances, np.zeros(0)]), len(texts)).tolist()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()),
                                   "log_likelihood": pa.array(np.add(sums, batch.column("share").to_numpy()), pa.float64())})

    return classified.mapInArrow(score, "doc_id bigint, n_words bigint, log_likelihood double") \
        .withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / F.col("n_words"))))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudo log-likelihood of every document under a model of the whole corpus."""
    return score_documents(read_table(spark, source_dir, "documents"))
