"""Ranked search: the best documents for each of many questions.

Documents are read once and keep only the counts of terms that some question has. Each task
then builds an index of its own documents, one list of (document, part of the score) for
each term, and answers all questions from it:

1. Term at a time: a question's short lists are summed into one table of accumulators. Their
   ``k``-th largest sum already bounds what a document needs to be among the best.
2. Document at a time: the accumulators count as one more list, whose largest sum is its
   bound, beside the long lists. Runs of ``RUN`` documents are visited in order. Only lists
   that can lift a document over the current ``k``-th best score name candidates; all others
   are searched for these candidates alone, and a candidate leaves as soon as the bounds of
   the lists left cannot lift it. So most of a long list is skipped.

A task keeps the ``k`` best for each question over all its documents, so little is left to
merge, however many documents there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.wordwise import slices
from marquee.operators.ranking import top_n
from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table

BEST = 10
#: Postings that the index of a task holds at a time (20 bytes each).
INDEX_POSTINGS = 4_000_000
#: A question's lists are short as long as they have this share of the index's documents together.
SHORT_SHARE = 0.25
#: Documents visited before the score to beat is updated.
RUN = 4_096
#: Characters of questions that are answered in one pass over the documents.
QUESTIONS_PER_PASS = 8_000_000

#: ASCII letters and digits and everything beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Texts of more bytes are read term by term instead of being split at once.
_LONG = 1_000_000

FOUND = "question int, doc_id bigint, score bigint"


def count_terms(text: str | None) -> Counter[bytes]:
    """The terms of ``text``, A-Z in lower case, and how often each occurs."""
    data = (text or "").encode().lower()
    if len(data) < _LONG:
        return Counter(_TERM.findall(data))
    return Counter(m[0] for m in _TERM.finditer(data))


def _count_known_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: all its terms with repeats, and the numbered ones with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in (text for part in slices(batch.column("text")) for text in part):
                found = count_terms(text)
                known = [(numbers[term], n) for term, n in found.items() if term in numbers]
                totals.append(found.total())
                terms.append([term for term, _ in known])
                counts.append([n for _, n in known])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "length": pa.array(totals, pa.int64()),
                                   "terms": pa.array(terms, pa.list_(pa.int32())),
                                   "counts": pa.array(counts, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        count, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


class Best:
    """The ``k`` best documents seen so far; equal scores go to the lower id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = self.scores = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score below which a document cannot be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]


class Postings:
    """One list of documents, by place in the index, with their part of the score."""

    def __init__(self, docs: np.ndarray, parts: np.ndarray):
        self.docs, self.parts = docs, parts
        self.bound = int(parts.max()) if len(parts) else 0

    def at(self, docs: np.ndarray) -> np.ndarray:
        """The part of each of ``docs``, 0 where the list lacks it."""
        place = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[place] == docs, self.parts[place], 0)

    def between(self, low: int, high: int) -> np.ndarray:
        low, high = np.searchsorted(self.docs, (low, high))
        return self.docs[low:high]


def _sum(lists: list[Postings]) -> Postings:
    """Term at a time: one list with the summed parts."""
    docs = np.concatenate([x.docs for x in lists])
    order = np.argsort(docs, kind="stable")
    docs, parts = docs[order], np.concatenate([x.parts for x in lists])[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return Postings(docs[first], np.add.reduceat(parts, first))


class Index:
    """Lists of a set of documents by term number.

    ``weights`` are those of the terms; ``mean`` is the number of documents with terms and of
    all their terms, which scale a document's length.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, weights: np.ndarray, mean: tuple[int, int]):
        by_id = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        self.ids = ids[by_id]
        docs = np.repeat(place, sizes)
        damping = np.repeat(25 + 75 * lengths * mean[0] // max(mean[1], 1), sizes)
        counts = counts.astype(np.int64)
        parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping))
        order = np.lexsort((docs, terms))
        self.docs, self.parts = docs[order], parts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def search(self, terms: list[tuple[int, int]], best: Best) -> None:
        """Adds this index's documents to the ``best`` for the (term, repeats) of a question."""
        lists = sorted((Postings(self.docs[a:b], self.parts[a:b] * repeats) for term, repeats in terms
                        for a, b in [self.starts[term:term + 2]] if a < b), key=lambda x: len(x.docs))
        if not lists:
            return
        sizes = np.cumsum([len(x.docs) for x in lists])
        short = max(1, int(np.searchsorted(sizes, SHORT_SHARE * len(self.ids), side="right")))
        summed = _sum(lists[:short])
        lists = sorted([summed, *lists[short:]], key=lambda x: -x.bound)
        # What all lists from this one on can add together.
        rest = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0)
        known = len(summed.parts) - best.k
        least = int(np.partition(summed.parts, known)[known]) if known >= 0 else 1
        for low in range(0, len(self.ids), RUN):
            least = max(least, best.least)
            naming = int(np.count_nonzero(rest[:-1] >= least))
            if not naming:
                return
            named = [x.between(low, low + RUN) for x in lists[:naming]]
            docs = np.unique(np.concatenate(named)) if naming > 1 else named[0]
            scores = np.zeros(len(docs), np.int64)
            for postings, left in zip(lists, rest):
                hopeful = scores + left >= least
                if not hopeful.all():
                    docs, scores = docs[hopeful], scores[hopeful]
                if not len(docs):
                    break
                scores += postings.at(docs)
            best.add(self.ids[docs], scores)


def _search_task(questions: list[list[tuple[int, int]]], weights: np.ndarray, mean: tuple[int, int], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in questions]

        def answer(part: list[pa.RecordBatch]) -> None:
            column = lambda name: pa.concat_arrays([batch.column(name) for batch in part])
            flat = lambda name: column(name).to_numpy(zero_copy_only=False)
            terms = column("terms")
            index = Index(flat("doc_id"), flat("length"), terms.value_lengths().to_numpy(zero_copy_only=False),
                          terms.flatten().to_numpy(), column("counts").flatten().to_numpy(), weights, mean)
            for question, found in zip(questions, best):
                index.search(question, found)

        part, postings = [], 0
        for batch in batches:
            part.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= INDEX_POSTINGS:
                answer(part)
                part, postings = [], 0
        if part:
            answer(part)
        yield pa.record_batch({
            "question": pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
            "doc_id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64())})

    return search


def _passes(questions: DataFrame, size: int) -> Iterator[list[tuple[int | None, Counter[bytes]]]]:
    """Questions with their terms, as lists of about ``size`` characters at a time."""
    held, characters = [], 0
    for item_id, text in questions.toLocalIterator():
        held.append((item_id, count_terms(text)))
        characters += len(text or "")
        if characters >= size:
            yield held
            held, characters = [], 0
    if held:
        yield held


def search_documents(docs: DataFrame, questions: DataFrame, k: int = BEST,
                     per_pass: int = QUESTIONS_PER_PASS) -> DataFrame:
    """The ``k`` best ``docs`` (doc_id, text) for each of ``questions`` (item_id, text).

    A term is a run of letters, digits or characters beyond ASCII. It weighs more the fewer
    documents have it, and counts less the more often it is repeated and the longer the
    document is. Returns item_id, rank (from 1), doc_id and score, a whole number above 0; equal
    scores go to the lower doc_id. Questions of one item_id count as one, and repeated ones once.
    Texts that are null or have no term find nothing and are not found, nor are documents
    without a doc_id. Other columns are ignored.

    Questions are sent to all tasks, at most about ``per_pass`` characters at a time; each
    such pass reads the documents anew.
    """
    spark = docs.sparkSession
    items = questions.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for held in _passes(items, per_pass):
        numbers = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in held))))}
        counted = materialize(_count_known_terms(docs, numbers))
        total, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        having = np.zeros(len(numbers), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            having[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
        asked = [[(numbers[term], repeats) for term, repeats in terms.items()] for _, terms in held]
        found = counted.where("length > 0").mapInArrow(_search_task(asked, weights, (total, length), k), FOUND)
        ranked = top_n(found, ["question"], [F.col("score").desc(), F.col("doc_id")], k)
        names = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(held)],
                                      "question int, item_id bigint")
        result = result.unionByName(materialize(
            ranked.join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score")))
    return result


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
