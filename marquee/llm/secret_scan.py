"""Finding credentials in texts.

Two ways of looking are combined. Patterns find what says that it is a secret: an
assignment to a name such as ``password``, an access key id, a long hexadecimal string.
Entropy finds what only looks random: inside each candidate string, a window of
``WINDOW`` characters moves on one character at a time, and the Shannon entropy of its
characters is kept up to date from their counts. A window is compared with the threshold
of its character class (hexadecimal, mixed or letters), since fewer different characters
allow less entropy. Letters count only in mixed case: in one case, random ones have no more
entropy than words written together. An allow-list suppresses what is known to be harmless: whole strings
that are paths or uuids, and random parts that say themselves that they are examples. A name
beside a value does not make it harmless, and what a pattern found is never suppressed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.wordwise import slices
from marquee.sources.tables import read_table

WINDOW = 20
REDACTED = "[secret removed]"

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "entropy")

#: Least bits per character of a window of WINDOW characters, by what the window holds.
THRESHOLDS = {"hex": 3.2, "mixed": 3.7, "letters": 3.6}

#: Least capitals and least small letters in a window of letters; words have fewer capitals.
EACH_CASE = 5

#: Strings of characters that keys are written with.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Words in one case or in camel case.
_WORDS = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*|[A-Z]+)"

#: Harmless strings that look random as a whole: uuids, names in letters, and paths of words
#: and short numbers.
ALLOWED = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
                     rf"|[_=-]*{_WORDS}(?:[_=-]+{_WORDS})*[_=-]*"
                     rf"|(?=[^/]*/)[/_-]*(?:{_WORDS}\d{{0,4}}|\d{{1,4}})"
                     rf"(?:[/_-]+(?:{_WORDS}\d{{0,4}}|\d{{1,4}}))*[/_-]*")

#: What marks a value as one for documentation, and names beside a value, where it does not.
_SAMPLE = re.compile(r"example|sample|dummy|placeholder|x{6}|0{8}|1234567", re.IGNORECASE)
_NAME = re.compile(rf"(?<![^=])[^=]++=(?![=]|\Z)|(?<![A-Za-z0-9+]){_WORDS}(?![A-Za-z0-9+])")

#: count * log2(count), by count in a window and the character that enters it
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def _class(digits: int, others: int, capitals: int, small: int) -> str | None:
    """The class of a window by its digits, its characters that are no hex digit, and its
    letters of each case.

    Words of any language lack digits and have few capitals, and numbers lack letters, so
    neither counts."""
    if digits < 2:
        return "letters" if min(capitals, small) >= EACH_CASE else None
    if digits == WINDOW:
        return None
    return "mixed" if others else "hex"


def random_parts(text: str) -> Iterator[tuple[int, int]]:
    """Start and end, within ``text``, of the parts that have windows of high entropy."""
    counts: dict[str, int] = {}
    terms, digits, others, capitals, small = 0.0, 0, 0, 0, 0
    start = end = -1
    for at, new in enumerate(text):
        counts[new] = seen = counts.get(new, 0) + 1
        terms += _TERM[seen] - _TERM[seen - 1]
        digits += new in "0123456789"
        others += new not in "0123456789abcdefABCDEF"
        capitals += new.isupper()
        small += new.islower()
        if at >= WINDOW:
            old = text[at - WINDOW]
            counts[old] = left = counts[old] - 1
            terms -= _TERM[left + 1] - _TERM[left]
            digits -= old in "0123456789"
            others -= old not in "0123456789abcdefABCDEF"
            capitals -= old.isupper()
            small -= old.islower()
        if at < WINDOW - 1:
            continue
        kind = _class(digits, others, capitals, small)
        if kind and math.log2(WINDOW) - terms / WINDOW >= THRESHOLDS[kind]:
            if at - WINDOW + 1 > end >= 0:
                yield start, end
                start = -1
            start = at - WINDOW + 1 if start < 0 else start
            end = at + 1
    if start >= 0:
        yield start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, kind, end) in order; kinds are numbered as in ``KINDS``."""
    found = [(m.start(), kind, m.end())
             for kind, (_, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    for m in _CANDIDATE.finditer(text):
        parts = list(random_parts(m[0]))
        if parts and not ALLOWED.fullmatch(m[0]):
            values = _NAME.sub(lambda name: " " * len(name[0]), m[0])
            samples = [s.span() for s in _SAMPLE.finditer(values)]
            ends = [end for _, end in samples]
            for a, b in parts:
                after = bisect_right(ends, a)  # the first sample that ends after the part starts
                if after == len(samples) or samples[after][0] >= b:
                    found.append((m.start() + a, len(PATTERNS), m.start() + b))
    return sorted(found)


def redact(text: str) -> str:
    """``text`` with every secret replaced by a note; overlapping spans become one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def scan_documents(docs: DataFrame) -> DataFrame:
    """The secrets in every whole text of ``docs`` (doc_id, text).

    Returns doc_id and ``found``, an array of (kind, start, end) in code points, the end
    exclusive, sorted by start and then by kind. A null text counts as empty. Repeated
    rows each give a row; other columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text or "")]
                     for texts in slices(batch.column("text")) for text in texts]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "found": pa.array(found, pa.list_(kind))})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, found array<struct<kind: string, start: bigint, end: bigint>>")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all rows and columns stay. Null
    texts stay null."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if text is None else redact(text)
                     for part in slices(batch.column(at)) for text in part]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, all spans, and a digest of those that the
    patterns found."""
    found = scan_documents(read_table(spark, source_dir, "documents"))
    counts = [F.size(F.filter("found", _is(kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    named = F.filter("found", lambda span: span["kind"] != "entropy")
    return found.select("doc_id", *counts,
                        F.sha2(_written(named), 256).alias("base_sha256"),
                        _written(F.col("found")).alias("spans"))
