"""Document fingerprints whose likeness follows edit distance (Order MinHash).

The k-mers of a text are its runs of ``WORDS`` words. Those that occur again are numbered,
so that repetition counts. A hash of k-mer and number deals them to ``PLACES`` bins and
orders them there; the ``KEPT`` smallest of each bin are put back into text order, and
their hash is one value of the fingerprint. Two texts agree in a value when they share these
k-mers in the same order, so moving a passage lowers the likeness as well as changing it.

All steps work on arrays within one row. A k-mer is one 64-bit number: 40 bits of its hash
and 24 bits of its position, so sorting numbers brings equal k-mers together in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2
PLACES = 32
KEPT = 2
_POSITION_BITS = 24
_BIN_SHIFT = 64 - (PLACES - 1).bit_length()


def _pack(hashed: Column, position: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(hashed, _POSITION_BITS), _POSITION_BITS)
    return high.bitwiseOR(position.cast("bigint").bitwiseAND(F.lit(2 ** _POSITION_BITS - 1)))


def _position(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(2 ** _POSITION_BITS - 1))


def _hash(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, _POSITION_BITS)


def _bin(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, _BIN_SHIFT).cast("int")


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the fingerprint of column ``text``: an array of PLACES integers.

    A value is null where a text has no k-mer, as in all places of an empty or null text. A
    text with fewer words than a k-mer is one k-mer. Equal texts have equal fingerprints.
    """
    # Each step is a column of its own and is used more than once, so that Spark computes it
    # once a row.
    words, kmers, firsts, numbered = (f"_{name}_{step}" for step in ("words", "kmers", "firsts", "numbered"))
    text_words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), " "), lambda w: w != "")
    hashes = df.withColumn(words, F.transform(text_words, lambda w: F.xxhash64(w)))

    count = F.greatest(F.size(words) - (WORDS - 1), F.least(F.size(words), F.lit(1)))
    sorted_kmers = F.sort_array(F.transform(
        F.slice(words, F.lit(1), count),
        lambda w, at: _pack(F.xxhash64(w, *[F.get(words, at + i) for i in range(1, WORDS)]), at)))
    runs = hashes.withColumn(kmers, sorted_kmers).withColumn(firsts, F.filter(
        F.transform(kmers, lambda _, at: at),
        lambda at: (at == 0) | (_hash(F.get(kmers, at)) != _hash(F.get(kmers, at - 1)))))

    def run(first: Column, nth: Column) -> Column:
        end = F.coalesce(F.get(firsts, nth + 1), F.size(kmers))
        return F.transform(F.slice(kmers, first + 1, end - first),
                           lambda k, number: _pack(F.xxhash64(_hash(k), number), _position(k)))

    ordered = runs.withColumn(numbered, F.sort_array(F.flatten(F.transform(firsts, run))))
    least = ordered.withColumn(numbered, F.filter(
        numbered, lambda k, at: ~_bin(F.get(numbered, at - KEPT)).eqNullSafe(_bin(k))))

    def value(place: Column) -> Column:
        chosen = F.filter(numbered, lambda k: _bin(k) == place)
        in_order = F.sort_array(F.transform(chosen, lambda k: F.shiftleft(
            _position(k), 64 - _POSITION_BITS).bitwiseOR(_hash(k))))
        hashed = F.hash(F.transform(in_order, lambda k: k.bitwiseAND(F.lit(2 ** 40 - 1))))
        return F.when(F.exists(numbered, lambda k: _bin(k) == place), hashed)

    places = F.array(*[F.lit(i) for i in range(PLACES)])
    return least.withColumn(name, F.transform(places, value)).drop(words, kmers, firsts, numbered)


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two fingerprints agree, among those that either fills; 1 for
    two empty texts."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(filled == 0, 1.0).otherwise(equal / filled)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each place, dashes where null."""
    return F.array_join(F.transform(fingerprint, lambda v: F.coalesce(
        F.lpad(F.hex(v.cast("bigint").bitwiseAND(F.lit(2 ** 32 - 1))), 8, "0"), F.lit("-" * 8))), "")
