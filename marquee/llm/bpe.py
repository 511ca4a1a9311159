"""Byte-level BPE in linear time.

A token sequence is the one that rank-ordered merging gives exactly when every token is
what merging makes of its own bytes and every two neighbours stay apart when merged
alone. So a piece can be encoded from left to right: take the longest token that starts
here and is compatible with the token before it, try shorter ones otherwise, and step
back when none fits. No position is tried again once it proved a dead end, which keeps
the work linear in the length of the piece. The tokens that start at each position come
from an Aho-Corasick automaton over the vocabulary; since that automaton holds strings,
bytes are mapped to the Latin-1 characters of the same number.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.wordwise import SPLIT_PATTERN, WordwiseEncoder, slices
from marquee.sources.tables import read_table

#: Ranks of a vocabulary for many languages, in the folder of public tokenizers.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SCHEMA = ("doc_id bigint, n_tokens bigint, ids binary, ids_sha256 string, "
          "decoded_sha256 string")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """What merging makes of ``piece``: join the neighbours whose union has the lowest
    rank, the leftmost first, until no union is a token."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        best = min(range(len(parts) - 1),
                   key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks) << 8))
        if parts[best] + parts[best + 1] not in ranks:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts


class LinearBpe:
    """Encodes and decodes with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = ranks
        self._apart: dict[tuple[str, str], bool] = {}
        self._reachable: dict[str, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self._automaton.add_word(token, len(token))
        self._automaton.make_automaton()
        self._split = regex.compile(SPLIT_PATTERN)

    def _is_reachable(self, token: str) -> bool:
        """Whether merging makes one token of these bytes."""
        known = self._reachable.get(token)
        if known is None:
            known = len(merge_by_rank(token.encode("latin-1"), self._bytes)) == 1
            self._reachable[token] = known
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        known = self._apart.get((left, right))
        if known is None:
            a, b = left.encode("latin-1"), right.encode("latin-1")
            known = merge_by_rank(a + b, self._bytes) == [a, b]
            if len(self._apart) >= 1_000_000:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ranks of one match of the split pattern."""
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        lengths: list[list[int]] = [[] for _ in text]  # of the tokens from each position
        for last, length in self._automaton.iter(text):
            lengths[last - length + 1].append(length)  # ascending: they end in this order
        taken: list[str] = []
        at = 0
        while at < len(text):
            choices = lengths[at]
            while choices:
                token = text[at:at + choices[-1]]
                end = at + len(token)
                if ((end == len(text) or lengths[end]) and self._is_reachable(token)
                        and (not taken or self._stay_apart(taken[-1], token))):
                    break
                choices.pop()
            if choices:
                taken.append(token)
                at = end
            else:  # a dead end: take back the token before and try a shorter one there
                at -= len(taken.pop())
                lengths[at].pop()
        return [self.ranks[token] for token in taken]

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a text that the split pattern may cut further."""
        ids = array("I")
        for piece in self._split.findall(chunk):
            ids.extend(self.encode_piece(piece.encode()))
        return ids.tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[LinearBpe, WordwiseEncoder]:
    """One vocabulary per Python worker."""
    bpe = LinearBpe(read_ranks(path))
    return bpe, WordwiseEncoder(bpe.encode_chunk)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text).

    ``ids`` holds them as little-endian unsigned 32-bit integers; ``ids_sha256`` is their
    digest and ``decoded_sha256`` that of the bytes decoded from them. A null text counts
    as empty and has no tokens. Repeated rows each give a row; other columns are ignored.
    ``vocabulary`` is a rank file that every worker can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, text_ids = _encoder(vocabulary)
        for batch in batches:
            ids, digests, decoded = [], [], []
            for texts in slices(batch.column("text")):
                for text in texts:
                    ids.append(packed := text_ids(text or ""))
                    digests.append(hashlib.sha256(packed).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(packed)).hexdigest())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
                "ids_sha256": pa.array(digests, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded bytes per document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, source_dir, "documents"), path).drop("ids")
