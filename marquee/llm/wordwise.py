"""Encoding a text chunk by chunk with a memory of chunks already seen.

Byte-level BPE encodes every match of its split pattern on its own. With the pattern used
here, a match always begins at a space that stands before a visible character, so a text
may be cut at these spaces and each chunk encoded once, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: What byte-level BPE encodes separately: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_CUT = re.compile(r" (?=\S)")


class _Memory(dict):
    """Chunk to encoded bytes; forgets everything when full, long chunks are not kept."""

    def __init__(self, encode: Callable[[str], bytes], entries: int, longest: int):
        super().__init__()
        self.encode, self.entries, self.longest = encode, entries, longest

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[chunk] = ids
        return ids


class WordwiseEncoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers.

    ``encode`` turns one chunk into packed ids. At most ``entries`` chunks of at most
    ``longest`` characters are remembered, which bounds the memory of a worker.
    """

    def __init__(self, encode: Callable[[str], bytes], entries: int = 400_000,
                 longest: int = 64):
        self._encode = encode
        self._spaced = _Memory(lambda chunk: encode(" " + chunk), entries, longest)

    def __call__(self, text: str) -> bytes:
        chunks = _CUT.split(text)
        first = self._encode(chunks[0]) if chunks[0] else b""
        return first + b"".join(map(self._spaced.__getitem__, chunks[1:]))


def slices(column, size: int = 256) -> Iterator[list]:
    """The values of an Arrow column as lists of at most ``size``, so that few texts are
    Python objects at a time."""
    for at in range(0, len(column), size):
        yield column.slice(at, size).to_pylist()
