"""Hash the words of whole Arrow batches of texts at once, from their UTF-8 bytes.

Every operator that compares texts by words or word pairs in Python tasks uses these helpers, so no
task builds a Python string per word.  A word is a longest run of bytes of one class; its hash is a
64-bit polynomial over its bytes, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken in runs of about this many bytes, which bounds a task's memory; a longer text is a run of its own.
RUN_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_NEXT = np.uint64(0x9FB21C651E98DF25)
_BYTE_CODES = np.array([(i + 1) * 0xD6E8FEB86659FD93 & _MASK for i in range(256)], np.uint64)


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Per byte: 0 for a separator, else the byte that stands for it (A-Z lower-cased if asked).

    A NUL character that is not a separator gets 255, a byte that UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if fold_case:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words between white space.
SPACED = byte_table(b" \t\n\v\f\r")


class Words(NamedTuple):
    """The words of a run of texts: their hashes in order, and where each text's words begin and end."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as longer runs come."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, RUN_BYTES)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, factor in (("up", _BASE), ("down", inverse)):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xCA4BCAA75EC3F625)
    return x ^ (x >> np.uint64(32))


def runs(texts: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column of texts into runs: (first row, UTF-8 bytes, text bounds).  NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = SPACED, classes: np.ndarray | None = None) -> Words:
    """Hash the words of one run of texts.

    ``table`` maps bytes as ``byte_table`` does.  With ``classes`` (a class per byte), a word also
    ends where the class changes, so that letters, digits and signs become words of their own.
    """
    folded = table[data]
    kind = (folded != 0).astype(np.uint8) if classes is None else np.where(folded != 0, classes[data], 0).astype(np.uint8)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] != 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[folded] * _Powers.up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _Powers.down[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of each two neighbouring words."""
    return mix(hashes[:-1] * _NEXT + hashes[1:])


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words of one text, sorted; a shorter text is one shingle."""
    width = min(width, len(hashes))
    if width < 2:
        return np.unique(hashes)
    shingles = hashes[: len(hashes) - width + 1]
    for k in range(1, width):
        shingles = mix(shingles * _NEXT + hashes[k : k + len(shingles)])
    return np.unique(shingles)
