"""Words and hashes of whole Arrow text columns, computed with numpy.

A word is a longest run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. Texts are UTF-8 bytes end to end; a null
text is an empty one. Columns are handled in blocks of about a megabyte (a
longer text is a block of its own), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            _powers[k] = np.cumprod(step, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; equal spans have equal hashes."""
    power, inverse = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Block:
    """Some neighbouring rows of a text column.

    ``row`` is the first row's place in the column; text ``i`` of the block is
    ``data[offsets[i]:offsets[i + 1]]``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word ``w`` is ``data[start[w]:end[w]]``; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def words(block: Block, letters: np.ndarray = ~SPACE) -> Words:
    """The words of a block's texts: runs of bytes whose entry in ``letters`` is true."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, np.searchsorted(start, block.offsets))


def word_hashes(block: Block, found: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hash(BYTE_VALUE[block.data], found.start, found.end)


def windows(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``width`` words within a text, as start, end and text; ``first`` as in ``Words``.

    A text with fewer words, but at least one, is a single run.
    """
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(1, count - width + 1), 0)
    text = np.repeat(np.arange(len(count)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    return start, np.minimum(start + width, first[text + 1]), text


@arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words in each text; 0 for a null text."""
    counts = [np.diff(words(b).first) for b in blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
