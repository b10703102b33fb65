"""Words, word windows and their hashes over Arrow text columns, computed on whole byte buffers.

A text column of an Arrow batch is one UTF-8 buffer. Every delimiter used here is an ASCII byte, so words and lines
can be found, lower-cased (A-Z only) and hashed with a few numpy passes over that buffer, without a Python string for
each text or word. Batches are cut into slices of whole texts, which keeps the working arrays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def _table(excluded: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(excluded.encode("latin-1"))] = False
    return table


#: Bytes of words that white space separates: all but \x20 and \x09-\x0D.
NOT_SPACE = _table(" \t\n\x0b\x0c\r")
#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES_LOWER = _CODES[LOWER]
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + (SLICE_BYTES >> 2)), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


#: Most texts in a slice, so that a text's place in it takes 12 bits.
SLICE_ROWS = 1 << 12


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` between rows so that the texts of a slice have ``max_bytes`` at most, or are a single text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(total, total[at] + max_bytes, side="right")) - 1)
        to = min(to, at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a line feed after each (null: empty), and the start of each text in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.large_string()
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar("", large), pa.scalar("\n", large))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a slice in order. Text i has the words ``first[i]`` to ``first[i + 1]``; ``row`` is each word's text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, after lower-casing A-Z if asked for; another one for each seed."""
    codes = _CODES_LOWER if lower else _CODES
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((mix(codes + np.uint64(seed)) if seed else codes)[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start])


def words_of(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """The maximal runs of ``letters`` in each text of a buffer made by ``buffer_of``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = letters[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(start, end, first, row, span_hashes(data, start, end, lower))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``n`` consecutive words of one text."""
    at = np.arange(max(0, len(words.hash) - n + 1))
    at = at[words.row[at] == words.row[at + n - 1]] if len(at) else at
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words.hash[at + k]
    return at, mix(total)


def annotate(docs: DataFrame, text: str, keep: list[str], make: Callable[[], Callable[..., list[pa.Array]]],
             results: str, also: tuple[str, ...] = (), max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Results computed from every whole text of ``docs``, in one pass without a shuffle.

    ``make`` is called once in each task and returns the function that turns a slice of texts into result columns,
    which ``results`` declares as DDL. The columns named in ``keep`` come back inside the struct column ``kept``, so
    their names can't clash with those of the results. The function gets the columns ``also`` after the texts.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(f"`{text}`").alias("text"),
                       *[F.col(f"`{c}`").alias(f"also_{i}") for i, c in enumerate(also)])
    names = ["kept", *[f.name for f in T.StructType.fromDDL(results)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, "text", max_bytes):
                yield pa.RecordBatch.from_arrays([part.column(0), *function(*part.columns[1:])], names)

    schema = T.StructType([rows.schema["kept"], *T.StructType.fromDDL(results)])
    return rows.mapInArrow(run, schema)


@dataclass
class Lines:
    """Parts of each text between line feeds; every text, also an empty one, has one at least."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    row: np.ndarray


def lines_of(data: np.ndarray, bounds: np.ndarray) -> Lines:
    end = np.flatnonzero(data == 10)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    first = np.searchsorted(start, bounds)
    return Lines(start, end, first, np.repeat(np.arange(len(bounds) - 1), np.diff(first)))


def within(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that agree only within the same text."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether each key equals an earlier one."""
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return seen
