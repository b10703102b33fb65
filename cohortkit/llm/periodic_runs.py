"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a longest stretch of words in which words a period apart are the same; the period is the smallest possible.
Reported are runs of ``LEAST_LENGTH`` words or more that hold their period ``LEAST_REPEATS`` times or more.

Suffixes of a text that begin alike form classes, which grow as fewer common words (their LCP) are asked for. Classes are
united by decreasing LCP; each keeps the ordered positions of its suffixes. Two positions that become neighbours in a
class begin with LCP equal words, so if their distance is no greater than the LCP, the stretch from the first repeats
itself. The first two periods of a run always become neighbours in this way, and each run is reported from there.

Only words in five-word windows (of another size for other limits) that recur close by can belong to a run, so suffixes are sorted
only there. Null and empty texts have no runs; words are compared as written; equal rows get equal results; an empty table
gives an empty one. Work for each text is in one task: its size, not that of the table, bounds the memory.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.llm.text import Words, annotate, buffer_of, windows, within, words_of

LEAST_LENGTH = 6
LEAST_REPEATS = 4
PART = 2048


class Positions:
    """Ordered whole numbers in parts of bounded size, so that one more is cheap to add anywhere."""

    def __init__(self, first: int):
        self.parts, self.heads, self.size = [[first]], [first], 1

    def __iter__(self) -> Iterator[int]:
        for part in self.parts:
            yield from part

    def add(self, x: int) -> tuple[int | None, int | None]:
        """Put ``x`` in its place; returns its neighbours there."""
        k = max(0, bisect_right(self.heads, x) - 1)
        part = self.parts[k]
        at = bisect_right(part, x)
        before = part[at - 1] if at else None
        after = part[at] if at < len(part) else self.heads[k + 1] if k + 1 < len(self.heads) else None
        part.insert(at, x)
        self.heads[k] = part[0]
        self.size += 1
        if len(part) > PART:
            self.parts.insert(k + 1, part[PART // 2:])
            self.heads.insert(k + 1, part[PART // 2])
            del part[PART // 2:]
        return before, after


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order[1:]] == keys[order[:-1]], [False]])
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found


def _stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each stretch whose windows all recur; every run lies within one stretch.

    Each pass looks for the recurrence within the stretches of the pass before, so most repetition that isn't periodic
    drops out; what remains of it costs time only.
    """
    at, keys = windows(words, window)
    group = words.row[at]
    for _ in range(4):
        stay = _repeated(within(group, keys))
        at, keys = at[stay], keys[stay]
        if not len(at):
            return at, at
        edges = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(words.row[at]) > 0)])
        group = np.cumsum(edges)
    first = np.flatnonzero(edges)
    last = np.concatenate([first[1:], [len(at)]]) - 1
    return at[first], at[last] - at[first] + window


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many symbols each has in common with the next; the last symbol must be unique."""
    ranks, step = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)], 1
    while ranks[-1].max() + 1 < len(symbols):
        key = ranks[-1].astype(np.int64) * (len(symbols) + 1)
        key[:-step] += ranks[-1][step:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.argsort(ranks.pop())
    common = np.zeros(len(order) - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        common += (rank[order[:-1] + common] == rank[order[1:] + common]).astype(np.int64) << len(ranks)
    return order, common


def _runs(symbols: np.ndarray, least_common: int, least_length: int, least_repeats: int) -> dict[tuple[int, int], int]:
    """Periods of the runs in a sequence of symbols, by start and end."""
    order, common = _suffixes(symbols)
    edges = np.flatnonzero(common >= least_common)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    symbols, order = symbols.tolist(), order.tolist()
    parent, classes, runs = list(range(len(order))), {}, {}

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    def neighbours(i: int, j: int, level: int) -> None:
        period = j - i
        if (least_repeats - 1) * period <= level and period + level >= least_length and symbols[i - 1] != symbols[j - 1]:
            runs.setdefault((i, j + level), period)  # a smaller period of the same stretch has a greater level, so it came first

    for edge, level in zip(edges.tolist(), common[edges].tolist()):
        large, small = root(edge), root(edge + 1)
        more, fewer = (classes.pop(k, None) or Positions(order[k]) for k in (large, small))
        if fewer.size > more.size:
            large, small, more, fewer = small, large, fewer, more
        parent[small], classes[large], moved = large, more, None
        for position in fewer:
            before, after = more.add(position)
            if before is not None and before != moved:
                neighbours(before, position, level)
            if after is not None:
                neighbours(position, after, level)
            moved = position
    return runs


def find_runs(words: Words, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Start (counted over all texts), length and period of each run, by start and period; ``least_repeats`` is 2 or more."""
    least = [max(least_length, least_repeats * q) for q in range(1, least_length + 1)]
    least_common = min(size - q for q, size in enumerate(least, 1))
    start, length = _stretches(words, min(size - 2 * q + 1 for q, size in enumerate(least, 1)))  # each window of a run then recurs in it
    if not len(start):
        return np.zeros((0, 3), np.int64)
    ends = np.cumsum(length + 1)
    stretch = np.repeat(np.arange(len(start)), length + 1)
    word = np.arange(ends[-1]) - (ends - length - 1 - start)[stretch]
    border = np.zeros(len(word), bool)
    border[ends - 1] = True
    symbols = np.unique(within(stretch, words.hash[np.minimum(word, len(words.hash) - 1)]), return_inverse=True)[1]
    symbols[border] = len(word) + np.arange(len(start))
    found = [(word[i], end - i, period) for (i, end), period in _runs(symbols, least_common, least_length, least_repeats).items()]
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _worker(least_length: int, least_repeats: int):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(texts: pa.Array) -> list[pa.Array]:
        data, bounds = buffer_of(texts)
        words = words_of(data, bounds, lower=False)
        start, length, period = find_runs(words, least_length, least_repeats).T
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        cut = np.add.reduceat(np.append(~keep, False), words.first[:-1]) * (words.counts() > 0) if len(texts) else keep
        collapsed = []
        for k, shorter in enumerate(cut.tolist()):
            own = data[bounds[k]:bounds[k + 1]].tobytes().split()
            collapsed.append(b" ".join(compress(own, keep[words.first[k]:words.first[k + 1]].tolist()) if shorter else own))
        first = np.searchsorted(start, words.first)
        runs = pa.StructArray.from_arrays([pa.array(start - words.first[words.row[start]]), pa.array(length), pa.array(period)], fields=list(kind))
        return [pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    return run


def periodic_runs(docs: DataFrame, keep: list[str], text: str = "text", least_length: int = LEAST_LENGTH,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """The columns ``keep`` in the struct ``kept``, with each text's runs and the text without their repetitions.

    ``runs`` has start (word number from 0), length and period in words, by start and period. ``collapsed`` joins by one
    space the words that no run holds after its first period.
    """
    return annotate(docs, text, keep, lambda: _worker(least_length, least_repeats),
                    "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
