"""Benchmark decontamination with suffix arrays over the documents.

Each slice of documents gets a suffix array over its words. Every suffix of every test item is looked up in it by
binary search; matches are then followed to their full length, which gives the longest passages that a document shares
with a test item, and where they lie. A window that an item repeats is looked up once, so repetitive texts give no more
matches than they have words; a passage is verbatim unless its item repeats all but one of a window's words. A document word is hit when it lies in an occurrence of a window
of ``window`` consecutive item words (a shorter item is one window).

The suffix array leaves out positions at which no window can start: those whose word starts no window, and those with
fewer following words of the test vocabulary than a window has. No match is lost by that.

Test items are read in blocks of bounded size, one pass over the documents for each, so a large benchmark never has to
fit into one message; results are written after every ``BLOCKS`` blocks, so no task holds more of them. Null and wordless texts have no words and no hits; wordless items never occur. Items that share
an id count once. Repeated document rows each get their own, equal result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved
from cohortkit.llm.text import ALPHANUMERIC, annotate, buffer_of, words_of

BLOCK_BYTES = 8 << 20
BLOCKS = 8
PASSAGES = "array<struct<item_id: string, first_word: bigint, n_words: bigint>>"


@dataclass
class TestItems:
    """Words of a block of test items as ranks in the block's vocabulary, 1 up; 0 stands for no word."""

    ids: list[str | None]
    vocabulary: np.ndarray
    present: np.ndarray
    ranks: np.ndarray
    item: np.ndarray
    suffix: np.ndarray
    length: np.ndarray
    starts: dict[int, np.ndarray]
    window: int

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None], window: int) -> TestItems:
        words = words_of(*buffer_of(pa.array(texts, pa.large_string())), ALPHANUMERIC)
        vocabulary = np.unique(words.hash)
        present = np.zeros(1 << 20, bool)
        present[vocabulary & np.uint64(len(present) - 1)] = True
        ranks = np.searchsorted(vocabulary, words.hash).astype(np.int32) + 1
        size = np.minimum(words.counts(), window)[words.row]
        suffix = np.flatnonzero(np.arange(len(ranks)) + size <= words.first[words.row + 1])
        different, text = np.unique(_keys(ranks, suffix, size[suffix], window, 0), return_inverse=True)
        suffix = suffix[np.unique(words.row[suffix] * len(different) + text, return_index=True)[1]]
        starts = {}
        for n in np.unique(size[suffix]):
            starts[int(n)] = np.zeros(len(vocabulary) + 1, bool)
            starts[int(n)][ranks[suffix[size[suffix] == n]]] = True
        return cls(ids, vocabulary, present, np.append(ranks, 0), np.append(words.row, -1), suffix, size[suffix],
                   starts, window)

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks of document words, 0 for words that no item has."""
        ranks = np.zeros(len(hashes), np.int32)
        if len(self.vocabulary):
            maybe = np.flatnonzero(self.present[hashes & np.uint64(len(self.present) - 1)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
            ranks[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return ranks


def _keys(ranks: np.ndarray, at: np.ndarray, length: np.ndarray, depth: int, fill: int) -> np.ndarray:
    """The first ``length`` ranks from each position as bytes that sort like the ranks, filled up to ``depth`` ranks."""
    key = np.full((len(at), depth), fill, ">u4")
    for k in range(depth):
        some = length > k
        key[some, k] = ranks[at[some] + k]
    return key.view(f"S{4 * depth}").ravel()


def _occurrences(ranks: np.ndarray, row: np.ndarray, stop: np.ndarray, items: TestItems) -> tuple[np.ndarray, ...]:
    """Document position and item position of each occurrence of a window, by binary search in the suffix array."""
    unknown = np.append(np.flatnonzero(ranks == 0), len(ranks))
    at = np.arange(len(ranks))
    run = np.minimum(unknown[np.searchsorted(unknown, at)], stop[row]) - at
    start = np.zeros(len(ranks), bool)
    for n, first in items.starts.items():
        start |= first[ranks] & (run >= n)
    suffixes = np.flatnonzero(start)
    keys = _keys(ranks, suffixes, run[suffixes], items.window, 0)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low = np.searchsorted(keys, _keys(items.ranks, items.suffix, items.length, items.window, 0), "left")
    high = np.searchsorted(keys, _keys(items.ranks, items.suffix, items.length, items.window, 0xFFFFFFFF), "right")
    n = high - low
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return suffixes[np.repeat(low, n) + nth], np.repeat(items.suffix, n), np.repeat(items.length, n)


def _passages(ranks, row, stop, items: TestItems, doc_at, item_at, length) -> tuple[np.ndarray, ...]:
    """Start, item position and length of the longest matches: windows of an item that follow each other are one."""
    order = np.lexsort((doc_at, items.item[item_at]))
    doc_at, item_at, length = doc_at[order], item_at[order], length[order]
    new = np.ones(len(doc_at), bool)
    new[1:] = ((doc_at[1:] != doc_at[:-1] + 1) | (row[doc_at[1:]] != row[doc_at[:-1]])
               | (items.item[item_at[1:]] != items.item[item_at[:-1]]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc_at))[: len(first)] - 1
    return doc_at[first], item_at[first], doc_at[last] + length[last] - doc_at[first]


def search(texts: pa.Array, items: TestItems) -> list[pa.Array]:
    """Words of each text, hit words as (first, stop) pairs, and the passages found."""
    words = words_of(*buffer_of(texts), ALPHANUMERIC)
    stop = words.first[1:]
    ranks = items.rank(words.hash)
    start, item_at, size = _passages(ranks, words.row, stop, items,
                                     *_occurrences(ranks, words.row, stop, items)) if len(ranks) else [np.zeros(0, int)] * 3
    order = np.lexsort((item_at, start))
    start, item_at, size = start[order], item_at[order], size[order]
    row = words.row[start]
    own = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    names = pa.array([items.ids[i] for i in items.item[item_at]], pa.string())
    found = pa.StructArray.from_arrays([names, pa.array(start - words.first[row]), pa.array(size)],
                                       ["item_id", "first_word", "n_words"])
    return [pa.array(words.counts()), pa.ListArray.from_arrays(own, found)]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """``kept`` (the columns ``keep`` of each document), ``n_words`` and ``passages`` shared with test items.

    A passage has the item's id, the document word at which it starts (from 0) and its length in words.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(f"`{text}`").alias("text"),
                        F.array().cast(PASSAGES).alias("passages"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            TestItems.of([r.item_id for r in rows], [r.text for r in rows], window))
        again = ["kept", "passages"] + ["text"] * (block + 1 < blocks)
        found = annotate(found, "text", again, lambda shared=shared: lambda texts: search(texts, shared.value),
                         f"n_words bigint, more {PASSAGES}")
        found = found.select("kept.*", "n_words", "more").withColumn("passages", F.concat("passages", "more")).drop("more")
        if block % BLOCKS == BLOCKS - 1:
            found = saved(found, "passages")
    return found.select("kept", "n_words", "passages")


def document_overlap(docs: DataFrame, benchmark: DataFrame, keep: list[str], **options) -> DataFrame:
    """``kept``, ``n_words``, ``n_hit`` (words in passages) and ``items`` (ids found, sorted as text) of each document."""
    found = find_passages(docs, benchmark, keep, **options)
    spans = F.array_sort(F.transform("passages", lambda p: F.struct(p.first_word, (p.first_word + p.n_words).alias("stop"))))
    step = lambda seen, s: F.struct(
        (seen.n + F.greatest(F.lit(0), s.stop - F.greatest(seen.reach, s.first_word))).alias("n"),
        F.greatest(seen.reach, s.stop).alias("reach"))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach"))
    return found.select("kept", "n_words", F.aggregate(spans, start, step, lambda seen: seen.n).alias("n_hit"),
                        F.array_sort(F.array_distinct(F.transform("passages", lambda p: p.item_id))).alias("items"))


def without_test_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no window of any test item, with their own columns."""
    return document_overlap(docs, benchmark, docs.columns, **options).where("n_hit = 0").select("kept.*")
