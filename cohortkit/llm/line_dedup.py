"""Line deduplication: a line that several documents hold stays only in the one with the smallest id.

Documents are taken in batches of ascending ids. The keys of all lines seen so far lie in sorted runs, bucketed by key,
so joining a batch with them moves only the batch. A line whose key is in a run was held by an earlier document and
goes; within a batch the smallest id keeps it. The batch's new keys become a run of level 0, and when a level has
``FAN`` runs they are compacted into one of the next level: few runs are read for each batch, and each key is rewritten
once for each level only.

A key is the line without white space at its ends, with A-Z in lower case; keys under ``MIN_CHARS`` characters are never
dropped. Null and empty texts are one empty line, and null stays null. Rows that share an id are one document. Rows
without an id come last and count as one document.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved
from cohortkit.llm.text import annotate, buffer_of, lines_of, mix, span_hashes, within, words_of

MIN_CHARS = 10
#: Least share of a document's text that must be left of it.
LEAST_LEFT = 0.5
BATCHES = 4
FAN = 3
KEY = ["key", "key2"]
KEYS = "array<struct<key: bigint, key2: bigint>>"


class KeyRuns:
    """Levels of sorted runs of line keys, each a table bucketed by key in the session's warehouse."""

    def __init__(self, spark: SparkSession, fan: int = FAN):
        self.spark, self.fan, self.levels, self.tables = spark, fan, [], []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, keys: DataFrame) -> DataFrame:
        name = f"line_keys_{uuid.uuid4().hex}"
        keys.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy(*KEY).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def known(self, keys: DataFrame) -> DataFrame:
        """``keys`` with the column ``known``: whether a run has the key."""
        known = F.lit(False)
        for i, run in enumerate(run for level in self.levels for run in level):
            keys = keys.join(run.withColumn(f"in_{i}", F.lit(True)), KEY, "left")
            known = known | F.coalesce(f"in_{i}", F.lit(False))
        return keys.withColumn("known", known)

    def add(self, keys: DataFrame) -> None:
        """Add a run of keys that no run has yet, and compact the levels that are full."""
        run = self._write(keys)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan:
                return
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.union(other)
            run, self.levels[level] = self._write(merged), []

    def release(self) -> None:
        """Drop the tables that these runs made."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _line_keys(texts: pa.Array):
    """Buffer, text starts, lines, and both key hashes of each line; lines with short keys get no key (False in the last)."""
    data, bounds = buffer_of(texts)
    lines, words = lines_of(data, bounds), words_of(data, bounds)
    first = np.searchsorted(words.start, np.append(lines.start, len(data)))
    filled = np.flatnonzero(np.diff(first))
    start, end = lines.start.copy(), lines.start.copy()
    start[filled], end[filled] = words.start[first[filled]], words.end[first[filled + 1] - 1]
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return data, bounds, lines, span_hashes(data, start, end), span_hashes(data, start, end, seed=1), chars[end] - chars[start]


def _keys_of(texts: pa.Array, min_chars: int) -> list[pa.Array]:
    _, _, lines, key, key2, chars = _line_keys(texts)
    at = np.flatnonzero(chars >= min_chars)
    at = at[np.sort(np.unique(within(lines.row[at], key[at]) ^ key2[at], return_index=True)[1])]
    keys = pa.StructArray.from_arrays([pa.array(k[at].view(np.int64)) for k in (key, key2)], KEY)
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(lines.row[at], np.arange(len(texts) + 1)), pa.int32()), keys)]


def _without(texts: pa.Array, drop: pa.Array, min_chars: int) -> list[pa.Array]:
    """Texts without the lines whose keys are in their list of ``drop``, with the numbers of lines and dropped lines."""
    data, bounds, lines, key, key2, chars = _line_keys(texts)
    listed = drop.flatten()
    row = np.repeat(np.arange(len(drop)), np.asarray(drop.value_lengths().fill_null(0), dtype=np.int64))
    listed = [np.asarray(listed.field(k)).view(np.uint64) for k in range(2)]
    gone = np.isin(within(lines.row, key) ^ mix(key2), within(row, listed[0]) ^ mix(listed[1])) & (chars >= min_chars)
    n = np.bincount(lines.row[gone], minlength=len(texts))
    if n.any():
        change = np.zeros(len(data) + 1, np.int8)
        change[lines.start[gone]] += 1
        change[lines.end[gone] + 1] -= 1
        stay = np.cumsum(change[:-1], dtype=np.int8) == 0
    else:
        stay = np.ones(len(data), bool)
    kept = np.flatnonzero(~gone)
    last = np.ones(len(kept), bool)
    last[:-1] = lines.row[kept[1:]] != lines.row[kept[:-1]]
    stay[lines.end[kept[last]]] = False
    size = np.concatenate([[0], np.cumsum(stay)])[bounds].astype(np.int32)
    valid = None if not texts.null_count else pa.array(np.asarray(texts.is_valid())).buffers()[1]
    text = pa.StringArray.from_buffers(len(texts), pa.py_buffer(size), pa.py_buffer(data[stay]), valid)
    return [text, pa.array(np.diff(lines.first)), pa.array(n), pa.array(np.diff(bounds) - 1)]


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                   batches: int = BATCHES) -> DataFrame:
    """``doc_id`` and ``drop``, the keys of the lines that an earlier document holds, for documents that have any."""
    spark = docs.sparkSession
    found = annotate(docs, text, [doc_id], lambda: lambda texts: _keys_of(texts, min_chars), f"keys {KEYS}")
    keys = saved(found.select(F.col(f"kept.{doc_id}").alias("doc_id"), F.inline("keys")), "line-keys")
    cuts = docs.agg(F.percentile_approx(doc_id, [i / batches for i in range(1, batches)])).first()[0] or []
    runs, dropped = KeyRuns(spark), []
    try:
        for low, high in zip([None, *cuts], [*cuts, None]):
            inside = F.lit(True) if low is None else F.col("doc_id").isNull() | (F.col("doc_id") > low)
            batch = keys.where(inside if high is None else inside & (F.col("doc_id") <= high))
            held = batch.groupBy(*KEY).agg(F.min("doc_id").alias("holder"), F.count("*").alias("n"))
            held = saved(runs.known(held), "line-holders")
            gone = held.where("known OR n > 1").drop("n")
            dropped.append(saved(batch.join(gone, KEY).where("known OR NOT doc_id <=> holder").select("doc_id", *KEY), "lines-dropped"))
            if high is not None:
                runs.add(held.where("NOT known").select(*KEY))
    finally:
        runs.release()
    rows = dropped[0]
    for more in dropped[1:]:
        rows = rows.union(more)
    return saved(rows.groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("drop")), "drop-lists")


def drop_repeated_lines(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """``kept`` (the columns ``keep``), the remaining ``text``, ``n_lines`` and ``bytes_before`` that, and ``n_dropped``."""
    drop = repeated_lines(docs, doc_id, text, min_chars, batches).withColumnRenamed("doc_id", "drop_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(doc_id).alias("id"),
                       F.col(text).alias("text")).join(drop, F.col("id").eqNullSafe(F.col("drop_id")), "left")
    found = annotate(rows, "text", ["row"], lambda: lambda texts, drop: _without(texts, drop, min_chars),
                     "text string, n_lines bigint, n_dropped bigint, bytes_before bigint", ("drop",))
    return found.select(F.col("kept.row").alias("kept"), "text", "n_lines", "n_dropped", "bytes_before")


def with_unique_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents with their own columns and without repeated lines.

    A document that loses more than half of its text is a copy of earlier ones with some changes. It goes as a whole, as
    what is left of it are scraps.
    """
    found = drop_repeated_lines(docs, [c for c in docs.columns if c != text], text=text, **options)
    found = found.where(f"n_dropped = 0 OR octet_length(text) >= {LEAST_LEFT} * bytes_before AND text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return found.select(*[F.col("text").alias(c) if c == text else F.col(f"kept.`{c}`") for c in docs.columns])
