"""Token ids of a corpus in a compact, seekable store.

``write_tokens`` encodes every text, ends it with an id of its own, and writes the documents in order of their ids. Blocks
of ``BLOCK`` token ids are turned into byte planes: all lowest bytes, then all second ones, and so on, as many as the
block's greatest id needs. Each plane is compressed with zstandard; the upper planes hold few different bytes and shrink
well. A chunk holds whole documents, so one row of the store can be read alone. The folder ``index`` lists for each chunk
where it starts in the sequence of all token ids.

Spark's Parquet writer makes the files, so any store that Spark can reach will do and a lost task leaves nothing half
written. Null and empty texts have the end id only. Documents without an id come first; rows with equal ids stand in an
order that their texts decide. An empty table gives a store without chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from cohortkit.llm.text import slices

BLOCK = 1 << 16
#: Least token ids in a chunk, but for the last one of a task.
CHUNK = 4 * BLOCK
#: Words whose ids a Python process remembers, and ids of theirs for each.
MOST_WORDS, IDS_PER_WORD = 1 << 20, 8
#: Words that are encoded in one piece.
TOGETHER = 500


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size, one span after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Remembers the ids of words, for tokenizers that never join text across ASCII white space.

    Encoding a word costs far more than finding it again. So when there are too many, the half that was used least goes.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.numbers = Numbers()
        self.ids, self.starts, self.used = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget(self) -> None:
        half, words = (len(self.used) + 1) // 2, list(self.numbers)
        kept = np.sort(np.argpartition(self.used, half - 1)[half:])
        sizes = np.diff(self.starts)[kept]
        self.numbers = Numbers(zip(map(words.__getitem__, kept), range(len(kept))))
        self.ids, self.starts = self.ids[spans(self.starts[kept], sizes)], np.concatenate([[0], np.cumsum(sizes)])
        self.used = self.used[kept] // 2  # so that words of earlier texts make way in time

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one call; a token belongs to the word in which it starts."""
        parts = [words[k:k + TOGETHER] for k in range(0, len(words), TOGETHER)]
        ids, sizes = [self.ids], []
        for part, found in zip(parts, self.tokenizer.encode_batch([" ".join(part) for part in parts], add_special_tokens=False)):
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            at = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(part)))
        self.ids = np.concatenate(ids)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))) if sizes else self.starts

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end``, and how many each text has."""
        if len(self.numbers) > MOST_WORDS or len(self.ids) > MOST_WORDS * IDS_PER_WORD:
            self.forget()
        known, split = len(self.numbers), pc.ascii_split_whitespace(texts.cast(pa.string()))
        counts, found = np.diff(split.offsets), split.values.dictionary_encode()  # an empty word has no ids
        different = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        words = np.fromiter(map(self.numbers.__getitem__, different), np.int64, len(different))[found.indices]
        self.learn([word.decode() for word in islice(self.numbers, known, None)])
        self.used = np.bincount(words, minlength=len(self.numbers)) + np.pad(self.used, (0, len(self.numbers) - known))
        words = np.insert(words, np.cumsum(counts), len(self.numbers))  # the word after the last known one stands for ``end``
        starts = np.append(self.starts, len(self.ids) + 1)
        sizes = np.diff(starts)[words]
        ids = np.append(self.ids, np.uint32(end))[spans(starts[words], sizes)]
        return ids, np.diff(np.cumsum(sizes)[np.cumsum(counts + 1) - 1], prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
    return WordEncoder(tokenizer)


def to_planes(ids: np.ndarray, level: int = 3) -> list[list[bytes]]:
    """Compressed byte planes, lowest first, of each block of ids."""
    compressor = zstandard.ZstdCompressor(level=level)
    blocks = []
    for at in range(0, len(ids), BLOCK):
        block = np.ascontiguousarray(ids[at:at + BLOCK], "<u4")
        width = max(1, (int(block.max()).bit_length() + 7) // 8)
        blocks.append([compressor.compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T[:width]])
    return blocks


def from_planes(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    decompressor, out = zstandard.ZstdDecompressor(), [np.zeros(0, "<u4")]
    for planes in blocks:
        parts = [np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes]
        block = np.zeros((len(parts[0]), 4), np.uint8)
        for k, part in enumerate(parts):
            block[:, k] = part
        out.append(block.view("<u4").ravel())
    return np.concatenate(out)


def _chunk_schema(doc_id: T.DataType) -> T.StructType:
    return T.StructType([*T.StructType.fromDDL("part bigint, number bigint, start_in_part bigint, n_ids bigint"),
                         T.StructField("doc_ids", T.ArrayType(doc_id)), *T.StructType.fromDDL("lengths array<bigint>, blocks array<array<binary>>")])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of ``docs`` into the new folder ``folder``.

    ``tokenizer`` is the JSON text of a tokenizer that treats the parts between ASCII white space separately, ``end`` the
    id after each document.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    schema = _chunk_schema(rows.schema["doc_id"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        number, start, waiting = 0, 0, []

        def chunk() -> pa.RecordBatch:
            names, ids, lengths = zip(*waiting)
            ids = np.concatenate(ids)
            row = [[part], [number], [start], [len(ids)], [pa.concat_arrays(names).to_pylist()], [np.concatenate(lengths)], [to_planes(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, arrow.types)], arrow.names)

        for batch in batches:
            for piece in slices(batch, "text"):
                waiting.append((piece.column(0), *encoder.encode(piece.column(1), end)))
                size = sum(len(ids) for _, ids, _ in waiting)
                if size >= CHUNK:
                    yield chunk()
                    number, start, waiting = number + 1, start + size, []
        if waiting:
            yield chunk()

    arrow = to_arrow_schema(schema)
    rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(pack, schema).write.option(
        "compression", "none").parquet(f"{folder}/chunks")
    written = docs.sparkSession.read.schema(schema).parquet(f"{folder}/chunks").select("part", "number", "start_in_part", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    written.join(F.broadcast(parts), "part").select(  # parts has one row for each task that wrote
        "part", "number", (F.col("base") + F.col("start_in_part")).alias("start"), "n_ids").write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of each document: its place among all token ids, and its own as little-endian 32-bit numbers.

    With ``first`` and ``last``, only chunks that hold some of those places are opened, and documents that hold some are returned.
    """
    chunks, index = spark.read.parquet(f"{folder}/chunks"), spark.read.parquet(f"{folder}/index")
    bases = index.where("number = 0").select("part", F.col("start").alias("base"))
    if first is not None and last is not None:
        chunks = chunks.join(index.where((F.col("start") <= last) & (F.col("start") + F.col("n_ids") > first)), ["part", "number"], "left_semi")
    rows = chunks.join(F.broadcast(bases), "part").select((F.col("base") + F.col("start_in_part")).alias("start"), "doc_ids", "lengths", "blocks")
    kind = rows.schema["doc_ids"].dataType.elementType

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, names, lengths, blocks = (column[k] for column in batch.columns)
                ends = np.concatenate([[0], np.cumsum(np.asarray(lengths.values, np.int64))])
                data = pa.py_buffer(from_planes(blocks.as_py()).tobytes())
                ids = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), data]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([names.values, pa.array(ends[:-1] + start.as_py()), ids], ["doc_id", "start", "ids"])

    found = rows.mapInArrow(unpack, T.StructType([T.StructField("doc_id", kind), *T.StructType.fromDDL("start bigint, ids binary")]))
    if first is not None and last is not None:
        found = found.where((F.col("start") <= last) & (F.col("start") + F.length("ids") / 4 > first))
    return found
