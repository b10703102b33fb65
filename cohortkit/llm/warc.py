"""Web archives (WARC): writing pages as records, and reading archives in parallel splits.

``write_archive`` writes one record for each page. Of pages with equal payloads the one with the smallest id is a
``response`` and the others are ``revisit`` records that refer to it. Spark's text writer makes the files, so a lost task
leaves no half-written archive behind.

``read_archive`` lets every task look for record starts in its own part of a file. The marker of a start may also occur
inside a payload, so each find is a candidate only, and its length header names the offset of its successor. A record is
real if the chain of successors from the file's first byte leads to it. Chains are followed within a split first, and
pointer jumping then joins the splits of a file in as many rounds as the logarithm of their number. Payloads that hold
a marker come in several pieces; only those are read a second time and put together.

Null and empty pages have an empty payload. Rows that share an id get a record each; pages without an id refer to others
but are never referred to, unless all copies lack one. An empty table gives an archive without records.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved
from cohortkit.llm.text import annotate

MARKER = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}" + END
FIELDS = "id string, type string, refers_to string, digest string, payload_bytes bigint"
PLACE = ["file", "part", "at"]


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_of(page: str, page_id: int | None, url: str | None, first: int | None) -> str:
    """A record without the blank lines that end it; ``first`` is the page that a revisit refers to."""
    payload, name = page.encode(), lambda i: f"<urn:page:{'' if i is None else i}>"
    head = HTTP_HEAD.format(len(payload))
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", name(page_id)),
              ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")),
              ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(head) + (len(payload) if first is None else 0)))]
    if first is not None:
        fields += [("WARC-Refers-To", name(first)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return MARKER + "\r\n".join(f"{k}: {v}" for k, v in fields) + END + head + (page if first is None else "")


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write the pages as WARC files into the new folder ``folder``."""
    digests = saved(annotate(pages, html, [page_id], lambda: lambda texts: [
        pa.array([digest_of((t or "").encode()) for t in texts.to_pylist()])], "digest string").select(
            F.col(f"kept.{page_id}").alias("id"), "digest"), "page-digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    repeats = saved(digests.join(firsts, "digest").where("NOT id <=> first").groupBy("id").agg(
        F.map_from_entries(F.collect_set(F.struct("digest", "first"))).alias("firsts")), "page-repeats")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).join(
        repeats, F.col("page_id").eqNullSafe(F.col("id")), "left")

    def write(texts: pa.Array, ids: pa.Array, urls: pa.Array, firsts: pa.Array) -> list[pa.Array]:
        out = []
        for text, i, u, known in zip(texts.to_pylist(), ids.to_pylist(), urls.to_pylist(), firsts.to_pylist()):
            text = text or ""
            out.append(record_of(text, i, u, dict(known).get(digest_of(text.encode())) if known else None))
        return [pa.array(out, pa.string())]

    records = annotate(rows, "html", ["page_id"], lambda: write, "record string", ("page_id", "url", "firsts"))
    records.select("record").write.option("lineSep", END).text(folder)


def parse(record: bytes) -> tuple[int, tuple] | None:
    """Length from the marker to the successor, and the fields, of a record whose marker was cut off; None if it is none.

    If ``record`` ends before the record does, its digest and payload size are those that the headers name.
    """
    head, blank, rest = record.partition(END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    if not blank or not fields.get("Content-Length", "").isdigit():
        return None
    size, bare = int(fields["Content-Length"]), lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    http, _, payload = rest[:size].partition(END.encode())
    named = re.search(rb"Content-Length: (\d+)", http)
    digest, payload_bytes = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), int(named[1]) if named else 0
    if fields.get("WARC-Type") == "response" and len(rest) >= size:
        digest, payload_bytes = digest_of(payload), len(payload)
    length = len(MARKER) + len(head) + len(END) + size + len(END)
    return length, (bare("WARC-Record-ID"), fields.get("WARC-Type"), bare("WARC-Refers-To"), digest, payload_bytes)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between markers, with the file and the split that it was found in."""
    return spark.read.option("lineSep", MARKER).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("piece"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, split, the marker's offset from the split's first piece, and the piece after it."""
    here, at = None, 0
    for batch in batches:
        for file, part, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if here != (file, part):
                here, at = (file, part), 0
            yield file, part, at - len(MARKER), piece
            at += len(piece) + len(MARKER)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece: its place and size, its successor's offset (-1: no record), whether it is whole, its fields."""
    rows = []
    names = [*PLACE, "size", "next", "whole", *[f.split()[0] for f in FIELDS.split(", ")]]
    for file, part, at, piece in _placed(batches):
        found = parse(piece)
        length, fields = found or (None, (None, None, None, None, 0))
        rows.append((file, part, at, len(piece) + len(MARKER), at + length if found else -1,
                     bool(found) and length <= len(MARKER) + len(piece), *fields))
        if len(rows) == 4096:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _SCHEMA)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _SCHEMA)


_SCHEMA = pa.schema([("file", pa.string()), ("part", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("next", pa.int64()),
                     ("whole", pa.bool_()), ("id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                     ("digest", pa.string()), ("payload_bytes", pa.int64())])


def _follow(table: pa.Table, entry: int | None) -> tuple[list[int], dict[int, int]]:
    """Offsets on the chain from ``entry`` through one split, and where the chain from each offset leaves it."""
    follow = dict(zip(table.column("offset").to_pylist(), table.column("successor").to_pylist()))
    leaves: dict[int, int] = {}
    for at in sorted(follow, reverse=True):
        to = follow[at]
        leaves[at] = leaves[to] if to in leaves else to
    chain = []
    while entry in follow:
        chain.append(entry)
        entry = follow[entry]
    return chain, leaves


def _exits(table: pa.Table) -> pa.Table:
    _, leaves = _follow(table, None)
    return pa.table([pa.array([table.column("file")[0].as_py()] * len(leaves), pa.string()), pa.array(list(leaves), pa.int64()),
                     pa.array(list(leaves.values()), pa.int64())], ["file", "offset", "to"])


def _real(table: pa.Table) -> pa.Table:
    entry = next((e for e in table.column("entry").to_pylist() if e is not None), None)
    chain, _ = _follow(table, entry)
    return pa.table([pa.array([table.column("file")[0].as_py()] * len(chain), pa.string()), pa.array(chain, pa.int64())], ["file", "offset"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``type``, ``refers_to``, ``digest`` and ``payload_bytes`` of each record; revisits name those of their payload."""
    found = saved(_pieces(spark, folder).mapInArrow(
        _candidates, f"file string, part bigint, at bigint, size bigint, next bigint, whole boolean, {FIELDS}"), "archive-candidates")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy("file", "part").agg(F.sum("size").alias("bytes")).withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    placed = found.join(parts.drop("bytes"), ["file", "part"]).withColumn("offset", F.col("base") + F.col("at"))
    marked = placed.where("next >= 0").withColumn("successor", F.col("base") + F.col("next"))
    jump = saved(marked.groupBy("file", "part").applyInArrow(_exits, "file string, offset bigint, to bigint"), "archive-jumps")
    reached = jump.where("offset = 0").select("file", "offset")
    while True:
        further = saved(reached.join(jump, ["file", "offset"]).select("file", F.col("to").alias("offset")).join(
            jump.select("file", "offset"), ["file", "offset"], "left_semi").join(reached, ["file", "offset"], "left_anti"), "archive-reached")
        if not further.head(1):
            break
        reached = reached.union(further)
        after = jump.select("file", F.col("offset").alias("to"), F.col("to").alias("beyond"))
        jump = saved(jump.join(after, ["file", "to"], "left").select("file", "offset", F.coalesce("beyond", "to").alias("to")), "archive-jumps")
    entries = marked.select("file", "part", "offset").join(reached, ["file", "offset"]).groupBy("file", "part").agg(F.min("offset").alias("entry"))
    chains = marked.join(entries, ["file", "part"]).groupBy("file", "part").applyInArrow(_real, "file string, offset bigint")
    records = saved(placed.join(chains.withColumn("real", F.lit(True)), ["file", "offset"], "left"), "archive-records")
    names = [f.split()[0] for f in FIELDS.split(", ")]
    whole = records.where("real AND whole").select(*names)
    if not records.where("real AND NOT whole").head(1):
        return whole
    owner = F.last(F.when(F.col("real"), F.struct("offset", "whole")), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    broken = records.withColumn("owner", owner).where("NOT owner.whole").select(*PLACE, "offset", F.col("owner.offset").alias("owner"))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, part, at, piece in _placed(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (file, part, at, piece)], [*PLACE, "piece"])

    def joined(texts: pa.Table) -> pa.Table:
        pieces = sorted(zip(texts.column("offset").to_pylist(), texts.column("piece").to_pylist()))
        _, fields = parse(MARKER.encode().join(piece for _, piece in pieces))
        return pa.table([pa.array([x], pa.int64() if name == "payload_bytes" else pa.string()) for name, x in zip(names, fields)], names)

    pieces = _pieces(spark, folder).mapInArrow(again, "file string, part bigint, at bigint, piece binary").join(broken, PLACE)
    return whole.union(pieces.groupBy("file", "owner").applyInArrow(joined, FIELDS))
