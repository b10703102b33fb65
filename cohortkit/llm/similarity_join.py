"""Similarity join of documents on word shingles, with a token-group matrix.

Documents with at least ``threshold`` Jaccard similarity of their shingle sets are linked, and every document gets the
class of documents it is connected with. The result is exact; the steps only avoid comparing what can't be linked:

1. Equal sets are one set from here on, known by a hash of its shingles.
2. Each set offers its shingles with the smallest hashes, a share of ``1 - threshold + SLACK``. A link leaves at least
   ``SLACK`` times the size in common there, so sets that share fewer offers with others drop out. Passages that many
   otherwise different documents quote don't suffice to stay.
3. The remaining sets are put into groups by their most shared offer, in blocks of at most ``BLOCK`` sets, and linked
   exactly within a block.
4. The token-group matrix has the offers of each block. A set is taken to a block of another class only if they share
   enough of its rarest offers (a link can't miss more of them). There the union of the block's shingles bounds the overlap
   with any member; only blocks that reach the bound are opened and compared. First one set of each class asks, which
   joins large groups of near copies by a few comparisons for each block; then the sets between whose classes links
   could still be missing.

Null and wordless texts have no shingles and are linked with nothing. Texts with fewer words than a shingle have one,
their whole word sequence. Rows that share an id each get their own size and class. Shingles are compared by 52-bit hashes and sets by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved
from cohortkit.llm.text import NOT_SPACE, annotate, buffer_of, mix, slices, windows, words_of

SLACK = 0.2
MORE = 2
BLOCK = 512
QUERIES = 512
MARKS = 1 << 24
OFFER = np.dtype([("token", "u8"), ("set", "u8"), ("size", "u4")])
SHARED = np.dtype([("set", "u8"), ("token", "u8"), ("size", "u4"), ("uses", "u4")])


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, ascending within each, the text's first shingle, and a hash of each set."""
    found = words_of(*buffer_of(texts), NOT_SPACE)
    at, hashes = windows(found, words)
    rows, tokens, counts = [found.row[at]], [hashes], found.counts()
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole) + found.hash[found.first[short] + k]
        rows.append(short)
        tokens.append(mix(whole))
    keys = np.unique(np.concatenate(rows).astype(np.uint64) << np.uint64(52) | np.concatenate(tokens) >> np.uint64(12))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    tokens = keys & np.uint64((1 << 52) - 1)
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=total[1:])
    return tokens, first, mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _dealt(records: np.ndarray, key: str, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of ``key`` with its records as bytes."""
    bucket = (records[key] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, data = bucket[order], records[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = (np.append(first, len(data)) * records.dtype.itemsize).astype(np.int32)
    blobs = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(bucket[first]), blobs], ["bucket", "records"])


def _gathered(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table.column("records").to_pylist()])


def _offers(docs: DataFrame, text: str, words: int, share: float, buckets: int) -> DataFrame:
    """The shingles with the smallest hashes of each set, dealt by shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                tokens, first, sets = shingle_sets(part.column("text"), words)
                size = np.diff(first)
                n = np.minimum(size, np.ceil(size * share).astype(np.int64) + 2)
                at = np.repeat(first[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
                offers = np.empty(len(at), OFFER)
                offers["token"], offers["set"], offers["size"] = tokens[at], np.repeat(sets, n), np.repeat(size, n)
                yield _dealt(offers, "token", buckets)

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "bucket int, records binary")


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _shared(buckets: int):
    """Offers that two or more different sets make, with the number of those sets, dealt by set."""

    def run(table: pa.Table) -> pa.Table:
        offers = _gathered(table, OFFER)
        offers = offers[np.lexsort((offers["set"], offers["token"]))]
        offers = offers[_runs(offers["token"], offers["set"])[0]]
        _, uses = _runs(offers["token"])
        uses = np.repeat(uses, uses)
        offers, uses = offers[uses > 1], uses[uses > 1]
        found = np.empty(len(offers), SHARED)
        for name in OFFER.names:
            found[name] = offers[name]
        found["uses"] = uses
        return pa.Table.from_batches([_dealt(found, "set", buckets)])

    return run


def _candidates(threshold: float):
    """Sets with enough shared offers: their group, and the rarest offers, ``need`` of which any linked set has as well."""

    def run(table: pa.Table) -> pa.Table:
        found = _gathered(table, SHARED)
        found = found[np.lexsort((found["token"], found["uses"], found["set"]))]
        first, n = _runs(found["set"])
        least = np.floor(SLACK * threshold * found["size"][first] * (1 - 1e-9)).astype(np.int64) + 1
        enough = n >= least
        first, n, least = first[enough], n[enough], least[enough]
        use = np.minimum(n, n - least + 1 + MORE)
        at = np.repeat(first - np.cumsum(use) + use, use) + np.arange(use.sum())
        own = pa.array(np.append(0, np.cumsum(use)), pa.int32())
        return pa.table([pa.array(found["set"][first].view(np.int64)), pa.array(found["token"][first + n - 1].view(np.int64)),
                         pa.array(np.minimum(least, 1 + MORE)),
                         pa.ListArray.from_arrays(own, pa.array(found["token"][at].view(np.int64)))],
                        ["set", "group", "need", "offers"])

    return run


def _marks(chosen: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which every chosen set has its bit, so that most other sets needn't be moved."""
    place = F.col("set").bitwiseAND(F.lit(MARKS - 1))
    words = chosen.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    marks = np.zeros(MARKS >> 6, np.uint64)
    marks[np.asarray(words.column("word"))] = np.asarray(words.column("bits")).view(np.uint64)
    return marks


def _overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each of ``sets`` with each of ``others``."""
    counts = np.zeros((len(sets), len(others)), np.float32)
    tokens, where = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    row = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in [*sets, *others]])
    often = np.bincount(where, minlength=len(tokens)) > 1
    place = np.cumsum(often) - 1
    where, row = place[where[often[where]]], row[often[where]]
    order = np.argsort(where, kind="stable")
    where, row = where[order], row[order]
    for low in range(0, int(often.sum()), 1 << 14):
        a, b = np.searchsorted(where, [low, low + (1 << 14)])
        matrix = np.zeros((len(sets) + len(others), 1 << 14), np.float32)
        matrix[row[a:b], where[a:b] - low] = 1
        counts += matrix[: len(sets)] @ matrix[len(sets):].T
    return counts


def _linked(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    both = _overlaps(sets, others).astype(np.int64)
    either = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in others]) - both
    return 100 * both >= percent * either


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(x.values) for x in column]


def _link_block(percent: int):
    """Links within a block, as one link from each member to the smallest member it is connected with."""

    def run(table: pa.Table) -> pa.Table:
        names, sets = np.asarray(table.column("set")), _arrays(table.column("tokens"))
        links, least = _linked(sets, sets, percent), names.copy()
        np.fill_diagonal(links, True)
        while True:
            lower = np.where(links, least, np.iinfo(np.int64).max).min(axis=1)
            if (lower == least).all():
                return pa.table([names, least], ["set", "other"])
            least = lower

    return run


def _ask_block(percent: int):
    """Links of the sets that ask a block, one for each class that a set is linked with. Those that ask have no class."""

    def run(table: pa.Table) -> pa.Table:
        member = pc.is_valid(table.column("class"))
        members, asking = table.filter(member), table.filter(pc.invert(member))
        sets, queries = _arrays(members.column("tokens")), _arrays(asking.column("tokens"))
        names, label = np.asarray(members.column("set")), np.asarray(members.column("class"))
        found = [(0, 0)][:0]
        if sets and queries:
            union = np.unique(np.concatenate(sets))
            most = [np.count_nonzero(union[np.minimum(np.searchsorted(union, q), len(union) - 1)] == q) for q in queries]
            opened = [i for i, q in enumerate(queries) if 100 * most[i] >= percent * len(q)]
            if opened:
                links, asker = _linked([queries[i] for i in opened], sets, percent), np.asarray(asking.column("set"))[opened]
                for i, own in enumerate(links):
                    at = np.flatnonzero(own)
                    found += [(asker[i], names[k]) for k in at[np.unique(label[at], return_index=True)[1]]]
        return pa.table([pa.array([int(a) for a, _ in found], pa.int64()), pa.array([int(b) for _, b in found], pa.int64())],
                        ["set", "other"])

    return run


def classes(links: DataFrame) -> DataFrame:
    """``set`` and ``class``, the smallest set it is connected with, by hooking and pointer jumping."""
    both = saved(links.select("set", "other").union(links.select("other", "set")).distinct(), "links")
    label = saved(both.groupBy("set").agg(F.least("set", F.min("other")).alias("class")), "classes")
    while True:
        near = both.join(label.select(F.col("set").alias("other"), "class"), "other").groupBy("set").agg(F.min("class").alias("near"))
        lower = label.join(near, "set").select("set", F.least("class", "near").alias("to"), F.col("class").alias("was"))
        jump = lower.select(F.col("set").alias("to"), F.col("to").alias("further"))
        label = saved(lower.join(jump, "to").select("set", F.least("to", "further").alias("class"), "was"), "classes")
        if not label.where("class <> was").head(1):
            return label.select("set", "class")
        label = label.select("set", "class")


def _cross_links(label: DataFrame, members: DataFrame, offers: DataFrame, all_sets: bool, percent: int) -> DataFrame:
    """Links between sets of different classes: asked by the smallest set of each class, or by all sets.

    When all sets ask, classes of one set have asked already, so only blocks with another class of several sets count.
    """
    size = label.groupBy("class").agg(F.count("*").alias("n"))
    known = members.select("set", "block").join(label, "set").join(size, "class")
    use = offers.join(known, "set")
    answer = use.where("n > 1") if all_sets else use
    matrix = answer.groupBy("token", "block").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    asking = answer if all_sets else use.where("set = class")
    pairs = saved(asking.withColumnRenamed("block", "own").join(matrix, "token")
                  .where("block <> own AND NOT (low = class AND high = class)")
                  .groupBy("set", "block").agg(F.count("*").alias("n"), F.first("need").alias("need"))
                  .where("n >= need").select("set", "block"), "asking")
    parts = pairs.groupBy("block").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts"))
    asking = pairs.join(parts, "block").select("set", "block", F.pmod(F.hash("set"), "parts").alias("part"),
                                               F.lit(None).cast("bigint").alias("class"))
    asked = known.join(parts, "block").select("set", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                              "class")
    meetings = saved(asking.union(asked), "meetings")
    return members.select("set", "tokens").join(meetings, "set").groupBy("block", "part").applyInArrow(
        _ask_block(percent), "set bigint, other bigint")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of ``percent`` or more lead to."""
    threshold, parts = percent / 100, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offers = _offers(docs, text, words, 1 - threshold + SLACK, 2 * parts)
    shared = offers.groupBy("bucket").applyInArrow(_shared(parts), "bucket int, records binary")
    chosen = saved(shared.groupBy("bucket").applyInArrow(_candidates(threshold), "set bigint, group bigint, need bigint, offers array<bigint>"),
                   "candidate-sets")
    marks = docs.sparkSession.sparkContext.broadcast(_marks(chosen))

    def measure():
        given = set()

        def run(texts: pa.Array) -> list[pa.Array]:
            tokens, first, sets = shingle_sets(texts, words)
            place = sets % np.uint64(MARKS)
            maybe = np.flatnonzero(marks.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
            full = [None] * len(texts)
            for i in maybe:
                if sets[i] not in given:
                    given.add(sets[i])
                    full[i] = tokens[first[i]:first[i + 1]].view(np.int64)
            return [pa.array(np.diff(first)), pa.array(sets.view(np.int64)), pa.array(full, pa.list_(pa.int64()))]

        return run

    read = saved(annotate(docs, text, [doc_id], measure, "n_shingles bigint, set bigint, tokens array<bigint>").select(
        F.col(f"kept.{doc_id}").alias("doc_id"), "n_shingles", "set", "tokens"), "shingle-sets")
    sized, full = read.drop("tokens"), read.where("tokens IS NOT NULL").select("set", "tokens")
    groups = chosen.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = chosen.join(groups, "group").select("set", F.xxhash64("group", F.pmod("set", "blocks")).alias("block"))
    members = saved(full.join(placed, "set").dropDuplicates(["set"]), "set-blocks")
    offers = chosen.select("set", "need", F.explode("offers").alias("token"))
    links = saved(members.groupBy("block").applyInArrow(_link_block(percent), "set bigint, other bigint"), "block-links")
    label = classes(links)
    for all_sets in (False, True):
        more = saved(_cross_links(label, members, offers, all_sets, percent), "cross-links")
        if more.head(1):
            links = links.union(more)
            label = classes(links)
    named = sized.join(label, "set", "left").withColumn(
        "class", F.when(F.col("n_shingles") > 0, F.coalesce("class", "set")))
    least = named.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    return named.join(least.where("n > 1").drop("n"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Of documents that are connected by links, only the one with the smallest id; columns are unchanged.

    Rows are told apart by a number of their own, so ids may be null or repeated. A null id counts as the greatest, and of
    equal ids one row stays. Texts without words are linked with nothing and all stay.
    """
    number = "row number of similar documents"
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(number).alias("row"))
    found = similar_documents(rows.withColumn("key", key), "key", **options)
    gone = saved(found.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(number)), "similar-rows")
    return rows.join(gone, number, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
