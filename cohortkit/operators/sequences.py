"""Orderings: sequence numbers within a patient, gaps between visits, global positions and equal-count bands.

Global positions avoid a window without a partition key, which would pull
the whole table into one task: the table is range-partitioned and sorted, each
partition counts its rows, and a tiny table of cumulative offsets (one row per
partition) is broadcast back.

Per-patient orderings are built on global positions too, instead of a window
partitioned by patient, because one catch-all patient may hold a large share
of a table: range partitioning splits even that patient over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.results import materialize


def sequence_within_patient(df: DataFrame, patient: str, date: str, tie: str, name: str = "seq") -> DataFrame:
    """Add ``name`` = 1 + number of the patient's rows ordered before this one by (date, tie).

    Rows get global positions in (patient, date, tie) order; a patient's
    sequence number is the distance from the patient's first position, which
    is a per-patient ``min`` (combined map-side). No window holds a patient's
    rows, so a patient with a third of the table is still spread over many
    tasks. ``tie`` must make the order total within a patient.
    """
    order = [F.col(patient).asc(), F.col(date).asc(), F.col(tie).asc()]
    positioned = global_positions(df, order, "_pos")
    firsts = positioned.groupBy(patient).agg(F.min("_pos").alias("_first"))
    return (positioned.join(firsts, patient)
            .withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first"))


def days_since_prior(df: DataFrame, patient: str, date: str, tie: str, name: str = "days_since_prior") -> DataFrame:
    """Add ``name`` = days from the patient's previous row (ordered by date, tie) to this one; null for the first.

    The table is cut into ranges in (patient, date, tie) order, and each row
    looks at the one before it in its range. The first row of a range takes the
    last row of the range before: one row for each range is handed on. So a
    patient of any size is spread over tasks, and rows are never joined to rows.
    """
    order = [F.col(patient), F.col(date), F.col(tie)]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    last = ranged.groupBy("_part").agg(F.max(F.struct(*order)).alias("_last"))
    handed = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_last"))
    before = F.lag(F.struct(*order)).over(Window.partitionBy("_part").orderBy(*order))
    known = (ranged.withColumn("_before", before).join(F.broadcast(handed), "_part")
             .withColumn("_before", F.coalesce("_before", "_last")))
    gap = F.when(F.col("_before")[patient] == F.col(patient), F.datediff(F.col(date), F.col("_before")[date]))
    return known.withColumn(name, gap.cast("int")).drop("_part", "_before", "_last")


def global_positions(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None,
                     total_name: str | None = None) -> DataFrame:
    """Add a 1-based position in a total ``order`` over the whole table without a single-task window.

    The ranged, sorted table is written once through a reliable checkpoint so
    that partition contents are fixed while offsets are computed; positions
    are then ``offset of the partition + index within it``. With
    ``total_name``, the table's row count is added as well.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(Window.partitionBy()).alias("_total"))
    index_in_part = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + index_in_part + 1).cast("long"))
            .withColumnRenamed("_total", total_name or "_total")
            .drop("_part", "_mid", "_offset", *([] if total_name else ["_total"])))


def equal_count_bands(df: DataFrame, order: list[Column], bands: int, name: str = "band") -> DataFrame:
    """Split rows, in a total ``order``, into ``bands`` consecutive groups whose sizes differ by at most one.

    Larger bands come first, as SQL ``ntile`` does; computed from global
    positions and the row count, so no single task sees the whole table.
    """
    if bands < 1:
        raise ValueError("bands must be >= 1")
    positioned = global_positions(df, order, "_pos", total_name="_total")
    q = F.floor(F.col("_total") / bands)
    rem = F.col("_total") - q * bands
    big = rem * (q + 1)
    pos = F.col("_pos")
    band = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((pos - big - 1) / q) + 1)
    return positioned.withColumn(name, band.cast("int")).drop("_pos", "_total")


def latest_before(events: DataFrame, anchors: DataFrame, key: str, event_order: list[str], anchor_date: str) -> DataFrame:
    """The distinct (``key``, ``anchor_date``) of ``anchors`` that have an event on or before that date, with the last one.

    ``event_order`` names the event's date and then the columns that decide between events of one date; the last in this
    order wins. The event comes as the struct ``event`` of all its columns.

    Events and anchors are sorted together, and each task goes through its range once, carrying the last event along, so
    events are never joined to anchors and a key with very many events is spread over tasks. Where a range ends, its last
    event is handed on: one row for each task, which the anchors at the start of later ranges look up.
    """
    date, *ties = event_order
    order = [F.col(c) for c in ("k", "d", "is_anchor", *[f"t{i}" for i in range(len(ties))])]
    known = events.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(
        F.col(key).alias("k"), F.col(date).alias("d"), F.lit(False).alias("is_anchor"),
        *[F.col(c).alias(f"t{i}") for i, c in enumerate(ties)], F.struct("*").alias("event"))
    asked = anchors.where(F.col(key).isNotNull() & F.col(anchor_date).isNotNull()).select(
        F.col(key).alias("k"), F.col(anchor_date).alias("d"), F.lit(True).alias("is_anchor")).distinct()
    ranged = known.unionByName(asked, allowMissingColumns=True).repartitionByRange(*order).sortWithinPartitions(*order)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if not table.num_rows:
                continue
            is_anchor = table["is_anchor"].to_numpy()
            keys = table["k"].combine_chunks().dictionary_encode().indices.to_numpy()
            last = np.maximum.accumulate(np.where(is_anchor, -1, np.arange(len(is_anchor))))
            found = (last >= 0) & (keys[last] == keys)
            rows = np.flatnonzero(is_anchor)
            batch = table.to_batches()[0]
            yield answer(batch.take(pa.array(rows)), batch["event"].take(pa.array(last[rows], mask=~found[rows])), part)
            if last[-1] >= 0:
                held = batch.slice(last[-1], 1)
        if held is not None:
            yield answer(held, held["event"], part)

    def answer(rows: pa.RecordBatch, event: pa.Array, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["k"], rows["d"], rows["is_anchor"], event, pa.array(np.full(len(event), part))],
                                          ["k", "d", "is_anchor", "event", "part"])

    fields = {f.name: f for f in ranged.schema}
    schema = T.StructType([*[fields[c] for c in ("k", "d", "is_anchor", "event")], T.StructField("part", T.LongType())])
    passed = materialize(ranged.select("k", "d", "is_anchor", "event").mapInArrow(carry, schema))
    handed = passed.where("NOT is_anchor").select("k", F.col("part").alias("from"), F.col("event").alias("handed"))
    answers = passed.where("is_anchor")
    open_ends = (answers.where("event IS NULL").join(F.broadcast(handed), "k").where(F.col("from") < F.col("part"))
                 .groupBy("k", "d").agg(F.max_by("handed", "from").alias("event")))
    settled = answers.where("event IS NOT NULL").select("k", "d", "event")
    return settled.unionByName(open_ends).select(F.col("k").alias(key), F.col("d").alias(anchor_date), "event")
