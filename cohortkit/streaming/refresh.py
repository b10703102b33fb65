"""Incremental loads of event rows as a site delivers them, with Structured Streaming.

Deliveries land as files in a folder; each micro-batch picks up new files.
Progress lives in a checkpoint folder, so a stopped load resumes where it left
off without losing or doubling rows.

- ``refresh_event_table`` keeps one row per event id: each micro-batch inserts
  the ids that the target does not hold yet, so repeats change nothing and late
  rows are inserted like any other. The target alone decides, so a batch that
  runs again, or a load that starts over with a new checkpoint folder, neither
  doubles nor loses rows. The target is partitioned by a hash of the id, and a
  batch looks only into the partitions that its own ids fall into. One load may
  write to a target at a time.
- ``refresh_first_events`` keeps each patient's earliest qualifying event: each
  micro-batch is merged with the current version of the cohort into the next
  one, so readers open one version, however many batches came before. The
  target alone holds what is known, and no streaming state grows beside it.

Both take the stream's source and target folders from the caller; a
cluster should name folders on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.repeats import drop_repeats
from cohortkit.sources.results import read_if_present

def event_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                 fmt: str = "parquet", bytes_per_batch: str | None = None) -> DataFrame:
    """Rows of the files under ``path`` (a folder or a glob of files) as a stream, oldest files first.

    A batch takes all new files, unless it is bounded by their number or size (``"500g"``).
    """
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(path)


#: Partition column of an event table: the hash of the row's key, modulo the number of buckets.
KEY_BUCKET = "key_bucket"


def refresh_event_table(stream: DataFrame, key: str, target: str, checkpoint: str, available_now: bool = True,
                        buckets: int = 64):
    """Insert rows whose ``key`` is not in the Parquet table at ``target`` yet; a null key counts as one more key.

    All loads into a target must give the same number of ``buckets``, by which the table is partitioned.
    Returns the started query; with ``available_now`` it processes every file
    present and stops.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    schema = T.StructType([*stream.schema.fields, T.StructField(KEY_BUCKET, T.IntegerType())])

    def insert(batch: DataFrame, batch_id: int) -> None:
        rows = drop_repeats(batch, [key]).withColumn(KEY_BUCKET, bucket)
        held = read_if_present(batch.sparkSession.read.schema(schema), "parquet", target)
        if held is not None:
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            held = held.where(F.col(KEY_BUCKET).isin(touched)).select(F.col(key).alias("_held"))
            rows = rows.join(held, F.col(key).eqNullSafe(F.col("_held")), "left_anti")
        rows.hint("rebalance", KEY_BUCKET).write.mode("append").partitionBy(KEY_BUCKET).parquet(target)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(insert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def first_event_key(date: Column, ties: list[Column], payload: list[tuple[str, Column]]) -> Column:
    """Ordering struct whose minimum is the earliest event, ties broken by ``ties``; carries ``payload``.

    Nulls sort last in the date and in every tie.
    """
    tie_fields = [f for i, t in enumerate(ties) for f in (t.isNull().alias(f"k_null{i}"), t.alias(f"k_tie{i}"))]
    return F.struct(date.isNull().alias("k_null"), date.alias("k_date"), *tie_fields,
                    *[c.alias(name) for name, c in payload])


def refresh_first_events(events: DataFrame, key: Column, target: str, checkpoint: str,
                         available_now: bool = True):
    """Maintain each patient's earliest event (``key`` an ordering struct) in the versioned cohort at ``target``.

    Each batch is merged with the current version by patient and written as the
    next one; a row of ``versions`` then points to it. A batch that runs again
    changes nothing, as an earliest event stays the earliest. Superseded
    versions are left to the retention rules of the folder's owner.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes, held = batch.select("patid", key.alias("_event")), _current_version(batch.sparkSession, target)
        rows = changes if held is None else changes.unionByName(held)
        name = uuid.uuid4().hex
        rows.groupBy("patid").agg(F.min("_event").alias("_event")).write.parquet(f"{target}/cohort-{name}")
        number = 1 + max((r.number for r in _versions(batch.sparkSession, target)), default=0)
        batch.sparkSession.createDataFrame([(number, name)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{target}/versions")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


VERSIONS = "number long, name string"


def _versions(spark: SparkSession, target: str) -> list[Row]:
    """The newest entry of the versions' list; none before the first batch."""
    found = read_if_present(spark.read.schema(VERSIONS), "parquet", f"{target}/versions")
    return [] if found is None else found.orderBy(F.desc("number")).limit(1).collect()


def _current_version(spark: SparkSession, target: str) -> DataFrame | None:
    newest = _versions(spark, target)
    return spark.read.parquet(f"{target}/cohort-{newest[0].name}") if newest else None


def read_first_events(spark: SparkSession, target: str) -> DataFrame:
    """The cohort's current version: each patient's earliest event. Other versions aren't read."""
    current = _current_version(spark, target)
    if current is None:
        raise ValueError(f"no version of the cohort has been written to {target}")
    return current
