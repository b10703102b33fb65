"""Session settings the jobs rely on at scale."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Adaptive execution re-plans joins from measured sizes (broadcasting small sides, splitting
# skewed patient partitions) and coalesces small shuffle partitions; UTC keeps dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Target size of one shuffle partition: large enough to keep task overhead small, small enough to sort
# and aggregate in executor memory with room to spill.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files under ``folder``, from their listing; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.agg(F.sum("length")).first()[0] or 0


def size_shuffles(spark: SparkSession, input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Set the initial shuffle partitions from the size of the data a job shuffles; returns the number.

    Adaptive execution then coalesces partitions towards the same advisory
    size, so the setting is an upper bound that keeps partitions small enough
    for executor memory at the largest scale.
    """
    partitions = max(1, math.ceil(input_bytes / target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return partitions
