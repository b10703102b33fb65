"""Removing repeated rows without shuffling whole tables.

Only the keys are counted in a shuffle. A broadcast bitmap of bounded size
marks the hashes of keys that occur more than once, and only rows that it marks
(repeats, and a few that look like them) are shuffled whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has a row for each value of a hash's upper 19 bits, with 64 bits for its lower 6.
# However many keys repeat, it has at most 2^19 rows and can be broadcast.
HASH_GROUP, HASH_BIT = "shiftrightunsigned(_hash, 45)", "CAST(_hash & 63 AS INT)"


def drop_repeats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each value of ``keys``, as ``dropDuplicates`` gives; nulls are equal.

    Meant for tables in which few keys repeat. ``rows`` is read up to three
    times: for its keys, for rows that stay as they are, and for repeats.
    """
    # A fixed number of partitions: adaptive execution would merge such narrow ones until a task counts too many keys.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = rows.select(*keys).repartition(parts, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.xxhash64(*keys).alias("_hash"))
    marks = repeated.groupBy(F.expr(HASH_GROUP).alias("_group")).agg(F.expr(f"bit_or(shiftleft(1L, {HASH_BIT}))").alias("_marks"))
    hashed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_group", F.expr(HASH_GROUP))
    looked_up = hashed.join(F.broadcast(marks), "_group", "left")
    is_marked = F.expr(f"coalesce(getbit(_marks, {HASH_BIT}) = 1, false)")
    single, marked = (looked_up.where(kept).select(*rows.columns) for kept in (~is_marked, is_marked))
    return single.unionByName(marked.dropDuplicates(list(keys)))
