"""Exact quantiles per group without holding any group in one task.

Spark's ``percentile`` merges every distinct value of a group in one task,
which fails when one group (one lab test, say) holds a large share of a table
with many distinct values. Here the distinct values of every group, with
their multiplicities, are range-partitioned by (group, value), so a large
group is spread over many partitions in order. Each partition counts its
share of each group, a small table of per-partition offsets gives every
value its rank range, and the values at the ranks a quantile needs are
picked with joins keyed by (partition, group), so even the largest group's
values never meet in one task. Quantiles interpolate linearly between order
statistics at position 1 + p (n - 1), as R's default and Spark's
``percentile`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.results import materialize


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and one column per entry of ``probs`` (name -> p)."""
    spark = df.sparkSession
    keys = list(keys)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    hist = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = materialize(hist.repartitionByRange(nparts, *keys, "_v").withColumn("_part", F.spark_partition_id()))

    per_part = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_part.select("_part", *keys, "_pc", F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
                              F.sum("_pc").over(whole).alias("_n"))

    names = list(probs)
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(probs[name])).alias("_p"))
                                 for i, name in enumerate(names)]))
    totals = offsets.select(*keys, "_n").distinct()
    targets = (totals.select(*keys, "_n", wanted.alias("_t")).select(*keys, "_n", "_t._i", "_t._p")
               .withColumn("_h", F.lit(1.0) + F.col("_p") * (F.col("_n") - 1))
               .withColumn("_frac", F.col("_h") - F.floor("_h"))
               .select(*keys, "_n", "_i", "_frac",
                       F.explode(F.array(F.floor("_h").cast("long"), F.ceil("_h").cast("long"))).alias("_r"))
               .distinct())
    located = targets.join(offsets.drop("_n"), keys).where(
        (F.col("_r") > F.col("_off")) & (F.col("_r") <= F.col("_off") + F.col("_pc")))

    running = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("_cum", F.sum("_c").over(running))
    hits = ranked.join(located.select("_part", *keys, "_i", "_frac", "_r", "_off"), ["_part", *keys]).where(
        (F.col("_r") > F.col("_off") + F.col("_cum") - F.col("_c")) & (F.col("_r") <= F.col("_off") + F.col("_cum")))
    picked = hits.groupBy(*keys, "_i").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                           F.first("_frac").alias("_frac"))
    q = (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    wide = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, q)).alias(name) for i, name in enumerate(names)])
    return totals.select(*keys, F.col("_n").alias("n")).join(wide, keys, "left")
