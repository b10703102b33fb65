"""Summary tables: level counts, statistics, 'Table 1', pooling across sites, masking and attrition.

Summaries are aggregates written as long tables ``(block, variable,
Characteristics, var_type, value)``. Categorical variables are counted in one
pass: each row is exploded into one (block, level) pair per variable and the
pairs are counted with map-side partial aggregation, instead of one query per
variable. Quantiles interpolate linearly between order statistics, as R's
default does. Summaries of measurements (lab results) use the distributed
exact method of ``cohortkit.operators.quantiles``, which never holds a group
in one task; Table 1 covariates (ages, counts), whose distinct values are
few, use Spark's ``percentile``; ``percentile_approx`` is offered for
approximate answers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.quantiles import exact_quantiles

CONTINUOUS_STATISTICS = ["mean", "sd", "median", "quantile_25", "quantile_75"]
SMALL_CELL_LIMIT = 11
SMALL_CELL_VALUE = 10


def categorical_counts(df: DataFrame, columns: Sequence[str], value_type: str = "long") -> DataFrame:
    """Row counts per stored level of each column, null counted as its own level ``<block>_NA``."""
    if not columns:
        raise ValueError("give at least one categorical column")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("block"), F.col(c).cast("string").alias("level"))
                                for c in columns])).alias("_p")
    counts = df.select(pairs).select("_p.block", "_p.level").groupBy("block", "level").count()
    return counts.select(
        "block",
        F.concat(F.col("block"), F.lit("_"), F.coalesce(F.col("level"), F.lit("NA"))).alias("variable"),
        F.col("level").alias("Characteristics"), F.lit("cat").alias("var_type"),
        F.col("count").cast(value_type).alias("value"))


def continuous_statistics(values: Column) -> list[Column]:
    """Mean, sample SD, median and quartiles of a numeric column (nulls ignored), as aggregate columns."""
    q = F.percentile(values, F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    return [F.avg(values).alias("mean"), F.stddev_samp(values).alias("sd"), q[0].alias("median"),
            q[1].alias("quantile_25"), q[2].alias("quantile_75")]


def continuous_summary(df: DataFrame, column: str, distributed: bool = True) -> DataFrame:
    """One row per statistic (mean, sd, median, quantile_25, quantile_75) with its value.

    ``distributed`` computes the quantiles without holding the column's
    distinct values in one task; otherwise Spark's ``percentile`` is used.
    """
    v = F.col(column).cast("double")
    if distributed:
        moments = df.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
        quantiles = exact_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], column,
                                    {"median": 0.5, "quantile_25": 0.25, "quantile_75": 0.75})
        stats = moments.withColumn("_all", F.lit(1)).join(quantiles.drop("n"), "_all", "left")
    else:
        stats = df.agg(*continuous_statistics(v))
    return stats.select(F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value"))
                                            for s in CONTINUOUS_STATISTICS])).alias("_s")).select("_s.*")


def table_one(df: DataFrame, categorical: Sequence[str] = (), continuous: Sequence[str] = ()) -> DataFrame:
    """Long-form 'Table 1': categorical level counts, continuous statistics and a total row count.

    Variables absent from ``df`` are skipped; giving none that exist is an error.
    """
    cats = [c for c in categorical if c in df.columns]
    conts = [c for c in continuous if c in df.columns]
    if not cats and not conts:
        raise ValueError("table_one needs at least one variable present in the cohort")
    parts = []
    if cats:
        parts.append(categorical_counts(df, cats, "double"))
    for c in conts:
        stats = continuous_summary(df, c, distributed=False)
        parts.append(stats.select(F.lit(c).alias("block"),
                                  F.concat(F.lit(c + "_"), F.col("statistic")).alias("variable"),
                                  F.col("statistic").alias("Characteristics"), F.lit("cont").alias("var_type"),
                                  F.col("value").cast("double").alias("value")))
    parts.append(df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("Total").alias("block"), F.lit("Total").alias("variable"), F.lit("Total").alias("Characteristics"),
        F.lit("Total").alias("var_type"), "value"))
    return reduce(DataFrame.unionByName, parts)


def grouped_quantiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: n, exact q25, median, q75 (linear interpolation) and mean of a numeric column."""
    means = df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias("mean"))
    quantiles = exact_quantiles(df, [key], value, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return quantiles.join(means, key, "left").select(key, "n", "q25", "median", "q75", "mean")


def approx_grouped_quantiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n and approximate quartiles; each quantile is an actual value within 1/accuracy of rank."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(key).agg(F.count(v).alias("n"), q.alias("_q"))
            .select(key, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75")))


def attach_group_statistics(df: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Add the group's mean and exact median of ``value`` to every row of the group.

    The statistics are aggregated per group and joined back, rather than
    computed by a window that would hold a whole group, possibly a third of
    the table, in one task; the median is the distributed exact one.
    """
    means = df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(f"{prefix}_mean"))
    medians = exact_quantiles(df, [key], value, {f"{prefix}_median": 0.5}).drop("n")
    return df.join(means, key, "left").join(medians, key, "left")


def mask_small(c: Column, limit: int = SMALL_CELL_LIMIT, replacement: int = SMALL_CELL_VALUE) -> Column:
    """Counts below ``limit`` become ``replacement``; zero and null stay as they are."""
    return F.when((c > 0) & (c < limit), F.lit(replacement).cast("long")).otherwise(c)


def block_percentage(value: Column, partition: Sequence[str], digits: int = 2) -> Column:
    """Share of ``value`` in its partition, in percent, rounded half to even; null on a zero total."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return F.bround(F.try_divide(value.cast("double") * 100.0, total.cast("double")), digits)


def pool_site_counts(site_counts: DataFrame, keys: Sequence[str], count: str = "n") -> DataFrame:
    """Sum site counts into network totals per key; also the number of sites with a positive count."""
    return site_counts.groupBy(*keys).agg(F.sum(count).cast("long").alias("pooled_count"),
                                          F.count(F.when(F.col(count) > 0, 1)).cast("long").alias("n_sites"))


ATTRITION_SCHEMA = T.StructType([T.StructField("step_number", T.IntegerType()),
                                 T.StructField("attrition_step", T.StringType())])


def attrition_counts(steps: Sequence[tuple[int, str, DataFrame]], group: str | None = None) -> DataFrame:
    """Distinct patients after each step, every step present even at zero.

    ``steps`` are (number, label, cohort). With ``group`` (a column of each
    cohort, such as site) counts are per group, and every group present at
    any step gets a row for every step. Groups are matched null-safely, so
    patients without a group are counted under null.
    """
    spark = steps[0][2].sparkSession
    keys = [group] if group else []
    tagged = reduce(DataFrame.unionByName, [
        c.select(*keys, "patid").distinct().withColumn("step_number", F.lit(n).cast("int")) for n, _, c in steps])
    counts = tagged.groupBy(*keys, "step_number").agg(F.count(F.lit(1)).cast("long").alias("num_pts"))
    labels = spark.createDataFrame([(n, label) for n, label, _ in steps], ATTRITION_SCHEMA)
    if not group:
        return (labels.join(counts, "step_number", "left")
                .select("step_number", "attrition_step", F.coalesce("num_pts", F.lit(0)).alias("num_pts")))
    every_step = F.explode(F.array(*[F.struct(F.lit(n).cast("int").alias("step_number"),
                                              F.lit(label).alias("attrition_step")) for n, label, _ in steps]))
    grid = counts.select(group).distinct().select(group, every_step.alias("_s")).select(group, "_s.*")
    g, c = grid.alias("_g"), counts.alias("_c")
    full = g.join(c, F.col(f"_g.{group}").eqNullSafe(F.col(f"_c.{group}"))
                  & (F.col("_g.step_number") == F.col("_c.step_number")), "left")
    return full.select(F.col(f"_g.{group}").alias(group), "_g.step_number", "_g.attrition_step",
                       F.coalesce("_c.num_pts", F.lit(0)).alias("num_pts"))


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double"))


def attrition_metrics(attrition: DataFrame, group: str) -> DataFrame:
    """Retention against the prior and the first step, per group; null at the first step or on a zero denominator."""
    w = Window.partitionBy(group).orderBy("step_number")
    n = F.col("num_pts")
    prior = F.lag(n).over(w)
    start = F.first(n).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (attrition.withColumn("_prior", prior).withColumn("_start", start)
            .withColumn("prop_retained_prior", _ratio(n, F.col("_prior")))
            .withColumn("ct_diff_prior", (F.col("_prior") - n).cast("long"))
            .withColumn("prop_diff_prior", _ratio(F.col("_prior") - n, F.col("_prior")))
            .withColumn("prop_retained_start",
                        F.when(F.col("_prior").isNotNull(), _ratio(n, F.col("_start"))))
            .drop("_prior", "_start"))
