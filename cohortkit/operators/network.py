"""Summaries that data holders share instead of patient-level rows, and what a network learns from them.

Medians of sites can't be pooled, and counts of patients can't be added where patients visit several places. Sketches can
be merged instead: a quantile sketch (KLL) answers any quantile of all merged values within a fixed rank error, and a
theta sketch estimates the patients of unions and intersections. The size of either is fixed by its parameter, not by the
number of rows behind it, and both are built with partial aggregation, so a holder with a third of all rows is no hot spot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size parameter of quantile sketches: the rank error is below 0.5 % in 99 of 100 cases.
QUANTILE_SIZE = 1000
#: Base-2 logarithm of the hashes that a patient sketch keeps; its relative standard error is 0.8 %, and 0 up to that number.
PATIENT_LOG_SIZE = 14
PAIR_BLOCKS = 8


def quantile_summaries(rows: DataFrame, holder: str, key: str, value: str, size: int = QUANTILE_SIZE) -> DataFrame:
    """Per holder and key: the number of values and their quantile sketch; null and undefined values don't count."""
    values = rows.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    return values.groupBy(holder, key).agg(F.count(F.lit(1)).alias("n"),
                                           F.kll_sketch_agg_double(F.col(value).cast("double"), size).alias("sketch"))


def pooled_quantiles(summaries: DataFrame, holder: str, key: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per key, from ``quantile_summaries`` alone: holders with values, number of values and each quantile, a value that occurs."""
    pooled = summaries.groupBy(key).agg(F.count_distinct(holder).alias("n_sites"), F.sum("n").alias("n"),
                                        F.kll_merge_agg_double("sketch").alias("sketch"))
    return pooled.select(key, "n_sites", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
                                                for name, q in quantiles.items()])


def patient_summaries(rows: DataFrame, holder: str, patient: str = "patid", secret: str = "",
                      log_size: int = PATIENT_LOG_SIZE) -> DataFrame:
    """Per holder, a theta sketch of its distinct patients; rows without a holder or patient don't count.

    Sketches hold hashes. A ``secret`` that the holders share goes into each hash, so that outsiders can't test whether a
    known id is among them. A last union trims each sketch to its size, which makes it independent of the rows' order.
    """
    hashed = rows.where(F.col(holder).isNotNull() & F.col(patient).isNotNull()).select(
        holder, F.sha2(F.concat(F.lit(secret), F.col(patient)), 256).alias("_patient"))
    sketches = hashed.groupBy(holder).agg(F.theta_sketch_agg("_patient", log_size).alias("sketch"))
    return sketches.select(holder, F.theta_union("sketch", "sketch", log_size).alias("sketch"))


def patient_overlap(summaries: DataFrame, holder: str, log_size: int = PATIENT_LOG_SIZE) -> DataFrame:
    """For each two holders, ``<holder>_a`` before ``<holder>_b``: estimated patients of each, of either and of both.

    All pairs are wanted, so holders are dealt into blocks, and each pair of blocks is joined by its number in a task of
    its own.
    """
    block = F.pmod(F.xxhash64(holder), F.lit(PAIR_BLOCKS)).cast("int")
    every = F.sequence(F.lit(0), F.lit(PAIR_BLOCKS - 1))
    count = lambda sketch: F.round(F.theta_sketch_estimate(sketch)).cast("long")
    a = summaries.select(F.col(holder).alias("a"), F.col("sketch").alias("sketch_a"), count("sketch").alias("n_a"),
                         block.alias("block_a"), F.explode(every).alias("block_b"))
    b = summaries.select(F.col(holder).alias("b"), F.col("sketch").alias("sketch_b"), count("sketch").alias("n_b"),
                         F.explode(every).alias("block_a"), block.alias("block_b"))
    return a.join(b, ["block_a", "block_b"]).where("a < b").select(
        F.col("a").alias(f"{holder}_a"), F.col("b").alias(f"{holder}_b"), "n_a", "n_b",
        count(F.theta_union("sketch_a", "sketch_b", log_size)).alias("n_either"),
        count(F.theta_intersection("sketch_a", "sketch_b")).alias("n_both"))


def patients_and_events_by_site(matched: DataFrame, demographic: DataFrame, sets: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (codeset, domain) of ``sets`` and site: patients with matched events and those events, zeros included.

    ``matched`` has codeset, domain and patid, one row for each event. Patients whom ``demographic`` lacks don't count.
    """
    patients = matched.groupBy("codeset", "domain", "patid").agg(F.count(F.lit(1)).alias("events"))
    found = patients.join(demographic.select("patid", "site"), "patid").groupBy("codeset", "domain", "site").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("events").alias("n_events"))
    grid = demographic.select("site").distinct().select("site", F.inline(F.array(*[
        F.struct(F.lit(name).alias("codeset"), F.lit(domain).alias("domain")) for name, domain in sets])))
    return grid.join(found, ["codeset", "domain", "site"], "left").select(
        "codeset", "domain", "site", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_patients", "n_events")])
