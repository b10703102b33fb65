"""Streaming loads across deliveries and restarts, and laws of the picks and approximations."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from cohortkit.plans import criteria_requests as cr
from cohortkit.plans import summary_requests as sr
from conftest import rows_of_spark


def _deliveries(spark, sf, folder, parts):
    """Split the extract's diagnosis rows into delivery files (repeats and late rows included); return their paths."""
    dx = spark.read.parquet(f"{sf}/diagnosis.parquet")
    paths = []
    for i, p in enumerate(dx.randomSplit([1.0] * parts, seed=7)):
        out = f"{folder}/written-{i}"
        p.union(p.limit(5)).coalesce(1).write.parquet(out)
        part = [n for n in os.listdir(out) if n.startswith("part-")][0]
        paths.append(f"{out}/{part}")
    return dx, paths


def test_event_load_resumes_without_loss_or_doubles(spark, sf_mid):
    from cohortkit.streaming import refresh as rf
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    dx, files = _deliveries(spark, sf_mid, work, 4)
    target, ck = f"{work}/table", f"{work}/checkpoint"

    def run():
        q = rf.refresh_event_table(rf.event_stream(spark, landing, dx.schema, 1), "diagnosisid", target, ck)
        q.awaitTermination()
        got = spark.read.parquet(target)
        return got.count(), got.select("diagnosisid").distinct().count()

    for i in (0, 1):
        os.rename(files[i], f"{landing}/delivery-{i}.parquet")
    n1, d1 = run()
    assert n1 == d1
    for i in (2, 3):
        os.rename(files[i], f"{landing}/delivery-{i}.parquet")
    n2, d2 = run()
    assert n2 == d2 == dx.select("diagnosisid").distinct().count() and n2 >= n1
    assert run() == (n2, d2)


def test_random_pick_is_stable_and_a_real_row(spark, sf_mid):
    a = rows_of_spark(cr.criterion_random_event(spark, sf_mid))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of_spark(cr.criterion_random_event(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    dx = spark.read.parquet(f"{sf_mid}/diagnosis.parquet")
    rows = (dx.where((F.col("dx") == "I10")).select("patid", "encounterid", "dx",
                                                     F.coalesce("dx_date", "admit_date").alias("d"))
            .where(F.col("d").between("2012-01-01", "2024-12-31")).distinct())
    valid = {tuple(r) for r in rows.collect()}
    assert all((p, e, x, d) in valid for p, e, x, d in [tuple(r) for r in
                                                        cr.criterion_random_event(spark, sf_mid).collect()])
    assert len(a) == rows.select("patid").distinct().count()
    other = rows_of_spark(cr.criterion_random_event(spark, sf_mid, seed=7))
    assert len(other) == len(a)


def test_more_steps_never_add_patients(spark, sf_mid):
    got = {r.step_number: r.num_pts for r in sr.attrition_counts(spark, sf_mid).collect()}
    assert got[1] >= got[2] >= got[3]


def test_span_keeps_every_interior_patient(spark, sf_mid):
    interior = {r.patid for r in cr.filter_separation_interior(spark, sf_mid).select("patid").collect()}
    span = {r.patid for r in cr.filter_separation_span(spark, sf_mid).collect()}
    assert interior <= span


def test_approximate_distinct_patients_within_bounds(spark, sf_mid):
    est = {(r.dx, r.year): (r.n_rows, r.n_patients_est) for r in sr.approx_patients_per_code(spark, sf_mid).collect()}
    dx = spark.read.parquet(f"{sf_mid}/diagnosis.parquet")
    d = F.coalesce("dx_date", "admit_date")
    exact = (dx.where(F.col("dx").isNotNull() & d.isNotNull()).groupBy("dx", F.year(d).alias("year"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patid").alias("p")).collect())
    assert len(exact) == len(est)
    for r in exact:
        n_rows, p_est = est[(r.dx, r.year)]
        assert n_rows == r.n
        assert abs(p_est - r.p) <= (2 if r.p < 40 else 0.05 * r.p)


def test_approximate_quantiles_are_values_near_rank(spark, sf_mid):
    approx = {r.lab_loinc: r for r in sr.approx_lab_quantiles(spark, sf_mid).collect()}
    labs = (spark.read.parquet(f"{sf_mid}/lab_result_cm.parquet").dropDuplicates(["lab_result_cm_id"])
            .where(F.col("lab_loinc").isNotNull() & F.col("result_num").isNotNull()))
    groups = labs.groupBy("lab_loinc").agg(F.sort_array(F.collect_list("result_num")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        vals, r = g.v, approx[g.lab_loinc]
        n = len(vals)
        assert r.n == n and r.q25 <= r.median <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            rank = max(1, math.ceil(p * n))
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = vals[max(0, rank - 1 - slack)], vals[min(n - 1, rank - 1 + slack)]
            assert q in vals and lo <= q <= hi
