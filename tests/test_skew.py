"""A patient holding a third of the rows: adaptive execution splits it, and results do not change.

All rows here are made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from cohortkit.operators import covariates as cov
from conftest import rows_of_spark

SKEW_CONF = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.enabled": "true",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_hot_patient_join_is_split_and_correct(spark):
    facts = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("patid"),
        F.col("id").cast("string").alias("encounterid"))
    demo = spark.range(997).select(F.col("id").cast("string").alias("patid"), F.lit("site_a").alias("site"),
                                   F.lit(dt.date(2000, 1, 1)).alias("birth_date"))
    demo = demo.unionByName(spark.createDataFrame([("hot", "site_b", dt.date(1990, 1, 1))],
                                                   "patid string, site string, birth_date date"))
    expected = rows_of_spark(cov.add_site(facts, demo))
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        joined = cov.add_site(facts, demo)
        got = rows_of_spark(joined)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected and len(got) == 30000
    assert "isFinalPlan=true" in out.getvalue() and "skew=true" in out.getvalue()


def test_gaps_of_a_patient_spread_over_many_ranges(spark):
    """One patient holds nearly all visits, so gaps cross the borders of ranges; null dates and patients come first."""
    import datetime as dt

    from cohortkit.operators.sequences import days_since_prior
    day = dt.date(2020, 1, 1)
    rows = [("hot", day + dt.timedelta(days=i * i % 997), i) for i in range(600)]
    rows += [("a", day, 1), ("a", None, 2), ("z", day, 1), ("z", day, 2), (None, day, 1), (None, day, 2)]
    got = days_since_prior(spark.createDataFrame(rows, "patid string, d date, visit int"), "patid", "d", "visit")
    order = sorted(rows, key=lambda r: (r[0] or "", r[1] or dt.date.min, r[2]))
    want = {}
    for before, row in zip([(None, None, 0), *order], order):
        same = row[0] is not None and before[0] == row[0] and row[1] and before[1]
        want[row] = (row[1] - before[1]).days if same else None
    assert {(r.patid, r.d, r.visit): r.days_since_prior for r in got.collect()} == want
