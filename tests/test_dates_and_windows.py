"""Last events before a date, windows over the calendar and criteria on one table, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.criteria import RelativeBound, join_relative_window
from cohortkit.operators.sequences import latest_before
from cohortkit.plans import criteria_requests as cr

START = dt.date(2019, 12, 1)
EVENTS = "patid string, day date, id long, value double"


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(8)
    rows = [("hot", rng.randrange(60), k, float(k)) for k in range(1200)]
    rows += [(f"p{rng.randrange(90)}", rng.randrange(400), k, float(k)) for k in range(2000, 3800)]
    return rows + rows[:40] + [("hot", None, 1, 1.0), (None, 3, 2, 1.0), ("only", 5, 3, 1.0)]


@pytest.mark.parametrize("partitions", ["2", "31"])
def test_last_event_before_each_date(spark, events, partitions):
    rng = random.Random(9)
    asked = [("hot", n) for n in range(-2, 900, 40)] + [(f"p{rng.randrange(95)}", rng.randrange(-5, 500)) for _ in range(400)]
    asked += [asked[0], ("hot", None), (None, 5), ("only", 4), ("only", 5), ("unknown", 9)]
    want = {}
    for p, n in asked:
        known = [(d, i, v) for q, d, i, v in events if None not in (p, n, d) and q == p and d <= n]
        if known:
            want[p, day(n)] = max(known)[1:]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = latest_before(spark.createDataFrame([(p, day(d), i, v) for p, d, i, v in events], EVENTS),
                              spark.createDataFrame([(p, day(n)) for p, n in asked], "patid string, asked date"), "patid", ["day", "id"], "asked").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(want)
    assert {(r.patid, r.asked): (r.event.id, r.event.value) for r in found} == want


@pytest.mark.parametrize("low, high", [("a", "b"), ("a", None), (None, "b")])
def test_relative_windows(spark, events, low, high):
    rng = random.Random(10)
    windows = [(f"p{rng.randrange(60)}", n, n + rng.choice([-3, 0, 1, 59, 60, 61, 200])) for n in (rng.randrange(-4000, 500) for _ in range(150))]
    windows += [("hot", n, n + 2) for n in range(0, 60, 7) for _ in range(3)] + [("p1", None, 5), ("p2", 5, None), (None, 1, 9)]
    inside = lambda p, d: p and d is not None and any(
        q == p and (not low or a is not None and a + 1 <= d) and (not high or b is not None and d <= b) for q, a, b in windows)
    rows = spark.createDataFrame([(p, day(d), i, v) for p, d, i, v in events], EVENTS).withColumnRenamed("day", "event_date")
    cohort = spark.createDataFrame([(p, day(a), day(b)) for p, a, b in windows], "patid string, a date, b date")
    found = join_relative_window(rows, cohort, low and RelativeBound("a", 1), high and RelativeBound("b"))
    assert sorted((r.patid, r.event_date, r.id) for r in found.collect()) == sorted((p, day(d), i) for p, d, i, _ in events if inside(p, d))


def test_a_patient_with_many_windows_meets_one_number_for_each_row(spark):
    windows = spark.range(10_000).select(F.lit("p").alias("patid"), F.date_add(F.lit(START), (F.col("id") % 900).cast("int")).alias("a"))
    rows = spark.createDataFrame([("p", day(5), k, 1.0) for k in range(50)], EVENTS).withColumnRenamed("day", "event_date")
    found = join_relative_window(rows, windows, RelativeBound("a"), RelativeBound("a", 30))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 50 and "bit_or" in plan and "_lo#" not in plan.split("LeftSemi", 1)[1].splitlines()[0]


def test_two_criteria_on_one_table_read_it_once(spark, sf_small):
    plan = cr.criterion_relative_window(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
