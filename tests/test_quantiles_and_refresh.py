"""Distributed exact quantiles against Spark's percentile, and the first-event cohort across late deliveries.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from cohortkit.operators.quantiles import exact_quantiles
from cohortkit.streaming import refresh as rf


def test_exact_quantiles_match_percentile_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 300))) for _ in range(3000)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 10.0), ("four", 1.0), ("four", 2.0), ("four", 3.0), ("four", 10.0),
             ("ties", 5.0), ("ties", 5.0), ("ties", 5.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"q10": 0.1, "q25": 0.25, "median": 0.5, "q75": 0.75, "q99": 0.99}
    got = {r.g: r.asDict() for r in exact_quantiles(df, ["g"], "x", probs, partitions=5).collect()}
    want = df.groupBy("g").agg(F.count("x").alias("n"),
                               *[F.percentile("x", p).alias(name) for name, p in probs.items()]).collect()
    assert len(got) == len(want)
    for r in want:
        for name in ["n", *probs]:
            assert abs(got[r.g][name] - r[name]) < 1e-9, (r.g, name)


EVENT_SCHEMA = ("patid string, encounterid string, dx string, dx_type string, enc_type string, admit_date date, "
                "dx_date date")


def test_first_event_cohort_takes_late_earlier_rows(spark):
    work = tempfile.mkdtemp(prefix="refresh-test-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    first = [("p1", "e2", "I10", "10", "AV", dt.date(2020, 5, 1), None),
             ("p2", "e5", "E11", "10", "ED", dt.date(2021, 1, 1), dt.date(2021, 1, 2))]
    late = [("p1", "e1", "I10", "10", "AV", dt.date(2019, 1, 1), None),
            ("p2", "e6", "E11", "10", "ED", dt.date(2022, 1, 1), None),
            ("p1", "e1", "I10", "10", "AV", dt.date(2019, 1, 1), None)]

    def deliver(rows, i):
        out = f"{work}/written-{i}"
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(out)
        part = [n for n in os.listdir(out) if n.startswith("part-")][0]
        os.rename(f"{out}/{part}", f"{landing}/delivery-{i}.parquet")

    date = F.coalesce("dx_date", "admit_date")
    key = rf.first_event_key(date, [F.col("encounterid"), F.col("dx")],
                             [("encounterid", F.col("encounterid")), ("d", date)])
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema

    def run():
        q = rf.refresh_first_events(rf.event_stream(spark, landing, schema, 1), key, f"{work}/cohort",
                                    f"{work}/checkpoint")
        q.awaitTermination()
        return {r.patid: (r["_event"]["encounterid"], r["_event"]["d"])
                for r in rf.read_first_events(spark, f"{work}/cohort").collect()}

    deliver(first, 0)
    assert run() == {"p1": ("e2", dt.date(2020, 5, 1)), "p2": ("e5", dt.date(2021, 1, 2))}
    deliver(late, 1)
    assert run() == {"p1": ("e1", dt.date(2019, 1, 1)), "p2": ("e5", dt.date(2021, 1, 2))}
    assert run() == {"p1": ("e1", dt.date(2019, 1, 1)), "p2": ("e5", dt.date(2021, 1, 2))}
    files = rf.read_first_events(spark, f"{work}/cohort").inputFiles()
    assert len({f.rsplit("/", 2)[-2] for f in files}) == 1
    restarted = rf.refresh_first_events(rf.event_stream(spark, landing, schema, 1), key, f"{work}/cohort", f"{work}/other-checkpoint")
    restarted.awaitTermination()
    assert run() == {"p1": ("e1", dt.date(2019, 1, 1)), "p2": ("e5", dt.date(2021, 1, 2))}
