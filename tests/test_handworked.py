"""Hand-worked boundary cases on small tables built here; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortkit.operators import covariates as cov
from cohortkit.operators import summary as sm
from cohortkit.operators.codesets import CodeSet
from cohortkit.operators.criteria import criterion_from_events, define_criteria
from cohortkit.operators.domains import PROCEDURES
from cohortkit.operators.events import unified_events
from cohortkit.operators.repeats import drop_repeats
from cohortkit.operators.validation import likely_repeats, repeated_rows, validate_extract
from cohortkit.sources.cdm import source_from_frames

D0 = dt.date(2020, 1, 1)
EVENT_SCHEMA = "patid string, encounterid string, code string, event_date date, enc_type string"


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


SEPARATION_CASES = [
    ([0, 0], 0, [], []),
    ([0, 40], 1, [0, 40], [0, 40]),
    ([0, 40], 30, [], [0, 40]),
    ([0, 30, 60], 30, [30], [0, 30, 60]),
    ([0, 29, 60], 30, [], [0, 29, 60]),
    ([0, 10, 20], 30, [], []),
]


@pytest.mark.parametrize("days,s,interior,span", SEPARATION_CASES)
def test_separation_rules(spark, days, s, interior, span):
    rows = [("p1", f"e{i}", f"C{i}", day(d), None) for i, d in enumerate(days)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    for mode, want in (("interior", interior), ("span", span)):
        got = criterion_from_events(events, suffix="s", code_name="dx", min_dates=2, min_separation=s,
                                    separation=mode, pick="all").collect()
        assert sorted((r.criterion_s_date - D0).days for r in got) == sorted(want), mode


def _diagnosis(spark, rows):
    schema = ("diagnosisid long, patid string, encounterid string, enc_type string, admit_date date, dx string, "
              "dx_type string, dx_date date")
    return spark.createDataFrame(rows, schema)


def test_fallback_date_and_window(spark):
    dx = _diagnosis(spark, [
        (1, "a", "e1", "AV", dt.date(2020, 12, 31), "I10", "10", None),
        (2, "b", "e2", "AV", dt.date(2020, 6, 1), "I10", "10", dt.date(2021, 1, 5)),
    ])
    src = source_from_frames(spark, {"diagnosis": dx})
    codes = CodeSet.from_pairs(spark, [("DX10", "I10")])
    got = define_criteria(src, codes, "w", start="2020-01-01", end="2020-12-31").collect()
    assert [(r.patid, r.criterion_w_date) for r in got] == [("a", dt.date(2020, 12, 31))]


def test_medication_counts_dates_across_sources(spark):
    pres = spark.createDataFrame([(1, "a", "e1", dt.date(2020, 1, 1), "594004")],
                                 "prescribingid long, patid string, encounterid string, rx_order_date date, "
                                 "rxnorm_cui string")
    admin = spark.createDataFrame([(1, "a", "e2", dt.date(2020, 2, 1), "594004", "RX")],
                                  "medadminid long, patid string, encounterid string, medadmin_start_date date, "
                                  "medadmin_code string, medadmin_type string")
    src = source_from_frames(spark, {"prescribing": pres, "med_admin": admin})
    codes = CodeSet.from_pairs(spark, [("PR00", "594004"), ("MA11", "594004")])
    got = define_criteria(src, codes, "m", min_dates=2).collect()
    assert [(r.patid, r.encounterid_m, r.criterion_m_date) for r in got] == [("a", "e1", dt.date(2020, 1, 1))]


def test_age_at_end_and_index_month(spark):
    demo = spark.createDataFrame([("a", dt.date(2001, 1, 1), "F", "N", "05")],
                                 "patid string, birth_date date, sex string, hispanic string, race string")
    cohort = spark.createDataFrame([("a", dt.date(2024, 3, 5))], "patid string, idx date")
    r = cov.patient_demographics(cohort, demo, dt.date(2002, 1, 1), "idx").collect()[0]
    assert (r.age_at_end, r.age_cat, r.year_month_of_hei, r.sex_label, r.race_label) == \
        (0, "Children 0-9", "2024-3", "Female", "White")


@pytest.mark.parametrize("primary,secondary,cat,rank", [("5", "2", "Medicaid", 1), ("2", "1", "Medicaid", None),
                                                        ("NI", "3", "Other", 3), ("99", None, None, None)])
def test_payer_precedence(spark, primary, secondary, cat, rank):
    enc = spark.createDataFrame([("a", "e1", dt.date(2020, 1, 1), primary, secondary)],
                                "patid string, encounterid string, admit_date date, payer_type_primary string, "
                                "payer_type_secondary string")
    got = cov.patient_payer(enc.select("patid", "encounterid"), enc).collect()
    if cat is None:
        assert got == []
    else:
        assert (got[0].payer_cat, got[0].payer_rank) == (cat, rank)


ADDRESS_SCHEMA = ("patid string, addressid long, address_zip5 string, address_state string, "
                  "address_period_start date, address_period_end date")


def test_address_prefers_valid_state(spark):
    rows = [("a", 1, "15001", "NI", dt.date(2018, 1, 1), None),
            ("a", 2, "15002", "PA", dt.date(2019, 1, 1), dt.date(2023, 1, 1)),
            ("b", 3, "15003", "PA", dt.date(2010, 1, 1), dt.date(2019, 12, 31))]
    addr = spark.createDataFrame(rows, ADDRESS_SCHEMA)
    cohort = spark.createDataFrame([("a",), ("b",)], "patid string")
    got = {r.patid: r.addressid for r in cov.patient_address(cohort, addr, dt.date(2024, 12, 31), 5).collect()}
    assert got == {"a": 2}


def test_continuous_summary_hand_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    got = {r.statistic: r.value for r in sm.continuous_summary(df, "v").collect()}
    assert got["mean"] == pytest.approx(4.0) and got["sd"] == pytest.approx(4.0825, abs=1e-4)
    assert got["median"] == pytest.approx(2.5)
    assert (got["quantile_25"], got["quantile_75"]) == (pytest.approx(1.75), pytest.approx(4.75))


def test_pooling_comes_before_masking(spark):
    sites = spark.createDataFrame([("s1", "sex", "F", 6), ("s2", "sex", "F", 6), ("s1", "sex", "M", 3)],
                                  "site string, block string, level string, n long")
    pooled = sm.pool_site_counts(sites, ["block", "level"]).withColumn("masked", sm.mask_small(F.col("pooled_count")))
    got = {r.level: (r.pooled_count, r.masked, r.n_sites) for r in pooled.collect()}
    assert got == {"F": (12, 12, 2), "M": (3, 10, 1)}


def test_extract_validation_shuffles_only_repeats_whole(spark):
    """Tables too large to broadcast: unique rows stay in place, and rows alike but for the place of a null are no repeats."""
    demographic = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "x"), (None, "x")], "patid string, sex string")
    rows = [("a", "1", None), ("a", None, "1"), ("a", "1", None), ("c", "1", "1"), ("c", "1", "1"), ("c", "1", "1"),
            (None, None, None), (None, None, None), (None, "2", None)]
    death = spark.createDataFrame(rows + [("b", str(i), "z") for i in range(500)], "patid string, p string, q string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated = repeated_rows(death)
        assert repeated.collect()[0].n_repeated == 4
        assert "SortMergeJoin" not in repeated._jdf.queryExecution().executedPlan().toString()
        assert likely_repeats(death).count() < 20
        found = validate_extract({"demographic": demographic, "death": death, "empty": death.where("false")}).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, found)) == [("death", 509, 4, 6, 3), ("demographic", 4, 1, 0, 1), ("empty", 0, 0, 0, 0)]


def test_repeats_go_and_other_rows_are_not_shuffled(spark):
    """Events of a table too large to broadcast; one row of each id stays, null being one more id."""
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (None, "x"), (None, "x"), (3, "a"), *[(i, "b") for i in range(10, 500)]]
    table = spark.createDataFrame(rows, "proceduresid long, patid string").selectExpr(
        "*", "'e' AS encounterid", "'IP' AS enc_type", "'c' AS px", "'CH' AS px_type", "DATE '2020-01-01' AS px_date", "DATE '2020-01-02' AS admit_date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = unified_events(source_from_frames(spark, {"procedures": table}), [PROCEDURES])
        found = sorted(((r.source_id, r.patid) for r in events.collect()), key=repr)
        plan = events._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == sorted(set(rows), key=repr)
    single = plan[:plan.index("BroadcastQueryStage")]  # the union's first part, down to the lookup of repeated ids
    assert "LeftOuter" in single and "Exchange" not in single and "Aggregate" not in single
    assert drop_repeats(table.where("false"), ["proceduresid"]).count() == 0
    assert drop_repeats(table, ["proceduresid", "patid"]).count() == len(set(rows))
