"""Hand-worked cases of the study jobs, and how far a patient with very many rows is reduced. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cohortkit.operators import covariates as cov
from cohortkit.plans import covariate_requests as cq
from cohortkit.plans import ingest_requests as ij
from cohortkit.plans import study_requests as sy
from cohortkit.plans import summary_requests as sr
from cohortkit.sources.cdm import source_from_frames
from cohortkit.sources.codesets import load_codeset
from cohortkit.sources.results import release_table, retain_table, table_exists

DRUG = "69338090029"


@pytest.mark.parametrize("job,day", [(sr.lab_value_trajectory, "d"),
                                     (cq.visit_type_counts, "admit_date")])
def test_rows_are_reduced_to_patient_and_day_before_the_join(spark, sf_small, job, day):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(rf"Aggregate \[patid#\d+, {day}#\d+", plan.split("Join Inner", 1)[1])


def test_episodes_continue_over_thirty_days_and_count_covered_days_once(spark):
    fills = [(1, "a", dt.date(2023, 1, 1), DRUG, 30), (1, "a", dt.date(2023, 1, 1), DRUG, 30), (2, "a", dt.date(2023, 3, 1), DRUG, 10),
             (3, "a", dt.date(2023, 3, 5), DRUG, None), (4, "b", dt.date(2023, 1, 1), DRUG, 30), (5, "b", dt.date(2023, 3, 2), DRUG, 400),
             (6, "b", None, DRUG, 30), (7, "c", dt.date(2023, 1, 1), "other", 30)]
    source = source_from_frames(spark, {"dispensing": spark.createDataFrame(
        fills, "dispensingid long, patid string, dispense_date date, ndc string, dispense_sup long")})
    got = sorted(tuple(r) for r in sy.treatment_episodes(spark, source).collect())
    assert got == [("a", 1, dt.date(2023, 1, 1), dt.date(2023, 3, 10), 3, 40, 40 / 69),
                   ("b", 1, dt.date(2023, 1, 1), dt.date(2023, 1, 30), 1, 30, 1.0),
                   ("b", 2, dt.date(2023, 3, 2), dt.date(2023, 3, 2), 1, 1, 1.0)]


def test_age_tables_never_add_rows(spark):
    cohort = spark.createDataFrame([(p, dt.date(2020, 1, 1)) for p in "abcd"], "patid string, start_date date")
    births = spark.createDataFrame([("a", dt.date(2018, 1, 1)), ("b", dt.date(2021, 1, 1)), ("c", None)], "patid string, birth_date date")
    ages = spark.createDataFrame([(0, 5, "young"), (1, 90, "older"), (9, 2, "empty")], "min_age int, max_age int, age_group string")
    got = sorted((r.patid, r.age_group) for r in cov.add_age_group(cohort, births, ages, "start_date").collect())
    assert got == [("a", "young"), ("b", None), ("c", None), ("d", None)]


def test_release_removes_only_the_named_table(spark):
    for tag in ("t1", "t2"):
        retain_table(spark.range(2), "released_here", tag)
    release_table(spark, "released_here", "t1")
    release_table(spark, "released_here", "t1")
    assert not table_exists(spark, "released_here", "t1") and table_exists(spark, "released_here", "t2")


def test_flagship_request_joins_the_code_sets_of_a_folder(spark, sf_small, tmp_path):
    (tmp_path / "icd_any.csv").write_text("codetype,code\nDX09,*\nDX10,*\n")
    (tmp_path / "any_glp.csv").write_text("codetype,code\nRX11,69338090029\n")
    one_drug = ij.flagship_from_folder(spark, sf_small, str(tmp_path))
    want = ij.run_flagship_request(spark, sf_small, "literal", medication_codes=[("RX11", "69338090029")])["step2"]
    assert one_drug.count() > 0 and one_drug.exceptAll(want).count() == 0 and want.exceptAll(one_drug).count() == 0


def test_flagship_request_takes_its_drugs_from_a_code_set_file(spark, sf_small, tmp_path):
    (tmp_path / "drugs.csv").write_text("code,codetype\n69338090029,RX11\n38462644308,RX11\n594004,PR00\n1002450,PR00\n594004,MA11\n")
    from_file = ij.run_flagship_request(spark, sf_small, "file", medication_codes=load_codeset(spark, str(tmp_path / "drugs.csv")))["step2"]
    usual = ij.run_flagship_request(spark, sf_small, "usual")["step2"]
    assert from_file.count() > 0 and from_file.exceptAll(usual).count() == 0 and usual.exceptAll(from_file).count() == 0
