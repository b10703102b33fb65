"""Laws of the releases and weights, and survival worked by hand. Ids, secrets and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.plans import event_requests as er
from cohortkit.plans import outcome_requests as oc
from cohortkit.plans.study_requests import BASELINE_COVARIATES, baseline_covariates
from cohortkit.sources.cdm import CdmSource
from cohortkit.sources.results import read_result_table


def test_released_events_keep_histories_but_no_ids(spark, sf_mid):
    first = oc.deidentified_release(spark, sf_mid, "made-up secret").toPandas()
    again = oc.deidentified_release(spark, sf_mid, "made-up secret").toPandas()
    assert sorted(map(repr, first.itertuples(index=False))) == sorted(map(repr, again.itertuples(index=False)))
    cohort = oc.cr.flagship_request(spark, sf_mid).select("patid").join(
        spark.read.parquet(f"{sf_mid}/demographic.parquet").where("birth_date IS NOT NULL").select("patid", "birth_date"), "patid")
    events = er.unified_event_table(spark, sf_mid).join(cohort, "patid").toPandas()
    assert len(first) == len(events) and first.person_key.nunique() == events.patid.nunique()
    assert first.encounter_key.nunique() == events.encounterid.nunique() and first.encounter_key.isna().sum() == events.encounterid.isna().sum()
    assert sorted(first.groupby("person_key").domain.nunique()) == sorted(events.groupby("patid").domain.nunique())
    other = oc.deidentified_release(spark, sf_mid, "another one").toPandas()
    assert not set(first.person_key) & set(other.person_key) and first.age_days.max() <= 32872
    ids = {*events.patid, *events.encounterid.dropna()}
    assert not ids & {*first.person_key, *first.encounter_key}
    with pytest.raises(ValueError, match="secret"):
        oc.deidentified_release(spark, sf_mid, "")


def test_weights_solve_the_penalised_model_and_balance_covariates(spark, sf_mid):
    found = oc.propensity_weights(spark, sf_mid).toPandas().set_index("patid").sort_index()
    people = (oc.cr.flagship_request(spark, sf_mid).select("patid", F.col("criterion_any_glp_date").alias("d"))
              .join(spark.read.parquet(f"{sf_mid}/demographic.parquet").where("birth_date IS NOT NULL").select("patid", "sex", "birth_date"), "patid")
              .join(baseline_covariates(spark, sf_mid), "patid").toPandas().set_index("patid").sort_index())
    assert list(found.index) == list(people.index)
    days = np.array([(a - b).days for a, b in zip(people.d, people.birth_date)])
    x = np.column_stack([*[(people[c] == "yes").astype(float) for c in BASELINE_COVARIATES], people.sex == "F", days / 3652.5]).astype(float)
    y, solution, design = found.starts_b.to_numpy(), np.zeros(9), np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [1.0] * 8)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ solution))
        solution += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ solution)
    assert np.allclose(found.propensity, p, atol=1e-6) and abs(found.propensity.mean() - y.mean()) < 1e-6
    assert np.allclose(found.weight, np.where(y == 1, y.mean() / p, (1 - y.mean()) / (1 - p)), rtol=1e-4)
    balance = read_result_table(spark, "covariate_balance", "req").toPandas()
    assert len(balance) == 8 and balance.difference_after.abs().mean() < balance.difference_before.abs().mean()


def test_survival_by_hand(spark):
    rows = [("A", 5, True), ("A", 5, False), ("A", 9, True), ("A", 3, False), ("B", 0, True), ("B", 4, True)]
    found = oc.kaplan_meier(spark.createDataFrame(rows, "drug string, days int, died boolean"), "drug", "days", "died").collect()
    got = {(r.drug, r.day): (r.n_at_risk, r.n_deaths, round(r.survival, 9), r.std_error and round(r.std_error, 9)) for r in found}
    assert got == {("A", 0): (4, 0, 1.0, 0.0), ("A", 5): (3, 1, round(2 / 3, 9), round(2 / 3 * (1 / 6) ** 0.5, 9)), ("A", 9): (1, 1, 0.0, None),
                   ("B", 0): (2, 1, 0.5, round(0.5 * 0.5 ** 0.5, 9)), ("B", 4): (1, 1, 0.0, None)}


def test_cutting_a_stay_in_two_changes_nothing(spark, tmp_path):
    day = lambda n: dt.date(2023, 3, 1) + dt.timedelta(days=n)
    columns = "patid string, enc_type string, admit_date date, discharge_date date"
    whole = [("a", "IP", day(0), day(9)), ("a", "IP", day(39), day(40)), ("a", "IP", day(71), None), ("a", "AV", day(41), day(41)), ("b", "EI", day(3), day(1))]
    cut = [("a", "IP", day(0), day(4)), ("a", "EI", day(4), day(9)), *whole[1:]]
    spark.createDataFrame([("a", "s"), ("b", "s")], "patid string, site string").selectExpr(
        "*", "date'1980-01-01' AS birth_date", "'F' AS sex", "'N' AS hispanic", "'05' AS race").write.parquet(f"{tmp_path}/demographic.parquet")
    reports = []
    for name, rows in (("whole", whole), ("cut", cut)):
        spark.createDataFrame(rows, columns).withColumn("encounterid", F.lit("e")).write.parquet(f"{tmp_path}/{name}.parquet")
        source = CdmSource(spark, str(tmp_path), name_map={"encounter": name})
        reports.append([tuple(r) for r in oc.readmission_report(spark, source).collect()])
    assert reports == [[("s", 2023, 4, 1, 0.25)]] * 2
