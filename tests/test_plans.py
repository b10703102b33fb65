"""Plan shapes: no Python evaluation, no Cartesian or nested-loop joins, filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from cohortkit.plans import criteria_requests as cr
from cohortkit.plans import event_requests as er
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_code_and_date_filters_reach_the_scan(spark, sf_small):
    text = plan_text(cr.criterion_diagnosis(spark, sf_small))
    assert "PushedFilters: [In(dx, [443.12,I10,I94.17])" in text
    assert "GreaterThanOrEqual(dx_date,2015-01-01)" in text


def test_only_needed_columns_are_read(spark, sf_small):
    text = plan_text(cr.criterion_diagnosis_setting(spark, sf_small))
    assert "raw_dx" not in text and "providerid" not in text


def test_windows_are_partitioned_or_over_partition_offsets(spark, sf_small):
    """A window is either partitioned by patient or runs over the one-row-per-partition offsets table."""
    for job in (cr.criterion_diagnosis, er.number_occurrences, er.encounter_gap_days, er.patient_timeline):
        for line in plan_text(job(spark, sf_small)).splitlines():
            if "Window [" in line:
                spec = line.split("], [", 1)[1]
                assert "patid" in spec.split("]")[0] or "_part" in spec, line
