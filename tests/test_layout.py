"""An extract saved bucketed by patient answers per-patient work without shuffling its tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cohortkit.plans import criteria_requests as cr
from cohortkit.sources.cdm import CdmSource
from cohortkit.sources.layout import write_bucketed_extract
from conftest import rows_of_spark
from test_plans import plan_text


def test_bucketed_extract_gives_same_rows_and_fewer_shuffles(spark, sf_small):
    database = f"bucketed_{uuid.uuid4().hex[:8]}"
    bucketed = write_bucketed_extract(spark, CdmSource(spark, sf_small), database, 4,
                                      ["diagnosis", "encounter", "demographic"])
    assert rows_of_spark(cr.criterion_diagnosis_setting(spark, bucketed)) == \
        rows_of_spark(cr.criterion_diagnosis_setting(spark, sf_small))
    per_patient = bucketed.table("diagnosis").groupBy("patid").agg(F.count(F.lit(1)))
    joined = bucketed.table("diagnosis").join(bucketed.table("demographic").select("patid", "birth_date"), "patid")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (per_patient, joined):
            plan = plan_text(df)
            assert "Exchange hashpartitioning" not in plan, plan
        assert "SortMergeJoin" in plan_text(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
