"""Study covariate job: the flagship step-1 cohort characterized as one long summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import bmi as bm
from cohortkit.operators import covariates as cov
from cohortkit.operators import summary as sm
from cohortkit.plans import criteria_requests as cr
from cohortkit.plans.covariate_requests import ADDRESS_LOOKBACK_YEARS, STUDY_END
from cohortkit.sources.results import new_run_folder, write_results_csv

CATEGORICAL = ["age_cat", "sex_label", "race_label", "hispanic_label", "payer_cat", "valid_zip", "valid_state",
               "bmi_category"]
CONTINUOUS = ["age_at_end"]


def covariate_table(spark: SparkSession, root, cdc_reference: DataFrame, who_reference: DataFrame) -> DataFrame:
    """One row per step-1 patient with demographic, payer, address-validity and BMI covariates (null if absent)."""
    src = cr.extract_source(spark, root)
    cohort = cr.flagship_step1(spark, src)
    index = cohort.select("patid", F.col("criterion_any_dx_date").alias("index_date"))
    demo = cov.patient_demographics(cohort, src.table("demographic"), STUDY_END, "criterion_any_dx_date").select(
        "patid", "age_at_end", "age_cat", "sex_label", "race_label", "hispanic_label")
    payer = cov.patient_payer(cohort.select("patid", F.col("encounterid_any_dx").alias("encounterid")),
                              src.table("encounter")).select("patid", "payer_cat")
    address = cov.address_validity(cov.patient_address(cohort, src.table("lds_address_history"), STUDY_END,
                                                       ADDRESS_LOOKBACK_YEARS)).select("patid", "valid_zip",
                                                                                       "valid_state")
    picks = bm.pair_height_weight(bm.bmi_cohort(index, src.table("demographic")), src.table("vital"))
    bmi = bm.score_picks(picks, cdc_reference, who_reference).select("patid", "bmi_category")
    out = cohort.select("patid")
    for part in (demo, payer, address, bmi):
        out = out.join(part, "patid", "left")
    return out


def cohort_characterization(spark: SparkSession, root, cdc_reference: DataFrame,
                            who_reference: DataFrame) -> DataFrame:
    """Table 1 of the flagship step-1 cohort over its covariates.

    The patient-level covariate table and the summary are each written once
    and read back, so neither is computed again; the summary is also exported
    as CSV beside them.
    """
    run = new_run_folder(spark, "characterization")
    covariate_table(spark, root, cdc_reference, who_reference).write.parquet(f"{run}/covariates")
    retained = spark.read.parquet(f"{run}/covariates")
    sm.table_one(retained, CATEGORICAL, CONTINUOUS).write.parquet(f"{run}/table_one")
    summary = spark.read.parquet(f"{run}/table_one")
    write_results_csv(summary.coalesce(1), f"{run}/summary")
    return summary
