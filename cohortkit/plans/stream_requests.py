"""Streaming jobs: diagnosis rows loaded as they arrive, and the flagship step-1 cohort kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.criteria_requests import ICD_SETTINGS
from cohortkit.sources.cdm import normalize_cdm_frame
from cohortkit.sources.results import new_run_folder
from cohortkit.streaming import refresh as rf

DIAGNOSIS_COLUMNS = ["diagnosisid", "patid", "encounterid", "enc_type", "admit_date", "providerid", "dx", "dx_type",
                     "dx_date", "dx_source", "dx_origin", "pdx", "raw_dx"]


def diagnosis_stream(spark: SparkSession, root: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Diagnosis deliveries as a stream: the table's file and any later delivery named after it."""
    path = f"{root.rstrip('/')}/diagnosis.parquet"
    schema = spark.read.parquet(path).schema
    return rf.event_stream(spark, f"{path}*", schema, bytes_per_batch=bytes_per_batch)


def load_diagnosis_stream(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Run the de-duplicating load of every delivered diagnosis file into ``target``; returns the table."""
    query = rf.refresh_event_table(diagnosis_stream(spark, root), "diagnosisid", target, checkpoint)
    query.awaitTermination()
    return normalize_cdm_frame(spark.read.parquet(target), "diagnosis").select(*DIAGNOSIS_COLUMNS)


def incremental_event_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis rows loaded as they arrive into a table with one row per diagnosis id."""
    run = new_run_folder(spark, "diagnosis_load")
    return load_diagnosis_stream(spark, root, f"{run}/table", f"{run}/checkpoint")


DISTINCT_DIAGNOSIS_SQL = "SELECT DISTINCT * FROM diagnosis"


def refresh_setting_cohort(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Keep each patient's first ICD-9/10 diagnosis in the four settings current as diagnosis files arrive."""
    rows = diagnosis_stream(spark, root).where(F.col("dx_type").isin("09", "10") & F.col("enc_type").isin(ICD_SETTINGS))
    date = F.coalesce("dx_date", "admit_date")
    key = rf.first_event_key(date, [F.col("encounterid"), F.col("dx"), F.col("enc_type")],
                             [("encounterid", F.col("encounterid")), ("dx", F.col("dx")), ("d", date),
                              ("enc_type", F.col("enc_type"))])
    query = rf.refresh_first_events(rows, key, target, checkpoint)
    query.awaitTermination()
    cohort = rf.read_first_events(spark, target)
    return cohort.select("patid", F.col("_event.encounterid").alias("encounterid_any_dx"),
                         F.col("_event.dx").alias("dx_any_dx"), F.col("_event.d").alias("criterion_any_dx_date"),
                         F.col("_event.enc_type").alias("enc_type_any_dx"))


def cohort_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The flagship step-1 cohort maintained from a diagnosis stream; equals the batch result."""
    run = new_run_folder(spark, "setting_cohort")
    return refresh_setting_cohort(spark, root, f"{run}/cohort", f"{run}/checkpoint")
