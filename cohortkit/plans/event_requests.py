"""Cohort combinations, cross-domain event tables and encounter orderings, as (spark, extract folder) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import cohorts as co
from cohortkit.operators.events import dated_days_per_domain, unified_events
from cohortkit.operators.sequences import days_since_prior, global_positions, sequence_within_patient
from cohortkit.plans.criteria_requests import (FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL, HYPERTENSION_TWO_DATES_SQL,
                                               STUDY_MEDICATION_TWO_DAYS_SQL, extract_source, criterion_diagnosis,
                                               criterion_diagnosis_setting, criterion_medication)


def cohort_union(spark: SparkSession, root) -> DataFrame:
    """Patients with hypertension (two dates) or with study medication (two days), once each."""
    src = extract_source(spark, root)
    return co.cohort_union(criterion_diagnosis(spark, src), criterion_medication(spark, src))


HTN_OR_MEDICATION_PATIENTS_SQL = f"""
SELECT patid FROM ({HYPERTENSION_TWO_DATES_SQL}) UNION SELECT patid FROM ({STUDY_MEDICATION_TWO_DAYS_SQL})
"""


def cohort_intersection(spark: SparkSession, root) -> DataFrame:
    """Patients in both the hypertension and the medication cohort, with both index dates and the days between."""
    src = extract_source(spark, root)
    a = criterion_diagnosis(spark, src).select("patid", "criterion_htn_date")
    b = criterion_medication(spark, src).select("patid", "criterion_med_date")
    return (co.cohort_intersection(a, b)
            .withColumn("days_htn_to_med", F.datediff("criterion_med_date", "criterion_htn_date")))


HTN_AND_MEDICATION_PATIENTS_SQL = f"""
SELECT a.patid, a.criterion_htn_date, b.criterion_med_date,
       CAST(date_diff('day', a.criterion_htn_date, b.criterion_med_date) AS INTEGER) AS days_htn_to_med
FROM ({HYPERTENSION_TWO_DATES_SQL}) a JOIN ({STUDY_MEDICATION_TWO_DAYS_SQL}) b USING (patid)
"""


def exclude_patients(spark: SparkSession, root) -> DataFrame:
    """The ICD-in-setting cohort without patients who have any death record."""
    src = extract_source(spark, root)
    return co.exclude_patients(criterion_diagnosis_setting(spark, src), src.table("death"))


SETTING_COHORT_WITHOUT_DEATHS_SQL = f"""
SELECT * FROM ({FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL}) WHERE patid NOT IN (SELECT patid FROM death)
"""


def unified_event_table(spark: SparkSession, root) -> DataFrame:
    """All coded events of seven tables in one event shape, exact repeats collapsed."""
    return unified_events(extract_source(spark, root))


UNIFIED_EVENTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'diagnosis' AS domain, diagnosisid AS source_id, patid, encounterid, dx AS code, dx_type AS vocabulary,
         coalesce(dx_date, admit_date) AS event_date, enc_type FROM diagnosis
  UNION ALL SELECT 'procedures', proceduresid, patid, encounterid, px, px_type, coalesce(px_date, admit_date),
         enc_type FROM procedure_events
  UNION ALL SELECT 'prescribing', prescribingid, patid, encounterid, rxnorm_cui, NULL, rx_order_date, NULL
         FROM prescribing
  UNION ALL SELECT 'dispensing', dispensingid, patid, NULL, ndc, NULL, dispense_date, NULL FROM dispensing
  UNION ALL SELECT 'med_admin', medadminid, patid, encounterid, medadmin_code, medadmin_type,
         medadmin_start_date, NULL FROM med_admin
  UNION ALL SELECT 'lab_result_cm', lab_result_cm_id, patid, encounterid, lab_loinc, NULL,
         coalesce(result_date, lab_order_date), NULL FROM lab_result_cm
  UNION ALL SELECT 'immunization', immunizationid, patid, encounterid, vx_code, vx_code_type, vx_admin_date, NULL
         FROM immunization)
"""


def codes_per_patient_wide(spark: SparkSession, root) -> DataFrame:
    """Distinct event dates per patient in diagnoses, procedures, orders and labs, one column each."""
    src = extract_source(spark, root)
    from cohortkit.operators.domains import DIAGNOSIS, LAB, PRESCRIBING, PROCEDURES
    events = unified_events(src, [DIAGNOSIS, PROCEDURES, PRESCRIBING, LAB], collapse_repeats=False)
    return dated_days_per_domain(events, {"dx_days": "diagnosis", "px_days": "procedures",
                                          "rx_days": "prescribing", "lab_days": "lab_result_cm"})


DATED_DAYS_PER_DOMAIN_SQL = """
WITH ev AS (
  SELECT 'dx' AS k, patid, coalesce(dx_date, admit_date) AS d FROM diagnosis
  UNION ALL SELECT 'px', patid, coalesce(px_date, admit_date) FROM procedure_events
  UNION ALL SELECT 'rx', patid, rx_order_date FROM prescribing
  UNION ALL SELECT 'lab', patid, coalesce(result_date, lab_order_date) FROM lab_result_cm)
SELECT patid, count(DISTINCT CASE WHEN k = 'dx' THEN d END) AS dx_days,
       count(DISTINCT CASE WHEN k = 'px' THEN d END) AS px_days,
       count(DISTINCT CASE WHEN k = 'rx' THEN d END) AS rx_days,
       count(DISTINCT CASE WHEN k = 'lab' THEN d END) AS lab_days
FROM ev WHERE d IS NOT NULL GROUP BY patid
"""


def number_occurrences(spark: SparkSession, root) -> DataFrame:
    """Sequence number of each encounter within its patient's history, by admission date then encounter id."""
    enc = extract_source(spark, root).table("encounter").select("encounterid", "patid", "admit_date")
    return sequence_within_patient(enc, "patid", "admit_date", "encounterid", "visit_seq") \
        .select("encounterid", "patid", "admit_date", "visit_seq")


VISIT_SEQUENCE_SQL = """
SELECT encounterid, patid, admit_date,
       CAST(row_number() OVER (PARTITION BY patid ORDER BY admit_date, encounterid) AS INTEGER) AS visit_seq
FROM encounter
"""


def patient_timeline(spark: SparkSession, root) -> DataFrame:
    """Encounters by patient, most recent first, with an explicit position over the whole table for export."""
    enc = extract_source(spark, root).table("encounter").select("encounterid", "patid", "admit_date", "discharge_date",
                                                      "enc_type")
    order = [F.col("patid").asc(), F.col("admit_date").desc(), F.col("discharge_date").desc_nulls_last(),
             F.col("encounterid").asc()]
    return global_positions(enc, order, "position").select("position", "encounterid", "patid", "admit_date",
                                                           "discharge_date", "enc_type")


ENCOUNTER_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY patid, admit_date DESC, discharge_date DESC NULLS LAST, encounterid) AS position,
       encounterid, patid, admit_date, discharge_date, enc_type FROM encounter
"""


def encounter_gap_days(spark: SparkSession, root) -> DataFrame:
    """Days since the patient's previous admission and the end of a 30-day post-discharge window."""
    enc = extract_source(spark, root).table("encounter").select("encounterid", "patid", "admit_date", "discharge_date")
    return (days_since_prior(enc, "patid", "admit_date", "encounterid")
            .select("encounterid", "patid", "days_since_prior",
                    F.date_add(F.coalesce("discharge_date", "admit_date"), 30).alias("window_end")))


ENCOUNTER_GAPS_SQL = """
SELECT encounterid, patid,
       CAST(date_diff('day', lag(admit_date) OVER (PARTITION BY patid ORDER BY admit_date, encounterid), admit_date)
            AS INTEGER) AS days_since_prior,
       CAST(coalesce(discharge_date, admit_date) + INTERVAL 30 DAY AS DATE) AS window_end
FROM encounter
"""
