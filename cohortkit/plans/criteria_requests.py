"""Criterion requests of the study: each function takes (spark, extract folder) and returns a cohort.

The code sets here are the study's parameters. Each request has a SQL
statement beside it, in DuckDB's dialect over the same tables, that states
the same result as a test of the Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.codesets import CodeSet
from cohortkit.operators.criteria import (RelativeBound, criterion_after_index, criterion_death, criterion_from_events,
                                          define_criteria, domain_events, patient_event_summary)
from cohortkit.operators.domains import DIAGNOSIS
from cohortkit.sources.cdm import CdmSource

# Care settings of the flagship request: ambulatory, telehealth, emergency, inpatient.
ICD_SETTINGS = ["AV", "TH", "ED", "IP"]
# Hypertension-class diagnosis codes of the study.
HTN_CODES = ["I10", "I94.17", "443.12"]
# Study drugs by source: pharmacy fills (NDC), orders (RxNorm) and administrations.
MED_NDC = ["69338090029", "38462644308", "05832882503"]
MED_RXNORM = ["594004", "1002450"]
MED_ADMIN_CODES = ["594004", "376109"]
# The flagship request's drug codes.
GLP_NDC = ["69338090029", "38462644308"]
GLP_RXNORM = ["594004", "1002450"]
GLP_ADMIN = ["594004"]


def icd_any_codeset(spark: SparkSession) -> CodeSet:
    """Every ICD-9 and ICD-10 diagnosis code: a vocabulary wildcard set."""
    return CodeSet.from_pairs(spark, [("DX09", "*"), ("DX10", "*")], "icd_any")


def htn_codeset(spark: SparkSession) -> CodeSet:
    return CodeSet.from_pairs(spark, [("DX10", c) for c in HTN_CODES], "htn")


def study_medication_codeset(spark: SparkSession) -> CodeSet:
    return CodeSet.from_pairs(spark, [("RX11", c) for c in MED_NDC] + [("PR00", c) for c in MED_RXNORM]
                              + [("MA11", c) for c in MED_ADMIN_CODES], "study_med")


def glp_codeset(spark: SparkSession) -> CodeSet:
    return CodeSet.from_pairs(spark, [("RX11", c) for c in GLP_NDC] + [("PR00", c) for c in GLP_RXNORM]
                              + [("MA11", c) for c in GLP_ADMIN], "any_glp")


def extract_source(spark: SparkSession, root) -> CdmSource:
    """The extract to read: a folder of ``<table>.parquet`` files, or a source passed through as is."""
    return root if isinstance(root, CdmSource) else CdmSource(spark, root)


# --- single-domain criteria -------------------------------------------------------------------------------

def criterion_diagnosis_setting(spark: SparkSession, root) -> DataFrame:
    """Each patient's first ICD-9 or ICD-10 diagnosis in an ambulatory, telehealth, emergency or inpatient visit."""
    return define_criteria(extract_source(spark, root), icd_any_codeset(spark), "any_dx", settings=ICD_SETTINGS)


FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL = """
WITH ev AS (
  SELECT DISTINCT patid, encounterid, dx, coalesce(dx_date, admit_date) AS d, enc_type
  FROM diagnosis WHERE dx_type IN ('09', '10') AND enc_type IN ('AV', 'TH', 'ED', 'IP')),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d NULLS LAST, encounterid NULLS LAST,
      dx NULLS LAST, enc_type NULLS LAST) AS rn FROM ev)
SELECT patid, encounterid AS encounterid_any_dx, dx AS dx_any_dx, d AS criterion_any_dx_date,
       enc_type AS enc_type_any_dx FROM r WHERE rn = 1
"""


def criterion_diagnosis(spark: SparkSession, root) -> DataFrame:
    """Patients with two or more dated hypertension diagnoses in 2015-2022; their first one."""
    return define_criteria(extract_source(spark, root), htn_codeset(spark), "htn", start="2015-01-01", end="2022-12-31",
                           min_dates=2)


HYPERTENSION_TWO_DATES_SQL = """
WITH ev AS (
  SELECT DISTINCT patid, encounterid, dx, coalesce(dx_date, admit_date) AS d FROM diagnosis
  WHERE dx IN ('I10', 'I94.17', '443.12')
    AND coalesce(dx_date, admit_date) BETWEEN DATE '2015-01-01' AND DATE '2022-12-31'),
p AS (SELECT patid FROM ev GROUP BY patid HAVING count(DISTINCT d) >= 2),
r AS (SELECT ev.*, row_number() OVER (PARTITION BY ev.patid ORDER BY d, encounterid NULLS LAST, dx) AS rn
      FROM ev JOIN p USING (patid))
SELECT patid, encounterid AS encounterid_htn, dx AS dx_htn, d AS criterion_htn_date FROM r WHERE rn = 1
"""


def criterion_procedure(spark: SparkSession, root) -> DataFrame:
    """Each patient's first listed procedure in an inpatient or emergency visit."""
    codes = CodeSet.from_pairs(spark, [("PX10", "48454"), ("PXCH", "49928"), ("PX10", "1M7NA0J")], "proc")
    return define_criteria(extract_source(spark, root), codes, "proc", settings=["IP", "ED"])


FIRST_PROCEDURE_IN_SETTING_SQL = """
WITH ev AS (
  SELECT DISTINCT patid, encounterid, px, coalesce(px_date, admit_date) AS d, enc_type FROM procedure_events
  WHERE px IN ('48454', '49928', '1M7NA0J') AND enc_type IN ('IP', 'ED')),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d NULLS LAST, encounterid NULLS LAST, px,
      enc_type) AS rn FROM ev)
SELECT patid, encounterid AS encounterid_proc, px AS px_proc, d AS criterion_proc_date, enc_type AS enc_type_proc
FROM r WHERE rn = 1
"""


def criterion_medication(spark: SparkSession, root) -> DataFrame:
    """Study medication on two or more distinct days across fills, orders and administrations; first event."""
    return define_criteria(extract_source(spark, root), study_medication_codeset(spark), "med", min_dates=2)


_MED_EVENTS_SQL = """
  SELECT patid, CAST(NULL AS VARCHAR) AS encounterid, ndc AS code, dispense_date AS d FROM dispensing
  WHERE ndc IN ('69338090029', '38462644308', '05832882503')
  UNION ALL SELECT patid, encounterid, rxnorm_cui, rx_order_date FROM prescribing
  WHERE rxnorm_cui IN ('594004', '1002450')
  UNION ALL SELECT patid, encounterid, medadmin_code, medadmin_start_date FROM med_admin
  WHERE medadmin_code IN ('594004', '376109')
"""

STUDY_MEDICATION_TWO_DAYS_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM ({_MED_EVENTS_SQL}) WHERE d IS NOT NULL),
p AS (SELECT patid FROM ev GROUP BY patid HAVING count(DISTINCT d) >= 2),
r AS (SELECT ev.*, row_number() OVER (PARTITION BY ev.patid ORDER BY d, encounterid NULLS LAST, code) AS rn
      FROM ev JOIN p USING (patid))
SELECT patid, encounterid AS encounterid_med, code AS medication_code_med, d AS criterion_med_date
FROM r WHERE rn = 1
"""


def criterion_dispensing(spark: SparkSession, root) -> DataFrame:
    """Each patient's most recent fill of the study drugs in 2020-2024."""
    codes = CodeSet.from_pairs(spark, [("RX11", c) for c in ("69338090029", "38462644308", "83099820384")])
    return define_criteria(extract_source(spark, root), codes, "fill", start="2020-01-01", end="2024-12-31", pick="last")


LATEST_FILL_SQL = """
WITH ev AS (SELECT DISTINCT patid, ndc, dispense_date AS d FROM dispensing
  WHERE ndc IN ('69338090029', '38462644308', '83099820384')
    AND dispense_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d DESC, ndc) AS rn FROM ev)
SELECT patid, CAST(NULL AS VARCHAR) AS encounterid_fill, ndc AS medication_code_fill, d AS criterion_fill_date
FROM r WHERE rn = 1
"""


def criterion_prescribing(spark: SparkSession, root) -> DataFrame:
    """Every order row of patients ordered a study drug on three or more distinct days."""
    codes = CodeSet.from_pairs(spark, [("PR00", c) for c in ("594004", "1002450", "376109")])
    return define_criteria(extract_source(spark, root), codes, "rx", min_dates=3, pick="all")


ALL_ORDERS_THREE_DAYS_SQL = """
WITH ev AS (SELECT DISTINCT patid, encounterid, rxnorm_cui AS code, rx_order_date AS d FROM prescribing
  WHERE rxnorm_cui IN ('594004', '1002450', '376109') AND rx_order_date IS NOT NULL),
p AS (SELECT patid FROM ev GROUP BY patid HAVING count(DISTINCT d) >= 3)
SELECT patid, encounterid AS encounterid_rx, code AS medication_code_rx, d AS criterion_rx_date
FROM ev JOIN p USING (patid)
"""


def criterion_med_admin(spark: SparkSession, root) -> DataFrame:
    """Each patient's first administration of the study drugs in 2018-2024."""
    codes = CodeSet.from_pairs(spark, [("MA11", "594004"), ("MA09", "69338090029")])
    return define_criteria(extract_source(spark, root), codes, "ma", start="2018-01-01", end="2024-12-31")


FIRST_ADMINISTRATION_SQL = """
WITH ev AS (SELECT DISTINCT patid, encounterid, medadmin_code AS code, medadmin_start_date AS d FROM med_admin
  WHERE medadmin_code IN ('594004', '69338090029')
    AND medadmin_start_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d, encounterid NULLS LAST, code) AS rn FROM ev)
SELECT patid, encounterid AS encounterid_ma, code AS medication_code_ma, d AS criterion_ma_date
FROM r WHERE rn = 1
"""


def criterion_immunization(spark: SparkSession, root) -> DataFrame:
    """Each patient's first vaccination with the study codes at an ambulatory or other-ambulatory visit."""
    codes = CodeSet.from_pairs(spark, [("VXCX", "67"), ("VXCX", "190")])
    return define_criteria(extract_source(spark, root), codes, "vax", settings=["AV", "OA"])


FIRST_VACCINATION_IN_SETTING_SQL = """
WITH ev AS (
  SELECT DISTINCT i.patid, i.encounterid, i.vx_code, coalesce(i.vx_admin_date, e.admit_date) AS d, e.enc_type
  FROM immunization i JOIN encounter e ON i.patid = e.patid AND i.encounterid = e.encounterid
  WHERE i.vx_code IN ('67', '190') AND e.enc_type IN ('AV', 'OA')),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d NULLS LAST, encounterid NULLS LAST, vx_code,
      enc_type) AS rn FROM ev)
SELECT patid, encounterid AS encounterid_vax, vx_code AS vx_code_vax, d AS criterion_vax_date,
       enc_type AS enc_type_vax FROM r WHERE rn = 1
"""


def criterion_lab(spark: SparkSession, root) -> DataFrame:
    """Two elevated results of one lab test, 30 days from the first and last such result; first qualifying one."""
    codes = CodeSet.from_pairs(spark, [("LBLC", "90025-6")])
    return define_criteria(extract_source(spark, root), codes, "lab", start="2018-01-01", end="2024-12-31", min_dates=2,
                           min_separation=30, value_filter=F.col("result_num") > 10)


def _interior_sql(events: str, n: int, s: int) -> str:
    return f"""
ev AS ({events}),
p AS (SELECT patid, min(d) AS f, max(d) AS l FROM ev WHERE d IS NOT NULL GROUP BY patid
      HAVING count(DISTINCT d) >= {n}),
ab AS (SELECT ev.*, date_diff('day', p.f, ev.d) AS a, date_diff('day', ev.d, p.l) AS b
       FROM ev JOIN p USING (patid) WHERE ev.d IS NOT NULL),
kept AS (SELECT * FROM ab WHERE (CASE WHEN a = 0 AND b > 0 THEN 1 ELSE a END) >= {s}
                            AND (CASE WHEN b = 0 AND a > 0 THEN 1 ELSE b END) >= {s})"""


ELEVATED_LAB_SEPARATED_SQL = "WITH " + _interior_sql(
    """SELECT DISTINCT patid, encounterid, lab_loinc AS code, coalesce(result_date, lab_order_date) AS d
       FROM lab_result_cm WHERE lab_loinc = '90025-6' AND result_num > 10
         AND coalesce(result_date, lab_order_date) BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'""", 2, 30) + """,
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d, encounterid NULLS LAST, code) AS rn FROM kept)
SELECT patid, encounterid AS encounterid_lab, code AS lab_loinc_lab, d AS criterion_lab_date FROM r WHERE rn = 1
"""


def criterion_death_window(spark: SparkSession, root) -> DataFrame:
    """Patients who died in 2015-2024, with each distinct recorded death date."""
    return criterion_death(extract_source(spark, root), "death", start="2015-01-01", end="2024-12-31")


DEATHS_IN_WINDOW_SQL = """
SELECT DISTINCT patid, death_date AS criterion_death_date FROM death
WHERE death_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
"""


def criterion_last_event(spark: SparkSession, root) -> DataFrame:
    """Each patient's most recent diagnosis from a code set; undated rows sort last."""
    codes = CodeSet.from_pairs(spark, [("DX10", "I10"), ("DX10", "Q29")])
    return define_criteria(extract_source(spark, root), codes, "last", pick="last")


LATEST_DIAGNOSIS_SQL = """
WITH ev AS (SELECT DISTINCT patid, encounterid, dx, coalesce(dx_date, admit_date) AS d FROM diagnosis
  WHERE dx IN ('I10', 'Q29')),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d DESC NULLS LAST, encounterid NULLS LAST, dx)
      AS rn FROM ev)
SELECT patid, encounterid AS encounterid_last, dx AS dx_last, d AS criterion_last_date FROM r WHERE rn = 1
"""


def criterion_random_event(spark: SparkSession, root, seed: int = 42) -> DataFrame:
    """One reproducibly random qualifying diagnosis per patient (seeded hash order, independent of partitioning)."""
    codes = CodeSet.from_pairs(spark, [("DX10", "I10")])
    return define_criteria(extract_source(spark, root), codes, "rnd", start="2012-01-01", end="2024-12-31", pick="random",
                           seed=seed)


def criterion_relative_window(spark: SparkSession, root) -> DataFrame:
    """First hypertension diagnosis within a year after each patient's own index date, that of the setting cohort."""
    icd = F.col("vocabulary").isin("09", "10") & F.col("enc_type").isin(ICD_SETTINGS)
    return criterion_after_index(domain_events(extract_source(spark, root), DIAGNOSIS), icd, F.col("code") == "I10", 365,
                                 suffix="post", code_name="dx")


HTN_WITHIN_YEAR_OF_INDEX_SQL = f"""
WITH idx AS ({FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL}),
ev AS (SELECT DISTINCT d.patid, d.encounterid, d.dx, coalesce(d.dx_date, d.admit_date) AS dt
  FROM diagnosis d JOIN idx ON d.patid = idx.patid
  WHERE d.dx = 'I10' AND coalesce(d.dx_date, d.admit_date) BETWEEN idx.criterion_any_dx_date
        AND idx.criterion_any_dx_date + INTERVAL 365 DAY),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY dt, encounterid NULLS LAST, dx) AS rn FROM ev)
SELECT patid, encounterid AS encounterid_post, dx AS dx_post, CAST(dt AS DATE) AS criterion_post_date
FROM r WHERE rn = 1
"""


# --- separation rules and the patient summary --------------------------------------------------------------

def _i10_events(spark: SparkSession, root) -> DataFrame:
    return domain_events(extract_source(spark, root), DIAGNOSIS, CodeSet.from_pairs(spark, [("DX10", "I10")]))


def filter_separation_interior(spark: SparkSession, root) -> DataFrame:
    """Hypertension events lying at least 90 days from both the patient's first and last event (all rows)."""
    return criterion_from_events(_i10_events(spark, root), suffix="sep", code_name="dx", min_dates=2,
                                 min_separation=90, pick="all")


I10_INTERIOR_90_SQL = "WITH " + _interior_sql(
    """SELECT DISTINCT patid, encounterid, dx AS code, coalesce(dx_date, admit_date) AS d FROM diagnosis
       WHERE dx = 'I10'""", 2, 90) + """
SELECT patid, encounterid AS encounterid_sep, code AS dx_sep, d AS criterion_sep_date FROM kept
"""


def filter_separation_span(spark: SparkSession, root) -> DataFrame:
    """Patients whose first and last hypertension events are at least 90 days apart; their first event."""
    return criterion_from_events(_i10_events(spark, root), suffix="span", code_name="dx", min_dates=2,
                                 min_separation=90, separation="span")


I10_SPAN_90_SQL = """
WITH ev AS (SELECT DISTINCT patid, encounterid, dx, coalesce(dx_date, admit_date) AS d FROM diagnosis
  WHERE dx = 'I10' AND coalesce(dx_date, admit_date) IS NOT NULL),
p AS (SELECT patid FROM ev GROUP BY patid HAVING count(DISTINCT d) >= 2 AND date_diff('day', min(d), max(d)) >= 90),
r AS (SELECT ev.*, row_number() OVER (PARTITION BY ev.patid ORDER BY d, encounterid NULLS LAST, dx) AS rn
      FROM ev JOIN p USING (patid))
SELECT patid, encounterid AS encounterid_span, dx AS dx_span, d AS criterion_span_date FROM r WHERE rn = 1
"""


def patient_event_summary_query(spark: SparkSession, root) -> DataFrame:
    """Distinct event dates, first and last date per patient for a code set, kept at three or more dates."""
    codes = CodeSet.from_pairs(spark, [("DX10", "I10"), ("DX10", "I94.17"), ("DX10", "Q29")])
    events = domain_events(extract_source(spark, root), DIAGNOSIS, codes)
    return patient_event_summary(events, min_dates=3)


EVENT_DATES_SUMMARY_SQL = """
SELECT patid, count(DISTINCT coalesce(dx_date, admit_date)) AS n_dates, min(coalesce(dx_date, admit_date))
       AS first_date, max(coalesce(dx_date, admit_date)) AS last_date
FROM diagnosis WHERE dx IN ('I10', 'I94.17', 'Q29') AND coalesce(dx_date, admit_date) IS NOT NULL
GROUP BY patid HAVING count(DISTINCT coalesce(dx_date, admit_date)) >= 3
"""


# --- multi-step requests ------------------------------------------------------------------------------------

GLP_WINDOW = (dt.date(2013, 1, 1), dt.date(2024, 12, 31))


def flagship_step1(spark: SparkSession, root) -> DataFrame:
    return criterion_diagnosis_setting(spark, root)


def flagship_step2(spark: SparkSession, root, step1: DataFrame) -> DataFrame:
    return define_criteria(extract_source(spark, root), glp_codeset(spark), "any_glp", cohort=step1, start=GLP_WINDOW[0],
                           end=GLP_WINDOW[1])


# Clinical observations of head circumference (LOINC).
HEAD_CIRCUMFERENCE_CODES = [("OCLC", "9843-4")]


def criterion_observation(spark: SparkSession, root) -> DataFrame:
    """Each patient's first head-circumference observation in 2015-2024, dated by observation or else by admission."""
    codes = CodeSet.from_pairs(spark, HEAD_CIRCUMFERENCE_CODES, "head_circumference")
    return define_criteria(extract_source(spark, root), codes, "obs", start="2015-01-01", end="2024-12-31")


OBSERVATION_SQL = """
WITH e AS (SELECT DISTINCT o.patid, o.encounterid, o.obsclin_code AS code, coalesce(o.obsclin_start_date, x.admit_date) AS d
           FROM obs_clin o JOIN encounter x ON o.patid = x.patid AND o.encounterid = x.encounterid
           WHERE o.obsclin_code = '9843-4' AND coalesce(o.obsclin_start_date, x.admit_date) BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d, encounterid, code) AS rn FROM e)
SELECT patid, encounterid AS encounterid_obs, code AS obsclin_code_obs, d AS criterion_obs_date FROM r WHERE rn = 1
"""


def flagship_request(spark: SparkSession, root) -> DataFrame:
    """The flagship two-step request as one lazy plan: first ICD diagnosis in four settings, then first study drug."""
    src = extract_source(spark, root)
    return flagship_step2(spark, src, flagship_step1(spark, src))


FLAGSHIP_REQUEST_SQL = f"""
WITH s1 AS ({FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL}),
ev AS (SELECT DISTINCT * FROM (
  SELECT patid, CAST(NULL AS VARCHAR) AS encounterid, ndc AS code, dispense_date AS d FROM dispensing
  WHERE ndc IN ('69338090029', '38462644308')
  UNION ALL SELECT patid, encounterid, rxnorm_cui, rx_order_date FROM prescribing
  WHERE rxnorm_cui IN ('594004', '1002450')
  UNION ALL SELECT patid, encounterid, medadmin_code, medadmin_start_date FROM med_admin
  WHERE medadmin_code IN ('594004'))
  WHERE d BETWEEN DATE '2013-01-01' AND DATE '2024-12-31' AND patid IN (SELECT patid FROM s1)),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d, encounterid NULLS LAST, code) AS rn FROM ev)
SELECT patid, encounterid AS encounterid_any_glp, code AS medication_code_any_glp, d AS criterion_any_glp_date
FROM r WHERE rn = 1
"""


def chain_step1(spark: SparkSession, root) -> DataFrame:
    return criterion_diagnosis(spark, root)


def chain_step2(spark: SparkSession, root, step1: DataFrame) -> DataFrame:
    return define_criteria(extract_source(spark, root), study_medication_codeset(spark), "med", cohort=step1)


def chain_step3(spark: SparkSession, root, step2: DataFrame) -> DataFrame:
    deaths = extract_source(spark, root).table("death").select("patid")
    return step2.join(deaths, "patid", "left_anti")


def criteria_chain(spark: SparkSession, root) -> DataFrame:
    """Hypertension patients, narrowed to those with study medication, excluding anyone with a death record."""
    src = extract_source(spark, root)
    return chain_step3(spark, src, chain_step2(spark, src, chain_step1(spark, src)))


CRITERIA_CHAIN_SQL = f"""
WITH s1 AS ({HYPERTENSION_TWO_DATES_SQL}),
ev AS (SELECT DISTINCT * FROM ({_MED_EVENTS_SQL}) WHERE patid IN (SELECT patid FROM s1)),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY d NULLS LAST, encounterid NULLS LAST, code) AS rn
      FROM ev)
SELECT patid, encounterid AS encounterid_med, code AS medication_code_med, d AS criterion_med_date
FROM r WHERE rn = 1 AND patid NOT IN (SELECT patid FROM death)
"""


def death_after_index(spark: SparkSession, root) -> DataFrame:
    """Patients of the ICD-in-setting cohort who died within a year after their own index date."""
    src = extract_source(spark, root)
    index = criterion_diagnosis_setting(spark, src)
    return criterion_death(src, "post_death", cohort=index, start=RelativeBound("criterion_any_dx_date"),
                           end=RelativeBound("criterion_any_dx_date", 365))


DEATH_WITHIN_YEAR_OF_INDEX_SQL = f"""
WITH idx AS ({FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL})
SELECT DISTINCT d.patid, d.death_date AS criterion_post_death_date FROM death d JOIN idx USING (patid)
WHERE d.death_date BETWEEN idx.criterion_any_dx_date AND idx.criterion_any_dx_date + INTERVAL 365 DAY
"""
