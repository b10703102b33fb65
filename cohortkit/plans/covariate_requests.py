"""Covariate jobs of the study: each takes (spark, extract folder) and returns a DataFrame.

Study end is 2024-12-31 with a five-year address look-back. Each job has a
DuckDB statement beside it stating the same result, as a test of the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import covariates as cov
from cohortkit.operators.reshape import pivot_wider
from cohortkit.plans.criteria_requests import FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL, extract_source, criterion_diagnosis_setting
from cohortkit.sources.cdm import CdmSource

STUDY_END = dt.date(2024, 12, 31)
ADDRESS_LOOKBACK_YEARS = 5
# Indicator columns of the demographic profile: (column, field, values that give 1).
PROFILE_MAPPINGS = [("female", "sex", ["F"]), ("male", "sex", ["M"]), ("hispanic", "hispanic", ["Y"]),
                    ("race_white", "race", ["05"]), ("race_black", "race", ["03"])]
# Codes flagged in free-text drug names.
INSULIN_TEXT = "insulin"
GLP1_TEXT = "glutide"


def site_extract_source(spark: SparkSession, root) -> CdmSource:
    """The extract with site columns kept, for multi-site work."""
    if isinstance(root, CdmSource):
        return CdmSource(spark, root.root, root.name_map, root.fmt, keep_site=True)
    return CdmSource(spark, root, keep_site=True)


def patient_demographics(spark: SparkSession, root) -> DataFrame:
    """Demographic covariates of the ICD-in-setting cohort at study end, with index-date calendar parts."""
    src = extract_source(spark, root)
    return cov.patient_demographics(criterion_diagnosis_setting(spark, src), src.table("demographic"), STUDY_END,
                                    "criterion_any_dx_date")


_LABEL_SQL = """CASE {c} {cases} WHEN 'NI' THEN 'No Information' WHEN 'UN' THEN 'Unknown' WHEN 'OT' THEN 'Other'
  ELSE 'Missing' END"""

DEMOGRAPHICS_SQL = f"""
WITH c AS ({FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL}),
j AS (SELECT c.patid, d.birth_date, CAST(date_diff('day', d.birth_date, DATE '2024-12-31') AS INTEGER) AS days,
             d.sex, d.hispanic, d.race, c.criterion_any_dx_date AS idx
      FROM c JOIN demographic d USING (patid)),
a AS (SELECT *, CAST(floor(days / 365.25::DOUBLE) AS INTEGER) AS age FROM j)
SELECT patid, birth_date, days AS age_at_end_days, age AS age_at_end,
  CASE WHEN age IS NULL OR age < 0 OR age >= 110 THEN 'Missing' WHEN age >= 75 THEN 'Adults 75+'
       WHEN age >= 65 THEN 'Adults 65-74' WHEN age >= 55 THEN 'Adults 55-64' WHEN age >= 35 THEN 'Adults 35-54'
       WHEN age >= 20 THEN 'Adults 20-34' WHEN age >= 10 THEN 'Children 10-19' ELSE 'Children 0-9' END AS age_cat,
  {_LABEL_SQL.format(c="sex", cases="WHEN 'A' THEN 'Ambiguous' WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'")}
    AS sex_label,
  {_LABEL_SQL.format(c="race", cases=
    "WHEN '01' THEN 'American Indian or Alaska Native' WHEN '02' THEN 'Asian' WHEN '03' THEN "
    "'Black or African American' WHEN '04' THEN 'Native Hawaiian or Other Pacific Islander' WHEN '05' THEN "
    "'White' WHEN '06' THEN 'Multiple Race' WHEN '07' THEN 'Refuse to answer'")} AS race_label,
  {_LABEL_SQL.format(c="hispanic", cases="WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' WHEN 'R' THEN 'Refuse to answer'")}
    AS hispanic_label,
  race, hispanic, sex, CAST(year(idx) AS INTEGER) AS year_of_hei, CAST(month(idx) AS INTEGER) AS month_of_hei,
  CAST(year(idx) AS VARCHAR) || '-' || CAST(month(idx) AS VARCHAR) AS year_month_of_hei
FROM a
"""


def patient_address(spark: SparkSession, root) -> DataFrame:
    """Each patient's best address in the five years to study end, valid states first."""
    src = extract_source(spark, root)
    return cov.patient_address(src.table("demographic"), src.table("lds_address_history"), STUDY_END,
                               ADDRESS_LOOKBACK_YEARS)


BEST_ADDRESS_SQL = """
WITH c AS (
  SELECT a.*, (address_state IS NOT NULL AND address_state NOT IN ('NI', 'Missing', 'YY', 'ZZ', 'UN')) AS good_state
  FROM lds_address_history a
  WHERE address_zip5 IS NOT NULL AND address_zip5 NOT IN ('99999', '00000', 'Missing')
    AND address_period_start IS NOT NULL
    AND (address_period_end IS NULL OR address_period_end > DATE '2019-12-31')
    AND patid IN (SELECT patid FROM demographic)),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY good_state DESC, (address_period_end IS NULL) DESC,
      address_period_end DESC, address_period_start DESC, addressid DESC) AS rn FROM c)
SELECT patid, address_zip5, address_state, address_period_end, address_period_start, addressid FROM r WHERE rn = 1
"""


def address_validity(spark: SparkSession, root) -> DataFrame:
    """Usable ZIP, state, either and both flags for each patient's chosen address."""
    return cov.address_validity(patient_address(spark, root))


ADDRESS_VALIDITY_SQL = f"""
WITH a AS ({BEST_ADDRESS_SQL}),
f AS (SELECT patid,
  CASE WHEN address_zip5 IS NOT NULL AND address_zip5 NOT IN ('99999', '00000', 'Missing') THEN 'Yes' END AS z,
  CASE WHEN address_state IS NOT NULL AND address_state NOT IN ('NI', 'Missing', 'YY', 'ZZ', 'UN') THEN 'Yes' END AS s
  FROM a)
SELECT patid, z AS valid_zip, s AS valid_state,
  CASE WHEN z IS NOT NULL OR s IS NOT NULL THEN 'Yes' END AS valid_zip_or_state,
  CASE WHEN z IS NOT NULL AND s IS NOT NULL THEN 'Yes' END AS valid_zip_and_state FROM f
"""


def hypertension_encounters(src: CdmSource) -> DataFrame:
    """Cohort encounters of the payer job: distinct (patid, encounterid) of 'I10' diagnoses."""
    return src.table("diagnosis").where(F.col("dx") == "I10").select("patid", "encounterid").distinct()


def patient_payer(spark: SparkSession, root) -> DataFrame:
    """Payer category at each patient's latest hypertension encounter that has a known payer."""
    src = extract_source(spark, root)
    return cov.patient_payer(hypertension_encounters(src), src.table("encounter"))


_PAYER_CAT_SQL = """CASE {c} WHEN '1' THEN 'Medicare' WHEN '11' THEN 'Medicare' WHEN '2' THEN 'Medicaid'
  WHEN '21' THEN 'Medicaid' WHEN '5' THEN 'Private' WHEN '51' THEN 'Private' WHEN '6' THEN 'Private'
  WHEN '3' THEN 'Other' WHEN '8' THEN 'Other' WHEN '9' THEN 'Other' WHEN 'OT' THEN 'Other'
  WHEN 'NI' THEN 'Missing' WHEN 'UN' THEN 'Missing' END"""
_PAYER_RANK_SQL = """CASE {c} WHEN 'Medicare' THEN 1 WHEN 'Medicaid' THEN 1 WHEN 'Private' THEN 2
  WHEN 'Other' THEN 3 ELSE 4 END"""

LATEST_PAYER_SQL = f"""
WITH ce AS (SELECT DISTINCT patid, encounterid FROM diagnosis WHERE dx = 'I10'),
e AS (SELECT e.patid, e.encounterid, e.admit_date,
        {_PAYER_CAT_SQL.format(c="e.payer_type_primary")} AS c1,
        {_PAYER_CAT_SQL.format(c="e.payer_type_secondary")} AS c2
      FROM encounter e JOIN ce ON e.patid = ce.patid AND e.encounterid = ce.encounterid),
r AS (SELECT *, {_PAYER_RANK_SQL.format(c="c1")} AS r1, {_PAYER_RANK_SQL.format(c="c2")} AS r2 FROM e),
k AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY admit_date DESC, encounterid) AS rn
      FROM r WHERE r1 <> 4 OR r2 <> 4)
SELECT patid, encounterid AS encounterid_payer, admit_date AS payer_date,
  CAST(CASE WHEN r1 <> r2 THEN least(r1, r2) END AS INTEGER) AS payer_rank,
  CASE WHEN r2 < r1 THEN c2 ELSE c1 END AS payer_cat
FROM k WHERE rn = 1
"""


def cohort_follow_up(spark: SparkSession, root) -> DataFrame:
    """Follow-up from first to last admission of every patient with encounters."""
    src = site_extract_source(spark, root)
    cohort = cov.encounter_span_cohort(src.table("encounter"), src.table("demographic"), "all_enc")
    return cov.cohort_follow_up(cohort)


FOLLOW_UP_SQL = """
WITH s AS (SELECT patid, min(admit_date) AS start_date, max(admit_date) AS end_date FROM encounter GROUP BY patid)
SELECT d.site, s.patid, 'all_enc' AS cohort_id, start_date, end_date,
  CAST(date_diff('day', start_date, end_date) AS DOUBLE) AS fu_diff,
  round(CAST(date_diff('day', start_date, end_date) AS DOUBLE) / 365.25, 3) AS fu
FROM s LEFT JOIN demographic d USING (patid)
"""


def cohort_demographic_profile(spark: SparkSession, root) -> DataFrame:
    """Indicator columns, age at cohort entry and at first visit for the follow-up cohort."""
    src = site_extract_source(spark, root)
    cohort = cov.encounter_span_cohort(src.table("encounter"), src.table("demographic"), "all_enc")
    return cov.cohort_demographic_profile(cohort, src.table("demographic"), src.table("encounter"),
                                          PROFILE_MAPPINGS)


DEMOGRAPHIC_PROFILE_SQL = """
WITH s AS (SELECT patid, min(admit_date) AS start_date FROM encounter GROUP BY patid)
SELECT d.site, s.patid, 'all_enc' AS cohort_id,
  CAST(CASE WHEN d.sex IN ('F') THEN 1 ELSE 0 END AS INTEGER) AS female,
  CAST(CASE WHEN d.sex IN ('M') THEN 1 ELSE 0 END AS INTEGER) AS male,
  CAST(CASE WHEN d.hispanic IN ('Y') THEN 1 ELSE 0 END AS INTEGER) AS hispanic,
  CAST(CASE WHEN d.race IN ('05') THEN 1 ELSE 0 END AS INTEGER) AS race_white,
  CAST(CASE WHEN d.race IN ('03') THEN 1 ELSE 0 END AS INTEGER) AS race_black,
  round_even(date_diff('day', d.birth_date, s.start_date) / 365.25::DOUBLE, 2) AS age_cohort_entry,
  round_even(date_diff('day', d.birth_date, s.start_date) / 365.25::DOUBLE, 2) AS age_first_visit
FROM s JOIN demographic d USING (patid)
"""


def age_at_first_visit(spark: SparkSession, root) -> DataFrame:
    """Age in years at each patient's earliest admission, per site."""
    src = site_extract_source(spark, root)
    return cov.age_at_first_visit(src.table("encounter"), src.table("demographic"))


AGE_AT_FIRST_VISIT_SQL = """
SELECT d.site, e.patid, min(e.admit_date) AS first_admit_date,
  round_even(date_diff('day', any_value(d.birth_date), min(e.admit_date)) / 365.25::DOUBLE, 2) AS age_at_first_visit
FROM encounter e JOIN demographic d USING (patid) GROUP BY d.site, e.patid
"""


def add_site(spark: SparkSession, root) -> DataFrame:
    """Every encounter with its patient's site."""
    src = site_extract_source(spark, root)
    return cov.add_site(src.table("encounter").select("encounterid", "patid"), src.table("demographic")) \
        .select("encounterid", "patid", "site")


ADD_SITE_SQL = """
SELECT e.encounterid, e.patid, d.site FROM encounter e LEFT JOIN demographic d USING (patid)
"""


def dates_to_ages(spark: SparkSession, root) -> DataFrame:
    """Diagnosis rows with each date replaced by the patient's age in days on it."""
    src = extract_source(spark, root)
    return cov.dates_to_ages(src.table("diagnosis"), src.table("demographic"))


DIAGNOSIS_AGES_SQL = """
SELECT x.diagnosisid, x.patid, x.encounterid, x.enc_type,
  CAST(date_diff('day', d.birth_date, x.admit_date) AS INTEGER) AS admit_date, x.providerid, x.dx, x.dx_type,
  CAST(date_diff('day', d.birth_date, x.dx_date) AS INTEGER) AS dx_date, x.dx_source, x.dx_origin, x.pdx, x.raw_dx
FROM diagnosis x LEFT JOIN demographic d USING (patid)
"""


def admit_time_window(spark: SparkSession, root) -> DataFrame:
    """Admission timestamp from date and 'HH:MM' text, and the end of the 12-hour window after it."""
    enc = extract_source(spark, root).table("encounter")
    ts = cov.admission_timestamp(F.col("admit_date"), F.col("admit_time"))
    return (enc.select("encounterid", ts.alias("admit_ts"))
            .withColumn("window_end", F.col("admit_ts") + F.expr("INTERVAL 12 HOURS")))


ADMIT_WINDOW_SQL = """
WITH t AS (SELECT encounterid, CAST(admit_date AS TIMESTAMP) + CASE
    WHEN regexp_full_match(admit_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
    THEN to_minutes(CAST(substr(admit_time, 1, 2) AS INTEGER) * 60 + CAST(substr(admit_time, 4, 2) AS INTEGER))
    ELSE INTERVAL 0 MINUTE END AS admit_ts FROM encounter)
SELECT encounterid, admit_ts, admit_ts + INTERVAL 12 HOUR AS window_end FROM t
"""


def medication_text_flags(spark: SparkSession, root) -> DataFrame:
    """Orders whose free-text drug name mentions insulin or a GLP-1 agonist, ignoring case."""
    rx = extract_source(spark, root).table("prescribing").select("prescribingid", "raw_rx_med_name") \
        .dropDuplicates(["prescribingid"])
    name = F.col("raw_rx_med_name")
    return rx.select("prescribingid", cov.flag_text_matches(name, INSULIN_TEXT).alias("is_insulin"),
                     cov.flag_text_matches(name, GLP1_TEXT).alias("is_glp1"))


MEDICATION_FLAGS_SQL = """
SELECT DISTINCT prescribingid, contains(lower(raw_rx_med_name), 'insulin') AS is_insulin,
  contains(lower(raw_rx_med_name), 'glutide') AS is_glp1 FROM prescribing
"""


# Care settings counted one by one in the visit covariates; every other setting, null included, is 'other'.
VISIT_SETTINGS = ["AV", "ED", "IP", "TH", "OS", "OA"]
VISIT_LOOKBACK_DAYS = 365


def visit_type_counts(spark: SparkSession, root) -> DataFrame:
    """Visit-based covariates: per ICD-in-setting patient, encounters per care setting in the year before index.

    Encounters dated from index - 365 days up to the day before the index
    date count; one column per listed setting plus ``other``, 0 when none.
    Encounters are counted per patient, day and setting before they meet the cohort.
    """
    src = extract_source(spark, root)
    index = criterion_diagnosis_setting(spark, src).select("patid", F.col("criterion_any_dx_date").alias("idx"))
    enc = src.table("encounter").select("patid", "encounterid", "admit_date", "enc_type")
    setting = F.when(F.col("enc_type").isin(VISIT_SETTINGS), F.col("enc_type")).otherwise(F.lit("other"))
    days = enc.groupBy("patid", "admit_date", setting.alias("setting")).agg(F.count_distinct("encounterid").alias("n"))
    prior = days.join(index, "patid").where((F.col("admit_date") < F.col("idx"))
                                            & (F.col("admit_date") >= F.date_sub("idx", VISIT_LOOKBACK_DAYS)))
    names = VISIT_SETTINGS + ["other"]
    wide = pivot_wider(prior, ["patid"], "setting", names, F.sum("n"), fill=0)
    return (index.select("patid").join(wide, "patid", "left").fillna(0, subset=names)
            .select("patid", *[F.col(n).cast("long").alias(f"visits_{n.lower()}") for n in names]))


VISIT_COUNTS_SQL = f"""
WITH idx AS (SELECT patid, criterion_any_dx_date AS d FROM ({FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL})),
e AS (SELECT DISTINCT e.patid, e.encounterid,
        CASE WHEN e.enc_type IN ('AV', 'ED', 'IP', 'TH', 'OS', 'OA') THEN e.enc_type ELSE 'other' END AS s
      FROM encounter e JOIN idx USING (patid)
      WHERE e.admit_date < idx.d AND e.admit_date >= idx.d - INTERVAL 365 DAY)
SELECT idx.patid,
  count(e.encounterid) FILTER (WHERE s = 'AV') AS visits_av, count(e.encounterid) FILTER (WHERE s = 'ED') AS visits_ed,
  count(e.encounterid) FILTER (WHERE s = 'IP') AS visits_ip, count(e.encounterid) FILTER (WHERE s = 'TH') AS visits_th,
  count(e.encounterid) FILTER (WHERE s = 'OS') AS visits_os, count(e.encounterid) FILTER (WHERE s = 'OA') AS visits_oa,
  count(e.encounterid) FILTER (WHERE s = 'other') AS visits_other
FROM idx LEFT JOIN e USING (patid) GROUP BY idx.patid
"""
