"""Ingest and result-table jobs: reading tables by logical name, validating an extract, retained cohorts,
code-set folders and the whole flagship request with its side outputs.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import summary as sm
from cohortkit.operators.codesets import CodeSet, route_by_crosswalk, route_codesets
from cohortkit.operators.criteria import validate_criterion_arguments
from cohortkit.operators.events import match_codeset_table
from cohortkit.operators.validation import VALIDATED_TABLES, validate_extract
from cohortkit.plans import criteria_requests as cr
from cohortkit.plans.covariate_requests import site_extract_source
from cohortkit.sources.cdm import read_cdm_table
from cohortkit.sources.codesets import load_codeset_directory, load_crosswalk
from cohortkit.sources.results import new_run_folder, read_result_table, retain_table, write_results_csv

DEMOGRAPHIC_OUTPUT = ["patid", "birth_date", "sex", "hispanic", "race", "pat_pref_language_spoken", "raw_sex"]


def cdm_table_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The demographic table read by logical name: lower-case names, declared types, site columns dropped."""
    return read_cdm_table(spark, f"{root.rstrip('/')}/demographic.parquet", "demographic")


def cdm_extract_validation(spark: SparkSession, root) -> DataFrame:
    """Row counts, exact repeats, unknown-patient rows and null patient ids of the twelve tables.

    Missing required columns fail the run before any count. The report is
    written as a result file and returned read back.
    """
    src = site_extract_source(spark, root)
    tables = {src.physical_name(n): src.table(n) for n in VALIDATED_TABLES}
    report = validate_extract(tables)
    path = f"{new_run_folder(spark, 'extract_validation')}/report"
    write_results_csv(report.coalesce(1), path)
    return spark.read.schema(report.schema).option("header", "true").csv(path)


EXTRACT_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated,
  {"0" if t == "demographic" else f"(SELECT count(*) FROM {t} WHERE patid NOT IN (SELECT patid FROM demographic) OR patid IS NULL)"}
    AS n_orphans, (SELECT count(*) FROM {t} WHERE patid IS NULL) AS n_null_patid"""
    for t in ["demographic", "encounter", "diagnosis", "procedure_events", "prescribing", "dispensing", "med_admin",
              "lab_result_cm", "vital", "immunization", "lds_address_history", "death"])


REQUEST_TAG = "req"


def retained_cohort_table(spark: SparkSession, root, tag: str = REQUEST_TAG) -> DataFrame:
    """Hypertension patients saved as the result table 'htn_cohort' plus the request tag, replacing it, read back."""
    cohort = cr.extract_source(spark, root).table("diagnosis").where(F.col("dx") == "I10").select("patid").distinct()
    retain_table(cohort, "htn_cohort", tag)
    return read_result_table(spark, "htn_cohort", tag)


RETAINED_COHORT_SQL = "SELECT DISTINCT patid FROM diagnosis WHERE dx = 'I10'"


def codeset_matches(spark: SparkSession, root, folder: str) -> DataFrame:
    """Events and patients per code set of a folder, each code set matched in its routed domain.

    The folder's crosswalk routes the code types, or their prefixes if it has
    none. Every code type is routed first, so an unknown type fails before any
    event table is scanned, and only tables that some code type needs are read.
    """
    codesets, crosswalk = load_codeset_directory(spark, folder), load_crosswalk(spark, folder)
    routes = route_codesets(codesets) if crosswalk is None else route_by_crosswalk(codesets, crosswalk)
    matched = match_codeset_table(cr.extract_source(spark, root), codesets, routes)
    return matched.groupBy("codeset", "domain").agg(F.count(F.lit(1)).alias("n_events"),
                                                    F.count_distinct("patid").alias("n_patients"))


FLAGSHIP_STEPS = ["Start: patients in the extract", "ICD diagnosis in AV/TH/ED/IP", "Study medication 2013-2024"]


def run_flagship_request(spark: SparkSession, root, tag: str = REQUEST_TAG, icd_settings=None,
                         medication_codes=None, diagnosis_codes: CodeSet | None = None, start="2013-01-01", end="2024-12-31",
                         export_dir: str | None = None) -> dict[str, DataFrame]:
    """The flagship two-step request from its parameters, with retained tables, attrition log and exports.

    ``medication_codes`` is a code set, such as one loaded from a file, or a
    list of (code type, code) pairs; ``diagnosis_codes`` is the code set of step 1.
    Arguments and code sets are validated before any table is scanned. Both
    steps are retained as result tables named with the request tag
    (replacing tables of the same name), the attrition log counts distinct
    patients at the start and after each step, an empty cohort warns, and
    the final cohort and attrition log are exported as CSV. The attrition log
    (three rows) is computed once and both warns and is written from there.
    """
    src = cr.extract_source(spark, root)
    settings = list(icd_settings or cr.ICD_SETTINGS)
    meds = medication_codes if medication_codes is not None else ([("RX11", c) for c in cr.GLP_NDC] + [("PR00", c) for c in cr.GLP_RXNORM]
                                + [("MA11", c) for c in cr.GLP_ADMIN])
    icd = diagnosis_codes or cr.icd_any_codeset(spark)
    glp = meds if isinstance(meds, CodeSet) else CodeSet.from_pairs(spark, meds, "any_glp")
    icd.domain()
    glp.domain()
    validate_criterion_arguments("any_glp", start, end, 1, 0, "first", "interior", None)

    step1 = cr.define_criteria(src, icd, "any_dx", settings=settings)
    step1 = retain_table(step1, "flagship_step1", tag)
    step2 = cr.define_criteria(src, glp, "any_glp", cohort=step1, start=start, end=end)
    step2 = retain_table(step2, "flagship_step2", tag)
    steps = [(1, FLAGSHIP_STEPS[0], src.table("demographic").select("patid")), (2, FLAGSHIP_STEPS[1], step1),
             (3, FLAGSHIP_STEPS[2], step2)]
    log = sm.attrition_counts(steps).orderBy("step_number").collect()
    for row in log[1:]:
        if row.num_pts == 0:
            warnings.warn(f"cohort after '{row.attrition_step}' of request {tag} is empty", RuntimeWarning,
                          stacklevel=2)
    attrition = spark.createDataFrame(log, sm.attrition_counts(steps).schema)
    out = export_dir or new_run_folder(spark, f"flagship_{tag}")
    write_results_csv(step2, f"{out}/final_cohort")
    write_results_csv(attrition.coalesce(1), f"{out}/attrition")
    return {"step1": step1, "step2": step2, "attrition": attrition}


def flagship_job(spark: SparkSession, root) -> DataFrame:
    """The flagship request run end to end; returns the retained final cohort."""
    return run_flagship_request(spark, root)["step2"]


def flagship_from_folder(spark: SparkSession, root, folder: str, diagnoses: str = "icd_any",
                         drugs: str = "any_glp") -> DataFrame:
    """The flagship request with both code sets taken from a folder, as tables that events are joined with."""
    held = load_codeset_directory(spark, folder).cache()  # small, and looked into several times
    icd, glp = [CodeSet(held.where(F.col("codeset") == name), None, name) for name in (diagnoses, drugs)]
    return run_flagship_request(spark, root, diagnosis_codes=icd, medication_codes=glp)["step2"]
