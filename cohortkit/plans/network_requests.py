"""Jobs across sites and facilities: what a network may learn without seeing patient-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import covariates as cov
from cohortkit.operators import network as nw
from cohortkit.operators.codesets import route_by_crosswalk
from cohortkit.operators.disclosure import protected_counts
from cohortkit.operators.domains import MEDICATION_SOURCES
from cohortkit.operators.events import match_codeset_table
from cohortkit.plans.covariate_requests import site_extract_source
from cohortkit.sources.codesets import load_codeset_directory, load_crosswalk
from cohortkit.sources.results import read_result_table, retain_table

REQUEST_TAG = "req"


def pooled_lab_quartiles(spark: SparkSession, root, tag: str = REQUEST_TAG) -> DataFrame:
    """Quartiles of each lab test over all sites, pooled from the summaries that the sites return.

    The sites' summaries are retained as a result table; the network's rows come from that table alone.
    """
    src = site_extract_source(spark, root)
    results = src.table("lab_result_cm").where(F.col("lab_loinc").isNotNull() & F.col("result_num").isNotNull())
    results = results.select("lab_result_cm_id", "patid", "lab_loinc", "result_num").dropDuplicates(["lab_result_cm_id"])
    placed = results.join(src.table("demographic").select("patid", "site"), "patid")
    retain_table(nw.quantile_summaries(placed, "site", "lab_loinc", "result_num"), "lab_result_summaries", tag)
    return nw.pooled_quantiles(read_result_table(spark, "lab_result_summaries", tag), "site", "lab_loinc",
                               {"q25": 0.25, "median": 0.5, "q75": 0.75})


def facility_patient_overlap(spark: SparkSession, root, tag: str = REQUEST_TAG, secret: str = "") -> DataFrame:
    """Estimated patients that each two facilities share, from one summary without patient ids for each facility."""
    encounters = site_extract_source(spark, root).table("encounter")
    retain_table(nw.patient_summaries(encounters, "facilityid", secret=secret), "facility_summaries", tag)
    found = nw.patient_overlap(read_result_table(spark, "facility_summaries", tag), "facilityid")
    return found.select(F.col("facilityid_a").alias("facility_a"), F.col("facilityid_b").alias("facility_b"),
                        "n_a", "n_b", "n_either", "n_both")


def protected_release_table(spark: SparkSession, root) -> DataFrame:
    """Patients by race and ethnicity with totals, safe against working out small counts from the others."""
    labels = site_extract_source(spark, root).table("demographic").select(
        cov.demographic_labels(F.col("race"), cov.RACE_LABELS).alias("race_label"),
        cov.demographic_labels(F.col("hispanic"), cov.HISPANIC_LABELS).alias("hispanic_label"))
    return protected_counts(labels, "race_label", "hispanic_label")


def feasibility_counts(spark: SparkSession, root, folder: str) -> DataFrame:
    """Patients and events that each code set of ``folder`` finds at each site, before a study is designed.

    The folder's ``crosswalks.csv`` alone decides in which table, and under which vocabulary tag, a code type is matched.
    """
    src = site_extract_source(spark, root)
    crosswalk = load_crosswalk(spark, folder)
    if crosswalk is None:
        raise ValueError(f"{folder} holds no crosswalks.csv")
    codesets = load_codeset_directory(spark, folder)
    routes = route_by_crosswalk(codesets, crosswalk)
    sets = codesets.join(routes, "codetype").select("codeset", "domain").distinct().collect()  # a row for each code set
    drug_tables = [d.name for d in MEDICATION_SOURCES.values()]
    matched = match_codeset_table(src, codesets, routes, uncoded=True).withColumn(
        "domain", F.when(F.col("domain").isin(drug_tables), "medication").otherwise(F.col("domain")))
    return nw.patients_and_events_by_site(matched, src.table("demographic"), [(r.codeset, r.domain) for r in sets]).select(
        "codeset", "domain", "site", "n_patients", "n_events")
