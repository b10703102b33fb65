"""Combining cohorts: union, intersection, difference and restriction to a patient list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cohort_union(a: DataFrame, b: DataFrame, key: str = "patid") -> DataFrame:
    """Patients in either cohort, once each."""
    return a.select(key).unionByName(b.select(key)).distinct()


def cohort_intersection(a: DataFrame, b: DataFrame, key: str = "patid") -> DataFrame:
    """Rows of both cohorts joined on the patient key (inner join keeps each side's columns)."""
    return a.join(b, key, "inner")


def exclude_patients(cohort: DataFrame, other: DataFrame, key: str = "patid") -> DataFrame:
    """Rows of ``cohort`` whose patient is absent from ``other``; columns unchanged."""
    return cohort.join(other.select(key), key, "left_anti")


def upload_patient_list(spark: SparkSession, ids, key: str = "patid") -> DataFrame:
    """Turn a small list of ids supplied by an investigator into a one-column DataFrame, duplicates removed.

    Ids are kept as text exactly as given: leading zeros and spaces count.
    """
    rows = [(None if i is None else str(i),) for i in ids]
    return spark.createDataFrame(rows, T.StructType([T.StructField(key, T.StringType())])).distinct()


def patient_list_cohort(patients: DataFrame, demographic: DataFrame, key: str = "patid") -> DataFrame:
    """Listed patients found in the extract, with their site and birth date from ``demographic``."""
    ids = patients.select(key).where(F.col(key).isNotNull()).distinct()
    return demographic.join(ids, key, "left_semi")
