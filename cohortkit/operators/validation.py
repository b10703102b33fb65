"""Ingest validation of a site extract: row counts, exact repeats and rows of unknown patients.

Every table is checked in the same job. Exact repeats (all columns compared,
nulls equal) are counted without shuffling whole tables: rows are grouped by a
64-bit hash of all columns, and a broadcast bitmap marks the hashes that
several rows share. Only rows whose hash is marked (repeats, and a few that
look like them) are shuffled whole and compared, so the count stays exact.
Rows are counted for each patient before those are looked up in the
demographic table, so the shuffle carries patients, not rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALIDATED_TABLES = ["demographic", "encounter", "diagnosis", "procedures", "prescribing", "dispensing",
                    "med_admin", "lab_result_cm", "vital", "immunization", "lds_address_history", "death"]

# The bitmap of shared hashes: a row for each value of a hash's upper 19 bits, with 64 bits for its lower 6.
# However many rows repeat, it has at most 2^19 rows and can be broadcast.
HASH_GROUP, HASH_BIT = "shiftrightunsigned(_hash, 45)", "shiftleft(1L, CAST(_hash & 63 AS INT))"


def likely_repeats(df: DataFrame) -> DataFrame:
    """All rows of ``df`` that occur more than once, and a few others."""
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marks = shared.groupBy(F.expr(HASH_GROUP).alias("_group")).agg(F.bit_or(F.expr(HASH_BIT)).alias("_marks"))
    return (hashed.withColumn("_group", F.expr(HASH_GROUP)).join(F.broadcast(marks), "_group")
            .where(F.expr(f"_marks & {HASH_BIT} != 0")).select(*df.columns))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: ``n_repeated`` = rows minus distinct rows, all columns compared."""
    copies = likely_repeats(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return copies.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("n_repeated"))


def table_checks(name: str, df: DataFrame, patients: DataFrame | None) -> DataFrame:
    """One row: table_name, n_rows, n_repeated, n_orphans, n_null_patid."""
    per_patient = df.groupBy("patid").agg(F.count(F.lit(1)).alias("_n"))
    if patients is None:
        per_patient = per_patient.withColumn("_known", F.lit(True))
    else:
        per_patient = per_patient.join(patients.withColumn("_known", F.lit(True)), "patid", "left")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0)).cast("long")
    counts = per_patient.agg(total(F.lit(True)).alias("n_rows"), total(F.col("_known").isNull()).alias("n_orphans"),
                             total(F.col("patid").isNull()).alias("n_null_patid"))
    key = F.lit(name).alias("table_name")
    return (counts.select(key, "*").join(repeated_rows(df).select(key, "n_repeated"), "table_name")
            .select("table_name", "n_rows", F.col("n_repeated").cast("long"), "n_orphans", "n_null_patid"))


def validate_extract(tables: dict[str, DataFrame], demographic: str = "demographic") -> DataFrame:
    """Validation rows for every table given; orphans are patids absent from ``demographic`` (0 for it)."""
    patients = tables[demographic].select("patid").where(F.col("patid").isNotNull()).distinct()
    rows = [table_checks(name, df, None if name == demographic else patients) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)
