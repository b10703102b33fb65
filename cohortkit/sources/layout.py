"""Physical layout for repeated cohort work: an extract saved bucketed and sorted by patient.

Nearly every job aggregates or joins by ``patid``. When the same extract is
queried many times, saving its tables once as catalog tables bucketed by
``patid`` (the same bucket count for every table) lets Spark read matching
buckets side by side: per-patient aggregates and patient joins between these
tables then run without a shuffle of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortkit.sources.cdm import CdmSource

PATIENT_TABLES = ["demographic", "encounter", "diagnosis", "procedures", "prescribing", "dispensing", "med_admin",
                  "lab_result_cm", "vital", "immunization", "lds_address_history", "death"]


def write_bucketed_extract(spark: SparkSession, source: CdmSource, database: str, buckets: int,
                           tables: Sequence[str] = PATIENT_TABLES) -> CdmSource:
    """Save ``tables`` of ``source`` into ``database``, bucketed and sorted by patient; return a source over them.

    Tables are saved under their logical names; a table of that name already
    in ``database`` is an error rather than being replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in tables:
        (source.table(name).write.format("parquet").bucketBy(buckets, "patid").sortBy("patid")
         .saveAsTable(f"{database}.{name}"))
    return CdmSource(spark, database, name_map={n: n for n in tables}, fmt="table", keep_site=source.keep_site)
