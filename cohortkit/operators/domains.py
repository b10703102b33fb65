"""Event domains: where each kind of coded event lives and how it is dated.

Every coded-event table is first projected to one event shape,
``(patid, encounterid, code, vocabulary, event_date, enc_type)``, so a single
criterion pipeline serves all domains. A domain names the table, its code and
vocabulary columns, its primary date and the fallback date used when the
primary one is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["patid", "encounterid", "code", "vocabulary", "event_date", "enc_type"]


@dataclass(frozen=True)
class EventDomain:
    """Description of one coded-event table.

    ``output_code`` is the stem of the code column in criterion output
    (``dx`` gives ``dx_<suffix>``). ``setting`` is the care-setting column when
    the table carries it; ``setting_from_encounter`` fetches setting and
    fallback date from the encounter table instead. ``wildcard`` says whether
    a code set of ``*`` may select every code of a vocabulary.
    """

    name: str
    table: str
    code: str
    output_code: str
    date: str
    fallback_date: str | None = None
    vocabulary: str | None = None
    setting: str | None = None
    encounter: str | None = "encounterid"
    patient: str = "patid"
    row_id: str | None = None
    setting_from_encounter: bool = False
    wildcard: bool = False


DIAGNOSIS = EventDomain("diagnosis", "diagnosis", "dx", "dx", "dx_date", "admit_date", "dx_type", "enc_type",
                        row_id="diagnosisid", wildcard=True)
PROCEDURES = EventDomain("procedures", "procedures", "px", "px", "px_date", "admit_date", "px_type", "enc_type",
                         row_id="proceduresid", wildcard=True)
DISPENSING = EventDomain("dispensing", "dispensing", "ndc", "medication_code", "dispense_date",
                         encounter=None, row_id="dispensingid")
PRESCRIBING = EventDomain("prescribing", "prescribing", "rxnorm_cui", "medication_code", "rx_order_date",
                          row_id="prescribingid")
MED_ADMIN = EventDomain("med_admin", "med_admin", "medadmin_code", "medication_code", "medadmin_start_date",
                        vocabulary="medadmin_type", row_id="medadminid")
LAB = EventDomain("lab_result_cm", "lab_result_cm", "lab_loinc", "lab_loinc", "result_date", "lab_order_date",
                  row_id="lab_result_cm_id")
OBS_CLIN = EventDomain("obs_clin", "obs_clin", "obsclin_code", "obsclin_code", "obsclin_start_date", "admit_date",
                       vocabulary="obsclin_type", row_id="obsclinid", setting_from_encounter=True)
IMMUNIZATION = EventDomain("immunization", "immunization", "vx_code", "vx_code", "vx_admin_date", "admit_date",
                           vocabulary="vx_code_type", row_id="immunizationid", setting_from_encounter=True)

PCORNET_DOMAINS = {d.name: d for d in (DIAGNOSIS, PROCEDURES, DISPENSING, PRESCRIBING, MED_ADMIN, LAB, OBS_CLIN,
                                       IMMUNIZATION)}

# The alternative data model keys events by person and visit and codes them by concept id.
OMOP_CONDITION = EventDomain("condition_occurrence", "condition_occurrence", "condition_concept_id",
                             "condition_concept_id", "condition_start_date", patient="person_id",
                             encounter="visit_occurrence_id")
OMOP_PROCEDURE = EventDomain("procedure_occurrence", "procedure_occurrence", "procedure_concept_id",
                             "procedure_concept_id", "procedure_start_date", patient="person_id",
                             encounter="visit_occurrence_id")
OMOP_DRUG = EventDomain("drug_exposure", "drug_exposure", "drug_concept_id", "drug_concept_id",
                        "drug_exposure_start_date", patient="person_id", encounter="visit_occurrence_id")

OMOP_DOMAINS = {d.name: d for d in (OMOP_CONDITION, OMOP_PROCEDURE, OMOP_DRUG)}

# Medication code types are matched in the drug table named by their prefix.
MEDICATION_SOURCES = {"RX": DISPENSING, "PR": PRESCRIBING, "MA": MED_ADMIN}


def date_window_predicate(primary: str, fallback: str | None, start=None, end=None) -> Column | None:
    """Inclusive window on ``coalesce(primary, fallback)``, written so Parquet can push it down.

    ``primary in window OR (primary is null AND fallback in window)`` is the
    same test as a window on the coalesced date, but each arm is a plain range
    on a stored column.
    """
    if start is None and end is None:
        return None

    def in_window(c: Column) -> Column:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (c >= F.lit(start))
        if end is not None:
            cond = cond & (c <= F.lit(end))
        return cond

    pred = in_window(F.col(primary))
    if fallback is not None:
        pred = pred | (F.col(primary).isNull() & in_window(F.col(fallback)))
    return pred


def event_date_fallback(domain: EventDomain) -> Column:
    if domain.fallback_date:
        return F.coalesce(F.col(domain.date), F.col(domain.fallback_date))
    return F.col(domain.date)


def to_event_shape(df: DataFrame, domain: EventDomain, with_row_id: bool = False) -> DataFrame:
    """Project a domain table (already joined to encounter if needed) to the event shape."""
    cols = [
        F.col(domain.patient).alias("patid"),
        (F.col(domain.encounter) if domain.encounter else F.lit(None).cast("string")).alias("encounterid"),
        F.col(domain.code).alias("code"),
        (F.col(domain.vocabulary) if domain.vocabulary else F.lit(None).cast("string")).alias("vocabulary"),
        event_date_fallback(domain).alias("event_date"),
        (F.col("enc_type") if (domain.setting or domain.setting_from_encounter) else
         F.lit(None).cast("string")).alias("enc_type"),
    ]
    if with_row_id:
        cols.append(F.col(domain.row_id).cast("long").alias("source_id") if domain.row_id else
                    F.lit(None).cast("long").alias("source_id"))
    return df.select(*cols)
