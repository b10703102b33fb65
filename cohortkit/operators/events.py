"""Cross-domain event tables: every coded event in one shape, and per-patient counts by domain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.reshape import pivot_wider
from cohortkit.operators.domains import (DIAGNOSIS, DISPENSING, IMMUNIZATION, LAB, MED_ADMIN, MEDICATION_SOURCES,
                                         PCORNET_DOMAINS, PRESCRIBING, PROCEDURES, EventDomain)
from cohortkit.operators.repeats import drop_repeats

UNIFIED_DOMAINS = [DIAGNOSIS, PROCEDURES, PRESCRIBING, DISPENSING, MED_ADMIN, LAB, IMMUNIZATION]

# Tables that hold several vocabularies and name each row's in the way code types do.
TAGGED_TABLES = ["diagnosis", "procedures", "immunization"]


def unified_events(source, domains: list[EventDomain] = UNIFIED_DOMAINS, collapse_repeats: bool = True) -> DataFrame:
    """Stack the coded-event tables as (domain, source_id, patid, encounterid, code, vocabulary, event_date, enc_type).

    Values are as stored. Exact repeats of a source row (same row id) collapse
    to one; nothing else is deduplicated. Callers that deduplicate anyway (on
    patient, domain and date, say) pass ``collapse_repeats=False`` to save a
    shuffle of every event. The immunization setting is not
    looked up here: only tables that carry ``enc_type`` fill it.
    """
    frames = []
    for d in domains:
        df = source.table(d.table)
        date = F.col(d.date)
        if d.fallback_date and d.fallback_date in df.columns:
            date = F.coalesce(date, F.col(d.fallback_date))
        frames.append(df.select(
            F.lit(d.name).alias("domain"), F.col(d.row_id).cast("long").alias("source_id"),
            F.col(d.patient).alias("patid"),
            (F.col(d.encounter) if d.encounter else F.lit(None).cast("string")).alias("encounterid"),
            F.col(d.code).alias("code"),
            (F.col(d.vocabulary) if d.vocabulary else F.lit(None).cast("string")).alias("vocabulary"),
            date.alias("event_date"),
            (F.col(d.setting) if d.setting else F.lit(None).cast("string")).alias("enc_type")))
    stacked = reduce(DataFrame.unionByName, frames)
    if collapse_repeats:
        stacked = drop_repeats(stacked, ["domain", "source_id"])
    return (stacked
            .select("domain", "source_id", "patid", "encounterid", "code", "vocabulary", "event_date", "enc_type"))


def _event_table(codetype: str, domain: str) -> str:
    """The table that a code type is matched in; medication types name theirs by prefix."""
    if domain != "medication":
        return domain
    if codetype[:2] not in MEDICATION_SOURCES:
        raise ValueError(f"medication code types start with {', '.join(MEDICATION_SOURCES)}: {codetype}")
    return MEDICATION_SOURCES[codetype[:2]].name


def match_codeset_table(source, codesets: DataFrame, routes: DataFrame, uncoded: bool = False) -> DataFrame:
    """Events of ``source`` matched to every code set (codeset, codetype, code) that lists their code, each once.

    ``routes`` (codetype, domain, vocab_tag) says where a code type is looked
    up; medication types match in their own drug table. The code ``*`` stands
    for every code of the type's vocabulary (with ``uncoded``, also for rows
    that lack one), and a death type for every death. Each event table is read once. Codes are matched before repeated
    rows are removed, so only matched events are shuffled.
    """
    by_table: dict[str, list[str]] = {}
    for r in routes.select("codetype", "domain").collect():
        by_table.setdefault(_event_table(r.codetype, r.domain), []).append(r.codetype)
    if not by_table:
        raise ValueError("no code sets to match")
    wanted = codesets.join(routes.select("codetype", "vocab_tag"), "codetype").select("codeset", "codetype", "code", "vocab_tag")
    whole_types = {r.codetype for r in wanted.where(F.col("code") == "*").select("codetype").distinct().collect()}
    columns = ["codeset", "domain", "source_id", "patid", "code", "event_date"]
    matched = []
    for table, codetypes in sorted(by_table.items()):
        own = wanted.where(F.col("codetype").isin(codetypes))
        if table == "death":
            deaths = source.table("death").select(
                F.lit(table).alias("domain"), F.lit(None).cast("long").alias("source_id"), "patid",
                F.col("death_source").alias("code"), F.col("death_date").alias("event_date"))
            matched.append(deaths.join(own.select("codeset", F.lit(table).alias("domain")).distinct(), "domain").select(columns))
            continue
        events = unified_events(source, [PCORNET_DOMAINS[table]], collapse_repeats=False)
        events = events if uncoded else events.where(F.col("code").isNotNull())
        listed = own.where(F.col("code") != "*").groupBy("code").agg(F.collect_set("codeset").alias("_sets"))
        if whole_types.isdisjoint(codetypes):
            found = events.join(listed, "code")
        else:
            part = "vocabulary" if table in TAGGED_TABLES else "domain"
            whole = own.where(F.col("code") == "*").groupBy((F.col("vocab_tag") if part == "vocabulary" else F.lit(table)).alias(part)).agg(
                F.collect_set("codeset").alias("_whole"))
            sets = F.array_union(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("_sets", "_whole")])
            found = events.join(listed, "code", "left").join(whole, part, "left").withColumn("_sets", sets)
        matched.append(found.withColumn("codeset", F.explode("_sets")).select(columns))
    return reduce(DataFrame.unionByName, matched).dropDuplicates(columns)


def dated_days_per_domain(events: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per patient with distinct non-null event dates per domain, one column per domain.

    ``columns`` maps output column name to domain name. Dates are first reduced
    to distinct (patient, domain, date) rows with map-side aggregation, then
    counted per domain and pivoted on the listed domains, so no distinct
    aggregate is expanded.
    """
    days = (events.where(F.col("event_date").isNotNull() & F.col("domain").isin(list(columns.values())))
            .select("patid", "domain", "event_date").distinct())
    wide = pivot_wider(days, ["patid"], "domain", list(columns.values()), F.count(F.lit(1)), fill=0)
    return wide.select("patid", *[F.col(dom).cast("long").alias(name) for name, dom in columns.items()])
