"""Cohort criteria: which patients have coded events, and which event indexes them.

``define_criteria`` runs the whole criterion on any event domain:

1. restrict to a prior cohort, if one is given;
2. match codes exactly, or every code of a vocabulary when all codes are ``*``;
3. filter by care setting;
4. date each event by its primary date, else its fallback, and apply inclusive
   bounds (literal dates, or columns of the cohort for per-patient windows);
5. with ``min_dates`` above 1, keep patients with that many distinct dates and
   apply the separation rule;
6. pick the first, last, a seeded random, or all surviving events per patient.

Plan shape. Picks are computed as ``min`` over an ordering struct in an
aggregate (sort-based, as struct buffers are), so map-side partial
aggregation reduces a patient's events to one row per task before the
shuffle: a catch-all patient holding a large share of all rows never lands
whole in one task. When only membership is used downstream, Catalyst prunes
the struct and the pick becomes a plain group-by on the patient. When distinct dates must be counted,
events are first reduced to one row per patient and day (partial aggregation
again), so the per-patient window that follows is bounded by the number of
days a patient has events on, not by their number of events. Cohort
membership is a semi-join, which the optimizer pushes below the reduction.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.codesets import CodeSet, join_codeset, join_concept_set
from cohortkit.operators.domains import (MEDICATION_SOURCES, PCORNET_DOMAINS, EventDomain,
                                         date_window_predicate, to_event_shape)

PICKS = ("first", "last", "random", "all")
SEPARATIONS = ("interior", "span")


@dataclass(frozen=True)
class RelativeBound:
    """A bound taken from a column of the cohort, shifted by ``days``."""

    column: str
    days: int = 0

    def expr(self) -> Column:
        c = F.col(self.column)
        return F.date_add(c, self.days) if self.days else c


def parse_bound(value):
    """Accept ``None``, a ``date``, an ISO ``YYYY-MM-DD`` or US ``MM/DD/YYYY`` string, or a RelativeBound."""
    if value is None or isinstance(value, RelativeBound):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
            try:
                return _dt.datetime.strptime(value, fmt).date()
            except ValueError:
                pass
        raise ValueError(f"cannot read date bound {value!r}; give a date, 'YYYY-MM-DD', 'MM/DD/YYYY' or "
                         "a RelativeBound")
    raise TypeError(f"unsupported date bound {value!r}")


def validate_criterion_arguments(suffix: str, start, end, min_dates: int, min_separation: int, pick: str,
                                 separation: str, cohort: DataFrame | None):
    if not isinstance(suffix, str) or not suffix:
        raise ValueError("criterion suffix must be non-empty text")
    if not isinstance(min_dates, int) or isinstance(min_dates, bool) or min_dates < 1:
        raise ValueError("min_dates must be an integer >= 1")
    if not isinstance(min_separation, int) or isinstance(min_separation, bool) or min_separation < 0:
        raise ValueError("min_separation must be an integer >= 0")
    if pick not in PICKS:
        raise ValueError(f"pick must be one of {PICKS}")
    if separation not in SEPARATIONS:
        raise ValueError(f"separation must be one of {SEPARATIONS}")
    lo, hi = parse_bound(start), parse_bound(end)
    if isinstance(lo, _dt.date) and isinstance(hi, _dt.date) and not lo < hi:
        raise ValueError(f"start bound {lo} must be strictly before end bound {hi}")
    for b in (lo, hi):
        if isinstance(b, RelativeBound):
            if cohort is None:
                raise ValueError("a bound taken from a cohort column needs a cohort")
            if b.column not in cohort.columns:
                raise ValueError(f"cohort has no column {b.column!r} for a date bound")
    if cohort is not None and "patid" not in cohort.columns:
        raise ValueError("a cohort needs a patid column")
    return lo, hi


def _ordering_key(pick: str, seed: int) -> Column:
    """Struct whose minimum is the picked event; nulls sort last in every field.

    The fields that order the events also carry them (encounter, code,
    setting and, except for 'last', the date), so the struct stays small.
    """
    d, enc, code, setting = F.col("event_date"), F.col("encounterid"), F.col("code"), F.col("enc_type")
    fields = []
    if pick == "random":
        fields.append(F.xxhash64(F.lit(seed), F.col("patid"), enc, code, d, setting).alias("k_hash"))
    fields += [d.isNull().alias("k_date_null"),
               (-F.unix_date(d)).alias("k_date_desc") if pick == "last" else d.alias("k_date"),
               enc.isNull().alias("k_enc_null"), enc.alias("p_enc"), code.isNull().alias("k_code_null"),
               code.alias("p_code"), setting.isNull().alias("k_setting_null"), setting.alias("p_setting")]
    if pick == "last":
        fields.append(d.alias("k_date"))
    return F.struct(*fields)


def _separation_filter(min_separation: int) -> Column:
    a = F.datediff(F.col("event_date"), F.col("_first"))
    b = F.datediff(F.col("_last"), F.col("event_date"))
    a1 = F.when((a == 0) & (b > 0), F.lit(1)).otherwise(a)
    b1 = F.when((b == 0) & (a > 0), F.lit(1)).otherwise(b)
    return (a1 >= min_separation) & (b1 >= min_separation)


#: Days in a block of the calendar; a block's covered days are the bits of one number.
BLOCK_DAYS = 60


def join_relative_window(df: DataFrame, cohort: DataFrame, lo, hi) -> DataFrame:
    """Keep rows inside any of the patient's cohort windows; each row at most once.

    With one relative bound, only the patient's widest window matters. With
    two, the windows are laid over the calendar: for each patient and block of
    days, one number says which days some window covers. A row looks up its
    day there, so it meets one number however many windows the patient has.
    """
    day = F.unix_date("event_date")
    if isinstance(lo, RelativeBound) and isinstance(hi, RelativeBound):
        bounds = cohort.select("patid", F.unix_date(lo.expr()).alias("_lo"), F.unix_date(hi.expr()).alias("_hi")).where("_lo <= _hi")
        block = lambda c: F.floor(c / BLOCK_DAYS).cast("int")
        start = F.col("_block") * BLOCK_DAYS
        first, last = F.greatest(F.col("_lo") - start, F.lit(0)), F.least(F.col("_hi") - start, F.lit(BLOCK_DAYS - 1))
        one = F.lit(1).cast("long")
        days = F.call_function("shiftleft", one, last + 1) - F.call_function("shiftleft", one, first)
        covered = (bounds.distinct().withColumn("_block", F.explode(F.sequence(block(F.col("_lo")), block(F.col("_hi")))))
                   .groupBy("patid", "_block").agg(F.bit_or(days).alias("_days")).alias("_b"))
        return df.alias("_e").join(covered, (F.col("_e.patid") == F.col("_b.patid")) & (block(day) == F.col("_b._block"))
                                   & (F.getbit("_b._days", F.pmod(day, F.lit(BLOCK_DAYS))) == 1), "left_semi")
    widest = F.min(lo.expr()) if isinstance(lo, RelativeBound) else F.max(hi.expr())
    inside = (F.col("_e.event_date") >= F.col("_b._bound")) if isinstance(lo, RelativeBound) else (F.col("_e.event_date") <= F.col("_b._bound"))
    bounds = cohort.groupBy("patid").agg(widest.alias("_bound")).alias("_b")
    return df.alias("_e").join(bounds, (F.col("_e.patid") == F.col("_b.patid")) & inside, "left_semi")


def criterion_after_index(events: DataFrame, index: Column, wanted: Column, days: int, *, suffix: str, code_name: str) -> DataFrame:
    """Each patient's first ``wanted`` event from the day of the first ``index`` event on, up to ``days`` later.

    Both criteria are conditions on the same events, in the event shape, so
    their table is read once; events are reduced to patient and day before a
    patient's days meet. Gives the same rows as two criteria in a row, the
    second with bounds relative to the first.
    """
    day = (events.where((index | wanted) & F.col("event_date").isNotNull()).groupBy("patid", "event_date")
           .agg(F.max(F.coalesce(index, F.lit(False))).alias("_is_index"), F.min(F.when(wanted, _ordering_key("first", 0))).alias("_key")))
    first = F.min(F.when(F.col("_is_index"), F.col("event_date"))).over(Window.partitionBy("patid"))
    picked = (day.withColumn("_first", first).where(F.col("_key").isNotNull() & F.datediff("event_date", "_first").between(0, days))
              .groupBy("patid").agg(F.min("_key").alias("_key")))
    return picked.select("patid", F.col("_key.p_enc").alias(f"encounterid_{suffix}"), F.col("_key.p_code").alias(f"{code_name}_{suffix}"),
                         F.col("_key.k_date").alias(f"criterion_{suffix}_date"))


def criterion_from_events(events: DataFrame, *, suffix: str, code_name: str, cohort: DataFrame | None = None,
                          start=None, end=None, min_dates: int = 1, min_separation: int = 0,
                          separation: str = "interior", pick: str = "first", keep_setting: bool = False,
                          seed: int = 42, patient_name: str = "patid",
                          encounter_name: str = "encounterid") -> DataFrame:
    """Steps 4-6 of a criterion on events already in the event shape.

    ``events`` has columns patid, encounterid, code, event_date, enc_type and is
    already code-matched and setting-filtered. Literal bounds are applied here
    too, so callers may pass unfiltered events.
    """
    lo, hi = validate_criterion_arguments(suffix, start, end, min_dates, min_separation, pick, separation,
                                          cohort)
    ev = events.select("patid", "encounterid", "code", "event_date", "enc_type")
    literal = date_window_predicate("event_date", None,
                                    lo if isinstance(lo, _dt.date) else None,
                                    hi if isinstance(hi, _dt.date) else None)
    if literal is not None:
        ev = ev.where(literal)
    relative = isinstance(lo, RelativeBound) or isinstance(hi, RelativeBound)
    patients = cohort.select("patid").distinct() if cohort is not None else None

    if pick == "all":
        rows = ev.distinct()
        if relative:
            rows = join_relative_window(rows, cohort, lo, hi)
        elif patients is not None:
            rows = rows.join(patients, "patid", "left_semi")
        if min_dates > 1:
            summary = (rows.where(F.col("event_date").isNotNull()).groupBy("patid")
                       .agg(F.count_distinct("event_date").alias("_n"), F.min("event_date").alias("_first"),
                            F.max("event_date").alias("_last"))
                       .where(F.col("_n") >= min_dates))
            if separation == "span":
                summary = summary.where(F.datediff("_last", "_first") >= min_separation)
            rows = rows.join(summary, "patid").where(F.col("event_date").isNotNull())
            if separation == "interior":
                rows = rows.where(_separation_filter(min_separation))
        picked = rows
    else:
        keyed = ev.select("patid", "event_date", _ordering_key(pick, seed).alias("_key"))
        if min_dates == 1 and not relative:
            best = keyed.groupBy("patid").agg(F.min("_key").alias("_key"))
        else:
            day = keyed
            if min_dates > 1:
                day = day.where(F.col("event_date").isNotNull())
            day = day.groupBy("patid", "event_date").agg(F.min("_key").alias("_key"))
            if relative:
                day = join_relative_window(day, cohort, lo, hi)
            if min_dates > 1:
                w = Window.partitionBy("patid")
                day = (day.withColumn("_n", F.count("event_date").over(w))
                       .withColumn("_first", F.min("event_date").over(w))
                       .withColumn("_last", F.max("event_date").over(w))
                       .where(F.col("_n") >= min_dates))
                if separation == "span":
                    day = day.where(F.datediff("_last", "_first") >= min_separation)
                else:
                    day = day.where(_separation_filter(min_separation))
            best = day.groupBy("patid").agg(F.min("_key").alias("_key"))
        if patients is not None and not relative:
            best = best.join(patients, "patid", "left_semi")
        picked = best.select(F.col("patid"), F.col("_key.p_enc").alias("encounterid"),
                             F.col("_key.p_code").alias("code"), F.col("_key.k_date").alias("event_date"),
                             F.col("_key.p_setting").alias("enc_type"))

    out = [F.col("patid").alias(patient_name), F.col("encounterid").alias(f"{encounter_name}_{suffix}"),
           F.col("code").alias(f"{code_name}_{suffix}"), F.col("event_date").alias(f"criterion_{suffix}_date")]
    if keep_setting:
        out.append(F.col("enc_type").alias(f"enc_type_{suffix}"))
    return picked.select(*out)


def filter_wildcard_codes(df: DataFrame, domain: EventDomain, tags: list[str]) -> DataFrame:
    """Every event of the requested vocabularies, for a code set whose codes are all ``*``."""
    if not (domain.wildcard and domain.vocabulary):
        raise ValueError(f"wildcard code sets need a vocabulary column; {domain.name} has none to match")
    return df.where(F.col(domain.vocabulary).isin(tags))


def filter_encounter_type(df: DataFrame, column: str, settings) -> DataFrame:
    """Events of the listed care settings, compared as exact text."""
    return df.where(F.col(column).isin(list(settings)))


def domain_events(source, domain: EventDomain, codeset: CodeSet | None = None, settings=None, start=None,
                  end=None, value_filter: Column | None = None) -> DataFrame:
    """Read a domain table, match codes and settings, and project it to the event shape.

    Literal date bounds are applied to the stored columns so Parquet can skip
    row groups; the code match becomes an ``IN`` filter for literal code sets.
    """
    df = source.table(domain.table)
    if value_filter is not None:
        df = df.where(value_filter)
    if codeset is not None:
        tags = codeset.vocabulary_wildcards()
        df = join_codeset(df, domain.code, codeset) if tags is None else filter_wildcard_codes(df, domain, tags)
    lo = start if isinstance(start, _dt.date) else None
    hi = end if isinstance(end, _dt.date) else None
    if domain.setting_from_encounter:
        df = join_encounter_setting(df, source.table("encounter"), settings,
                                    with_admit_date=domain.fallback_date == "admit_date")
    elif settings:
        if not domain.setting:
            raise ValueError(f"{domain.name} carries no care setting; use a domain that joins the encounter")
        df = filter_encounter_type(df, domain.setting, settings)
    return to_event_shape(filter_date_window(df, domain.date, domain.fallback_date, lo, hi), domain)


def join_encounter_setting(events: DataFrame, encounter: DataFrame, settings=None,
                           with_admit_date: bool = True) -> DataFrame:
    """Attach the encounter's care setting (and admission date) on (patid, encounterid), keeping listed settings.

    Events without a matching encounter drop, as an inner join does.
    """
    enc = encounter.select("patid", "encounterid", "enc_type", *(["admit_date"] if with_admit_date else []))
    if settings:
        enc = filter_encounter_type(enc, "enc_type", settings)
    return events.drop(*[c for c in ("enc_type", "admit_date") if c in events.columns]).join(
        enc, ["patid", "encounterid"], "inner")


def filter_date_window(df: DataFrame, primary: str, fallback: str | None, start=None, end=None) -> DataFrame:
    """Rows whose date (``primary``, else ``fallback``) lies in the inclusive window; no bounds keep every row."""
    pred = date_window_predicate(primary, fallback, start, end)
    return df if pred is None else df.where(pred)


def medication_events(source, codeset: CodeSet, start=None, end=None) -> DataFrame:
    """Stack the drug tables that the code set names, each matched on its own code types."""
    frames = []
    for prefix, dom in MEDICATION_SOURCES.items():
        types = [t for t in codeset.code_types() if t.startswith(prefix)]
        if types:
            frames.append(domain_events(source, dom, codeset.restrict(types), start=start, end=end))
    if not frames:
        raise ValueError("medication code set names no drug table")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def define_criteria(source, codeset: CodeSet, suffix: str, cohort: DataFrame | None = None, start=None,
                    end=None, min_dates: int = 1, min_separation: int = 0, pick: str = "first",
                    settings: list[str] | None = None, separation: str = "interior", seed: int = 42,
                    value_filter: Column | None = None) -> DataFrame:
    """One criterion on a site's extract (see the module docstring for the steps).

    ``codeset`` routes to one domain through the crosswalk. ``settings`` keeps
    events of those care settings and adds ``enc_type_<suffix>`` to the
    output. ``value_filter`` is a predicate on the domain table applied before
    counting (for lab values). Output columns: patid, encounterid_<suffix>,
    <code>_<suffix>, criterion_<suffix>_date[, enc_type_<suffix>].
    """
    lo, hi = validate_criterion_arguments(suffix, start, end, min_dates, min_separation, pick, separation,
                                          cohort)
    domain_name = codeset.domain()
    if codeset.vocabulary_wildcards() is not None:
        domain = PCORNET_DOMAINS.get(domain_name)
        if domain is None or not (domain.wildcard and domain.vocabulary):
            raise ValueError(f"wildcard code sets need a vocabulary column; {domain_name} has none to match")
    if domain_name == "death":
        return criterion_death(source, suffix, cohort=cohort, start=lo, end=hi)
    if domain_name == "medication":
        if settings:
            raise ValueError("drug tables carry no care setting")
        events = medication_events(source, codeset, lo, hi)
        code_name = "medication_code"
    else:
        domain = PCORNET_DOMAINS[domain_name]
        events = domain_events(source, domain, codeset, settings, lo, hi, value_filter)
        code_name = domain.output_code
    return criterion_from_events(events, suffix=suffix, code_name=code_name, cohort=cohort, start=lo, end=hi,
                                 min_dates=min_dates, min_separation=min_separation, separation=separation,
                                 pick=pick, keep_setting=bool(settings), seed=seed)


def criterion_death(source, suffix: str, cohort: DataFrame | None = None, start=None, end=None) -> DataFrame:
    """Distinct (patient, death date) within bounds; codes, counts and picks do not apply.

    A patient reported by two sources on different days keeps both dates.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    df = source.table("death").select("patid", "death_date").where(F.col("death_date").isNotNull())
    pred = date_window_predicate("death_date", None, lo if isinstance(lo, _dt.date) else None,
                                 hi if isinstance(hi, _dt.date) else None)
    if pred is not None:
        df = df.where(pred)
    df = df.distinct()
    if isinstance(lo, RelativeBound) or isinstance(hi, RelativeBound):
        df = join_relative_window(df.withColumnRenamed("death_date", "event_date"), cohort, lo, hi) \
            .withColumnRenamed("event_date", "death_date")
    elif cohort is not None:
        df = df.join(cohort.select("patid").distinct(), "patid", "left_semi")
    return df.select("patid", F.col("death_date").alias(f"criterion_{suffix}_date"))


def omop_criteria(events_table: DataFrame, domain: EventDomain, concept_ids, suffix: str,
                  cohort: DataFrame | None = None, start=None, end=None, min_dates: int = 1,
                  min_separation: int = 0, pick: str = "first", seed: int = 42) -> DataFrame:
    """A criterion on an event table of the alternative data model, matched by concept id.

    Output: person_id, visit_occurrence_id_<suffix>, <concept column>_<suffix>,
    criterion_<suffix>_date.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    df = join_concept_set(events_table, domain.code, concept_ids)
    pred = date_window_predicate(domain.date, None, lo if isinstance(lo, _dt.date) else None,
                                 hi if isinstance(hi, _dt.date) else None)
    if pred is not None:
        df = df.where(pred)
    events = to_event_shape(df, domain)
    if cohort is not None and domain.patient in cohort.columns and "patid" not in cohort.columns:
        cohort = cohort.withColumnRenamed(domain.patient, "patid")
    return criterion_from_events(events, suffix=suffix, code_name=domain.output_code, cohort=cohort, start=lo,
                                 end=hi, min_dates=min_dates, min_separation=min_separation, pick=pick,
                                 seed=seed, patient_name=domain.patient, encounter_name=domain.encounter)


def patient_event_summary(events: DataFrame, min_dates: int = 1) -> DataFrame:
    """Per patient: distinct event dates, first and last date; kept at ``min_dates`` or more."""
    return (events.where(F.col("event_date").isNotNull()).groupBy("patid")
            .agg(F.count_distinct("event_date").alias("n_dates"), F.min("event_date").alias("first_date"),
                 F.max("event_date").alias("last_date"))
            .where(F.col("n_dates") >= min_dates))
