"""Patient covariates: demographics, address, payer, follow-up and per-row derivations.

Each function takes the cohort and the data-model tables it needs as
DataFrames and returns a DataFrame. Per-patient picks (best address, latest
payer encounter) are ``min`` aggregates over an ordering struct, so Spark
combines map-side before the shuffle and a patient with very many rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import as_date, index_calendar_parts, years_rounded

# Decoded demographic values; anything else, null included, is 'Missing'.
SEX_LABELS = {"A": "Ambiguous", "F": "Female", "M": "Male"}
HISPANIC_LABELS = {"Y": "Yes", "N": "No", "R": "Refuse to answer"}
RACE_LABELS = {"01": "American Indian or Alaska Native", "02": "Asian", "03": "Black or African American",
               "04": "Native Hawaiian or Other Pacific Islander", "05": "White", "06": "Multiple Race",
               "07": "Refuse to answer"}
SHARED_LABELS = {"NI": "No Information", "UN": "Unknown", "OT": "Other"}

# Age bands at study end: (lowest age in years, label); ages from 110 up are 'Missing'.
AGE_BANDS = [(0, "Children 0-9"), (10, "Children 10-19"), (20, "Adults 20-34"), (35, "Adults 35-54"),
             (55, "Adults 55-64"), (65, "Adults 65-74"), (75, "Adults 75+")]
AGE_BAND_LIMIT = 110

# Address values that do not count as known.
BAD_ZIPS = ["99999", "00000", "Missing"]
BAD_STATES = ["NI", "Missing", "YY", "ZZ", "UN"]

# Payer codes by category, and the rank of each category (lower is better).
PAYER_CATEGORIES = {"1": "Medicare", "11": "Medicare", "2": "Medicaid", "21": "Medicaid", "5": "Private",
                    "51": "Private", "6": "Private", "3": "Other", "8": "Other", "9": "Other", "OT": "Other",
                    "NI": "Missing", "UN": "Missing"}
PAYER_RANKS = {"Medicare": 1, "Medicaid": 1, "Private": 2, "Other": 3}
UNRANKED = 4


def demographic_labels(c: Column, labels: Mapping[str, str]) -> Column:
    """Exact-text lookup of ``labels`` plus the shared codes; anything else is 'Missing'."""
    expr = None
    for code, label in {**labels, **SHARED_LABELS}.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise("Missing")


def age_bands(age_years: Column) -> Column:
    expr = F.when(age_years.isNull() | (age_years < 0) | (age_years >= AGE_BAND_LIMIT), "Missing")
    for low, label in reversed(AGE_BANDS):
        expr = expr.when(age_years >= low, label)
    return expr


def patient_demographics(cohort: DataFrame, demographic: DataFrame, end_date, index_col: str) -> DataFrame:
    """Decoded sex, race and ethnicity, age and age band at ``end_date``, and calendar parts of the index date.

    One row per cohort row whose patient is in ``demographic`` (inner join).
    """
    end = as_date(end_date)
    joined = cohort.select("patid", F.col(index_col).alias("_index")).join(
        demographic.select("patid", "birth_date", "sex", "hispanic", "race"), "patid", "inner")
    days = F.datediff(end, F.col("birth_date"))
    return (joined.withColumn("age_at_end_days", days)
            .withColumn("age_at_end", F.floor(F.col("age_at_end_days") / F.lit(365.25)).cast("int"))
            .select("patid", "birth_date", "age_at_end_days", "age_at_end",
                    age_bands(F.col("age_at_end")).alias("age_cat"),
                    demographic_labels(F.col("sex"), SEX_LABELS).alias("sex_label"),
                    demographic_labels(F.col("race"), RACE_LABELS).alias("race_label"),
                    demographic_labels(F.col("hispanic"), HISPANIC_LABELS).alias("hispanic_label"),
                    "race", "hispanic", "sex", *index_calendar_parts(F.col("_index"))))


def valid_zip(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(BAD_ZIPS)


def valid_state(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(BAD_STATES)


def filter_active_periods(addresses: DataFrame, end_date, lookback_years: int) -> DataFrame:
    """Address periods with a usable ZIP and a start that are open or end strictly after the look-back date.

    A period starting after ``end_date`` still counts.
    """
    cutoff = F.add_months(as_date(end_date), -12 * lookback_years)
    return addresses.where(valid_zip(F.col("address_zip5")) & F.col("address_period_start").isNotNull()
                           & (F.col("address_period_end").isNull() | (F.col("address_period_end") > cutoff)))


def rank_addresses() -> Column:
    """Ordering struct whose minimum is the best address: usable state first, then open periods, then the
    latest end, start and address id; it carries the address columns."""
    end, start = F.col("address_period_end"), F.col("address_period_start")
    return F.struct(
        (~valid_state(F.col("address_state"))).alias("k_state"),
        end.isNotNull().alias("k_open"),
        (-F.unix_date(end)).alias("k_end"),
        (-F.unix_date(start)).alias("k_start"),
        (-F.col("addressid")).alias("k_id"),
        F.col("address_zip5"), F.col("address_state"), end.alias("address_period_end"),
        start.alias("address_period_start"), F.col("addressid"))


def patient_address(cohort: DataFrame, addresses: DataFrame, end_date, lookback_years: int = 5) -> DataFrame:
    """Each cohort patient's best recent address (see ``filter_active_periods`` and ``rank_addresses``)."""
    best = filter_active_periods(addresses, end_date, lookback_years).groupBy("patid").agg(
        F.min(rank_addresses()).alias("_b"))
    return (best.join(cohort.select("patid").distinct(), "patid", "left_semi")
            .select("patid", "_b.address_zip5", "_b.address_state", "_b.address_period_end",
                    "_b.address_period_start", "_b.addressid"))


def address_validity(addresses: DataFrame) -> DataFrame:
    """'Yes'/null flags for a usable ZIP, state, either and both, per input row."""
    z = F.when(valid_zip(F.col("address_zip5")), F.lit("Yes"))
    s = F.when(valid_state(F.col("address_state")), F.lit("Yes"))
    return addresses.select(
        "patid", z.alias("valid_zip"), s.alias("valid_state"),
        F.when(z.isNotNull() | s.isNotNull(), F.lit("Yes")).alias("valid_zip_or_state"),
        F.when(z.isNotNull() & s.isNotNull(), F.lit("Yes")).alias("valid_zip_and_state"))


def map_area_variable(addresses: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Left-join a ``(cdm_value, map_value)`` map on ``key`` by exact text, as column ``name``; unmapped is null.

    Spark broadcasts the map when its measured size is under the broadcast
    threshold and shuffles it otherwise, so a large map never has to fit in
    every task.
    """
    m = lookup.select(F.col("cdm_value").alias(key), F.col("map_value").alias(name)).dropDuplicates([key])
    return addresses.join(m, key, "left")


def map_deprivation_index(addresses: DataFrame, deprivation: DataFrame) -> DataFrame:
    return map_area_variable(addresses, deprivation, "address_zip5", "adi_quartile")


def map_rurality(addresses: DataFrame, rurality: DataFrame) -> DataFrame:
    return map_area_variable(addresses, rurality, "address_zip5", "ruca_code")


def map_state_name(addresses: DataFrame, states: DataFrame) -> DataFrame:
    return map_area_variable(addresses, states, "address_state", "state_name")


def attach_area_measures(addresses: DataFrame, deprivation: DataFrame, rurality: DataFrame,
                         states: DataFrame) -> DataFrame:
    """Deprivation quartile and rurality by ZIP, state name by state code, each by exact text; unmapped is null."""
    rows = addresses.select("patid", "address_zip5", "address_state")
    rows = map_state_name(map_rurality(map_deprivation_index(rows, deprivation), rurality), states)
    return rows.select("patid", "adi_quartile", "ruca_code", "state_name")


def map_payer_categories(code: Column, categories: Mapping[str, str] = PAYER_CATEGORIES) -> Column:
    """Category of a payer code by exact text; unmapped codes are null."""
    mapping = F.create_map(*[F.lit(x) for kv in sorted(categories.items()) for x in kv])
    return F.element_at(mapping, code)


def payer_precedence(cat: Column) -> Column:
    """Rank of a payer category: Medicare and Medicaid 1, Private 2, Other 3, anything else 4."""
    expr = None
    for name, rank in PAYER_RANKS.items():
        expr = F.when(cat == name, rank) if expr is None else expr.when(cat == name, rank)
    return F.coalesce(expr, F.lit(UNRANKED))


def latest_known_payer(ranked: DataFrame) -> DataFrame:
    """Per patient, the latest encounter where either payer ranks, ties by lowest encounter id."""
    known = ranked.where((F.col("_r1") != UNRANKED) | (F.col("_r2") != UNRANKED))
    key = F.struct((-F.unix_date("admit_date")).alias("k_date"), F.col("encounterid").alias("k_enc"),
                   "admit_date", "_c1", "_c2", "_r1", "_r2")
    return known.groupBy("patid").agg(F.min(key).alias("_b")).select("patid", "_b.*")


def patient_payer(cohort_encounters: DataFrame, encounter: DataFrame,
                  categories: Mapping[str, str] = PAYER_CATEGORIES) -> DataFrame:
    """Payer at each patient's latest cohort encounter with a known payer.

    ``cohort_encounters`` holds (patid, encounterid). Both payers are mapped and
    ranked; encounters where neither ranks are dropped; the latest admission
    wins, then the lowest encounter id. ``payer_rank`` is the better rank (null
    when both are equal) and ``payer_cat`` its category, primary on a tie.
    """
    enc = (encounter.select("patid", "encounterid", "admit_date", "payer_type_primary", "payer_type_secondary")
           .join(cohort_encounters.select("patid", "encounterid").distinct(), ["patid", "encounterid"],
                 "left_semi"))
    ranked = (enc.withColumns({"_c1": map_payer_categories(F.col("payer_type_primary"), categories),
                               "_c2": map_payer_categories(F.col("payer_type_secondary"), categories)})
              .withColumns({"_r1": payer_precedence(F.col("_c1")), "_r2": payer_precedence(F.col("_c2"))}))
    best = latest_known_payer(ranked)
    return best.select(
        "patid", F.col("k_enc").alias("encounterid_payer"), F.col("admit_date").alias("payer_date"),
        F.when(F.col("_r1") != F.col("_r2"), F.least("_r1", "_r2")).cast("int").alias("payer_rank"),
        F.when(F.col("_r2") < F.col("_r1"), F.col("_c2")).otherwise(F.col("_c1")).alias("payer_cat"))


def encounter_span_cohort(encounter: DataFrame, demographic: DataFrame, cohort_id: str) -> DataFrame:
    """One row per patient with encounters: site, patid, cohort_id, first and last admission as start and end."""
    span = encounter.groupBy("patid").agg(F.min("admit_date").alias("start_date"),
                                          F.max("admit_date").alias("end_date"))
    return (span.join(demographic.select("patid", "site"), "patid", "left")
            .select("site", "patid", F.lit(cohort_id).alias("cohort_id"), "start_date", "end_date"))


def cohort_follow_up(cohort: DataFrame) -> DataFrame:
    """Follow-up days (``fu_diff``, double) and years (``fu``, 3 places) from start_date to end_date."""
    return (cohort.withColumn("fu_diff", F.datediff("end_date", "start_date").cast("double"))
            .withColumn("fu", F.round(F.col("fu_diff") / F.lit(365.25), 3)))


def add_age_group(cohort: DataFrame, demographic: DataFrame, age_groups: DataFrame, date: str) -> DataFrame:
    """Add ``age_group``, that of the row of ``age_groups`` whose ages hold the patient's age in whole years at ``date``.

    ``age_groups`` has min_age, max_age (both included) and age_group. It is
    spread to one row per year of age, so it never adds cohort rows; where
    groups overlap, the one with the lowest ages counts. Rows whose age is
    unknown or in no group get null.
    """
    label = F.struct("min_age", "max_age", "age_group")
    by_age = (age_groups.where("min_age <= max_age").select(F.explode(F.sequence("min_age", "max_age")).alias("_age"), label.alias("_row"))
              .groupBy("_age").agg(F.min("_row")["age_group"].alias("age_group")))
    births = demographic.select("patid", F.col("birth_date").alias("_birth"))
    aged = cohort.join(births, "patid", "left").withColumn(
        "_age", F.floor(F.datediff(date, "_birth") / F.lit(365.25)).cast("int"))
    return aged.join(by_age, "_age", "left").select(*[F.col(c) for c in cohort.columns], "age_group")


def demographic_indicators(df: DataFrame, mappings: Sequence[tuple[str, str, Sequence[str]]]) -> list[Column]:
    """One 1/0 column per mapping ``(name, field, values)``: 1 when the field's value is exactly in the list."""
    return [F.when(F.col(field).isin(list(values)), 1).otherwise(0).cast("int").alias(name)
            for name, field, values in mappings]


def first_admission(encounter: DataFrame) -> DataFrame:
    return encounter.groupBy("patid").agg(F.min("admit_date").alias("first_admit_date"))


def cohort_demographic_profile(cohort: DataFrame, demographic: DataFrame, encounter: DataFrame,
                               mappings: Sequence[tuple[str, str, Sequence[str]]]) -> DataFrame:
    """Per cohort row: indicator columns, age at cohort entry and age at first visit (2 places, half to even)."""
    demo = demographic.select("patid", "birth_date", "sex", "hispanic", "race")
    joined = cohort.join(demo, "patid", "inner").join(first_admission(encounter), "patid", "left")
    return joined.select(
        "site", "patid", "cohort_id", *demographic_indicators(joined, mappings),
        years_rounded(F.datediff("start_date", "birth_date"), 2, half_even=True).alias("age_cohort_entry"),
        years_rounded(F.datediff("first_admit_date", "birth_date"), 2, half_even=True).alias("age_first_visit"))


def age_at_first_visit(encounter: DataFrame, demographic: DataFrame) -> DataFrame:
    """Per (site, patient): earliest admission and age in years at it (2 places, half to even)."""
    return (first_admission(encounter).join(demographic.select("patid", "site", "birth_date"), "patid", "inner")
            .select("site", "patid", "first_admit_date",
                    years_rounded(F.datediff("first_admit_date", "birth_date"), 2, half_even=True)
                    .alias("age_at_first_visit")))


def add_site(df: DataFrame, demographic: DataFrame) -> DataFrame:
    """Add each patient's site (left join on patid; null when the patient is absent)."""
    return df.join(demographic.select("patid", "site"), "patid", "left")


def dates_to_ages(df: DataFrame, demographic: DataFrame) -> DataFrame:
    """Replace every ``*_date`` column by the patient's age in days on that date; drop ``*_time`` columns.

    Column order is kept; birth dates come from a left join, so rows of
    unknown patients keep null ages.
    """
    dates = [c for c in df.columns if c.endswith("_date")]
    dropped = {c for c in df.columns if c.endswith("_time") or c.endswith("_datetime")}
    births = demographic.select("patid", F.col("birth_date").alias("_birth"))
    joined = df.join(births, "patid", "left")
    cols = [F.datediff(F.col(c), F.col("_birth")).alias(c) if c in dates else F.col(c)
            for c in df.columns if c not in dropped]
    return joined.select(*cols)


# Clock time written as 24-hour 'HH:MM'.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def admission_timestamp(date: Column, time_text: Column) -> Column:
    """Date at the clock time of ``time_text`` ('HH:MM'); midnight when the text is null or malformed."""
    ok = time_text.isNotNull() & time_text.rlike(CLOCK_TIME)
    hours = F.when(ok, F.substring(time_text, 1, 2).cast("int")).otherwise(0)
    minutes = F.when(ok, F.substring(time_text, 4, 2).cast("int")).otherwise(0)
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minutes, F.lit(0))


def flag_text_matches(text: Column, needle: str) -> Column:
    """True when the lower-cased text contains ``needle``; null for null text."""
    return F.lower(text).contains(needle.lower())
