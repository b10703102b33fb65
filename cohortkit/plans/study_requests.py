"""Study jobs around a cohort: baseline covariates, matching, disease frequency, treatment episodes, sensitivity.

Each takes (spark, extract folder), with the study's parameters as defaults. Each has a DuckDB statement beside it
that states the same result, as a test of the plan. Events are reduced to one row per patient and day before they meet
a cohort or a per-patient window, so a patient with very many rows stays small there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators import covariates as cov
from cohortkit.operators.domains import PCORNET_DOMAINS
from cohortkit.operators.events import unified_events
from cohortkit.operators.sequences import sequence_within_patient
from cohortkit.plans import criteria_requests as cr
from cohortkit.plans.covariate_requests import FOLLOW_UP_SQL, cohort_follow_up, site_extract_source
from cohortkit.plans.event_requests import UNIFIED_EVENTS_SQL
from cohortkit.sources.results import release_table, retain_table, table_exists

DAYS_PER_YEAR = 365.25

# Baseline covariates of the study: for each column, its codes by event domain.
BASELINE_COVARIATES = {
    "dx_hypertension": {"diagnosis": ["I10"]},
    "dx_cs1": {"diagnosis": ["I94.17", "443.12"]},
    "dx_cs2": {"diagnosis": ["Q29", "U86.0"]},
    "px_cs1": {"procedures": ["48454", "1M7NA0J"]},
    "px_cs2": {"procedures": ["49928", "5WKDJGH"]},
    "chemotherapy": {"dispensing": ["05832882503", "85451527584"], "prescribing": ["376109", "501514"],
                     "med_admin": ["376109", "501514"]},
}
BASELINE_DAYS = 365


def baseline_covariates(spark: SparkSession, root, covariates: Mapping[str, Mapping[str, Sequence[str]]] = BASELINE_COVARIATES,
                        days: int = BASELINE_DAYS) -> DataFrame:
    """Which conditions, procedures and treatments each flagship patient had in the year before the index date ('yes' or null)."""
    src = cr.extract_source(spark, root)
    index = cr.flagship_request(spark, src).select("patid", F.col("criterion_any_glp_date").alias("index_date"))
    flags = {name: reduce(or_, [(F.col("domain") == domain) & F.col("code").isin(list(codes)) for domain, codes in by_domain.items()])
             for name, by_domain in covariates.items()}
    domains = sorted({domain for by_domain in covariates.values() for domain in by_domain})
    events = unified_events(src, [PCORNET_DOMAINS[d] for d in domains], collapse_repeats=False)
    found = (events.where(F.col("event_date").isNotNull() & reduce(or_, flags.values()))
             .groupBy(F.col("patid").alias("_patid"), "event_date").agg(*[F.max(flag).alias(name) for name, flag in flags.items()]))
    before = ((F.col("patid") == F.col("_patid")) & (F.col("event_date") < F.col("index_date"))
              & (F.col("event_date") >= F.date_sub("index_date", days)))
    return index.join(found, before, "left").groupBy("patid", "index_date").agg(
        *[F.max(F.when(F.col(name), "yes")).alias(name) for name in covariates])


BASELINE_COVARIATES_SQL = f"""
WITH c AS (SELECT patid, criterion_any_glp_date AS index_date FROM ({cr.FLAGSHIP_REQUEST_SQL})),
e AS ({UNIFIED_EVENTS_SQL})
SELECT c.patid, c.index_date,
  max(CASE WHEN domain = 'diagnosis' AND code = 'I10' THEN 'yes' END) AS dx_hypertension,
  max(CASE WHEN domain = 'diagnosis' AND code IN ('I94.17', '443.12') THEN 'yes' END) AS dx_cs1,
  max(CASE WHEN domain = 'diagnosis' AND code IN ('Q29', 'U86.0') THEN 'yes' END) AS dx_cs2,
  max(CASE WHEN domain = 'procedures' AND code IN ('48454', '1M7NA0J') THEN 'yes' END) AS px_cs1,
  max(CASE WHEN domain = 'procedures' AND code IN ('49928', '5WKDJGH') THEN 'yes' END) AS px_cs2,
  max(CASE WHEN domain = 'dispensing' AND code IN ('05832882503', '85451527584')
             OR domain IN ('prescribing', 'med_admin') AND code IN ('376109', '501514') THEN 'yes' END) AS chemotherapy
FROM c LEFT JOIN e ON e.patid = c.patid AND e.event_date < c.index_date
  AND e.event_date >= c.index_date - INTERVAL 365 DAY
GROUP BY c.patid, c.index_date
"""

# Age groups of the study, in whole years with both bounds included: (min_age, max_age, age_group).
AGE_GROUPS = [(0, 1, "Infant"), (2, 11, "Child"), (12, 17, "Adolescent"), (18, 64, "Adult"), (65, 120, "Senior")]


def follow_up_age_groups(spark: SparkSession, root, age_groups: DataFrame | None = None) -> DataFrame:
    """Follow-up of each patient with encounters, with the age group at its start from the caller's age table."""
    table = age_groups or spark.createDataFrame(AGE_GROUPS, "min_age int, max_age int, age_group string")
    demographic = cr.extract_source(spark, root).table("demographic")
    return cov.add_age_group(cohort_follow_up(spark, root), demographic, table, "start_date")


FOLLOW_UP_AGE_GROUPS_SQL = f"""
WITH f AS (SELECT f.*, floor(date_diff('day', d.birth_date, f.start_date) / 365.25::DOUBLE) AS age
           FROM ({FOLLOW_UP_SQL}) f LEFT JOIN demographic d USING (patid))
SELECT * EXCLUDE (age), CASE WHEN age BETWEEN 0 AND 1 THEN 'Infant' WHEN age BETWEEN 2 AND 11 THEN 'Child'
  WHEN age BETWEEN 12 AND 17 THEN 'Adolescent' WHEN age BETWEEN 18 AND 64 THEN 'Adult'
  WHEN age BETWEEN 65 AND 120 THEN 'Senior' END AS age_group FROM f
"""

CASE_CODE = "K96"
MATCHES_PER_CASE = 2


def matched_comparison_cohort(spark: SparkSession, root, code: str = CASE_CODE, per_case: int = MATCHES_PER_CASE) -> DataFrame:
    """Cases of a diagnosis and up to ``per_case`` patients without it for each, of the same site, sex and birth year.

    Both sides of a group are numbered in the order of the patient ids' MD5, so the choice is repeatable, and case k
    takes the k-th ``per_case`` comparison patients. Numbers come from positions in the whole table, not from a
    window over a group, which may hold a large share of all patients.
    """
    src = site_extract_source(spark, root)
    cases = (src.table("diagnosis").where(F.col("dx") == code).groupBy("patid")
             .agg(F.min(F.coalesce("dx_date", "admit_date")).alias("index_date")).withColumn("role", F.lit("case")))
    others = src.table("encounter").select("patid").distinct().join(cases, "patid", "left_anti").select(
        "patid", F.lit(None).cast("date").alias("index_date"), F.lit("comparison").alias("role"))
    people = cases.unionByName(others).join(src.table("demographic").where("sex IS NOT NULL AND birth_date IS NOT NULL").select(
        "patid", "site", "sex", F.year("birth_date").alias("birth_year")), "patid")
    group = F.to_json(F.struct("site", "sex", "birth_year"))
    keyed = people.withColumns({"_group": group, "_side": F.concat("role", group), "_order": F.md5("patid")})
    numbered = sequence_within_patient(keyed, "_side", "_order", "patid", "_n")
    chosen = numbered.where("role = 'case'").withColumn("match_id", F.col("patid"))
    taken = (numbered.where("role = 'comparison'").drop("index_date").withColumn("_n", F.ceil(F.col("_n") / per_case).cast("int"))
             .join(chosen.select("_group", "_n", "match_id", "index_date"), ["_group", "_n"]))
    columns = ["match_id", "patid", "role", "index_date", "site", "sex", "birth_year"]
    return chosen.select(columns).unionByName(taken.select(columns))


MATCHED_COHORT_SQL = """
WITH k AS (SELECT patid, min(coalesce(dx_date, admit_date)) AS index_date FROM diagnosis WHERE dx = 'K96' GROUP BY patid),
p AS (SELECT d.patid, d.site, d.sex, CAST(year(d.birth_date) AS INTEGER) AS birth_year, k.index_date, k.patid IS NOT NULL AS is_case
      FROM demographic d LEFT JOIN k USING (patid)
      WHERE d.sex IS NOT NULL AND d.birth_date IS NOT NULL AND (k.patid IS NOT NULL OR d.patid IN (SELECT patid FROM encounter))),
n AS (SELECT *, row_number() OVER (PARTITION BY is_case, site, sex, birth_year ORDER BY md5(patid)) AS n FROM p)
SELECT patid AS match_id, patid, 'case' AS role, index_date, site, sex, birth_year FROM n WHERE is_case
UNION ALL
SELECT c.patid, o.patid, 'comparison', c.index_date, o.site, o.sex, o.birth_year
FROM n o JOIN n c ON c.is_case AND NOT o.is_case AND o.site IS NOT DISTINCT FROM c.site AND o.sex = c.sex
  AND o.birth_year = c.birth_year AND (o.n + 1) // 2 = c.n
"""

FREQUENCY_YEARS = (2015, 2024)


def prevalence_and_incidence(spark: SparkSession, root, code: str = "I10", years: tuple[int, int] = FREQUENCY_YEARS) -> DataFrame:
    """Yearly prevalence and incidence of a diagnosis among patients in care, by site and age band at the year's end."""
    src = site_extract_source(spark, root)
    year, onset = F.col("year"), F.year("onset")
    in_care = src.table("encounter").select("patid", F.year("admit_date").alias("year")).where(year.between(*years)).distinct()
    onsets = (src.table("diagnosis").where(F.col("dx") == code).groupBy("patid")
              .agg(F.min(F.coalesce("dx_date", "admit_date")).alias("onset")))
    people = src.table("demographic").select("patid", "site", "birth_date").join(onsets, "patid", "left")
    age = F.floor(F.datediff(F.make_date(year, F.lit(12), F.lit(31)), F.col("birth_date")) / DAYS_PER_YEAR)
    counts = in_care.join(people, "patid").groupBy("site", "year", cov.age_bands(age).alias("age_cat")).agg(
        F.count("*").alias("n_in_care"), F.count_if(onset.isNull() | (onset >= year)).alias("n_at_risk"),
        F.count_if(onset == year).alias("n_incident"), F.count_if(onset <= year).alias("n_prevalent"))
    return counts.withColumns({"prevalence": F.col("n_prevalent") / F.col("n_in_care"),
                               "incidence": F.when(F.col("n_at_risk") > 0, F.col("n_incident") / F.col("n_at_risk"))})


PREVALENCE_SQL = """
WITH o AS (SELECT patid, min(coalesce(dx_date, admit_date)) AS onset FROM diagnosis WHERE dx = 'I10' GROUP BY patid),
c AS (SELECT DISTINCT e.patid, d.site, CAST(year(e.admit_date) AS INTEGER) AS year, o.onset,
        floor(date_diff('day', d.birth_date, make_date(year(e.admit_date), 12, 31)) / 365.25::DOUBLE) AS age
      FROM encounter e JOIN demographic d USING (patid) LEFT JOIN o USING (patid)
      WHERE e.admit_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'),
g AS (SELECT site, year, CASE WHEN age IS NULL OR age < 0 OR age >= 110 THEN 'Missing' WHEN age >= 75 THEN 'Adults 75+'
        WHEN age >= 65 THEN 'Adults 65-74' WHEN age >= 55 THEN 'Adults 55-64' WHEN age >= 35 THEN 'Adults 35-54'
        WHEN age >= 20 THEN 'Adults 20-34' WHEN age >= 10 THEN 'Children 10-19' ELSE 'Children 0-9' END AS age_cat,
        count(DISTINCT patid) AS n_in_care,
        count(DISTINCT patid) FILTER (WHERE onset IS NULL OR onset >= make_date(year, 1, 1)) AS n_at_risk,
        count(DISTINCT patid) FILTER (WHERE onset BETWEEN make_date(year, 1, 1) AND make_date(year, 12, 31)) AS n_incident,
        count(DISTINCT patid) FILTER (WHERE onset <= make_date(year, 12, 31)) AS n_prevalent FROM c GROUP BY ALL)
SELECT *, n_prevalent / n_in_care AS prevalence, n_incident / nullif(n_at_risk, 0) AS incidence FROM g
"""


def results_release(spark: SparkSession, root, tag: str = "req") -> DataFrame:
    """Save two hypertension cohorts under the request tag, release one of them by name, and report what remains."""
    rows = cr.extract_source(spark, root).table("diagnosis").where(F.col("dx") == "I10")
    saved = {"step_any": rows, "step_acute": rows.where(F.col("enc_type").isin("ED", "IP"))}
    sizes = {name: retain_table(part.select("patid").distinct(), name, tag).count() for name, part in saved.items()}
    released = ["step_any", "never_saved"]
    for name in released:
        release_table(spark, name, tag)
    return spark.createDataFrame([(name, sizes.get(name), table_exists(spark, name, tag)) for name in sorted({*sizes, *released})],
                                 "table_name string, n_rows long, exists_after boolean")


RESULTS_RELEASE_SQL = """
SELECT 'never_saved' AS table_name, CAST(NULL AS BIGINT) AS n_rows, false AS exists_after
UNION ALL SELECT 'step_any', count(*), false FROM (SELECT DISTINCT patid FROM diagnosis WHERE dx = 'I10')
UNION ALL SELECT 'step_acute', count(*), true
FROM (SELECT DISTINCT patid FROM diagnosis WHERE dx = 'I10' AND enc_type IN ('ED', 'IP'))
"""

SENSITIVITY_WINDOW = ("2015-01-01", "2022-12-31")


def selection_sensitivity(spark: SparkSession, root, code: str = "I10", window: tuple[str, str] = SENSITIVITY_WINDOW) -> DataFrame:
    """How two stricter definitions of a cohort differ from its base definition in demographics, age and follow-up.

    All statistics come from one aggregate over patients, whose single row is then turned into a row for each cohort
    and measure, so empty cohorts keep their rows.
    """
    src = cr.extract_source(spark, root)
    date = F.coalesce("dx_date", "admit_date")
    days = (src.table("diagnosis").where((F.col("dx") == code) & date.between(*[F.lit(d).cast("date") for d in window]))
            .groupBy("patid", date.alias("day")).agg(F.max(F.coalesce(F.col("enc_type").isin("ED", "IP"), F.lit(False))).alias("acute")))
    starts = days.groupBy("patid").agg(F.min("day").alias("base"), F.count("*").alias("n_days"),
                                       F.min(F.when(F.col("acute"), F.col("day"))).alias("acute"))
    starts = starts.withColumn("two_dates", F.when(F.col("n_days") >= 2, F.col("base")))
    visits = src.table("encounter").groupBy("patid").agg(F.min("admit_date").alias("first"), F.max("admit_date").alias("last"))
    rows = starts.join(src.table("demographic").select("patid", "birth_date", "sex", "hispanic", "race"), "patid").join(
        visits, "patid", "left")

    def measures(start: str) -> dict[str, Column]:
        years = lambda to, since: F.datediff(to, since) / DAYS_PER_YEAR
        share = lambda column, value: F.when(F.col(column) == value, 1.0).otherwise(0.0)
        return {"female": share("sex", "F"), "hispanic": share("hispanic", "Y"), "race_black": share("race", "03"),
                "race_white": share("race", "05"), "age_cohort_entry": years(start, "birth_date"),
                "age_first_visit": years("first", "birth_date"), "fu": years("last", start)}

    cohorts, names = ["base", "two_dates", "acute"], list(measures("base"))
    total = rows.agg(*[F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance")).alias(f"{cohort}_{name}")
                       for cohort in cohorts for name, value in measures(cohort).items()
                       for x in [F.when(F.col(cohort).isNotNull(), value)]])

    def row(cohort: str, name: str) -> Column:
        own, base = F.col(f"{cohort}_{name}"), F.col(f"base_{name}")
        spread = F.sqrt((own["variance"] + base["variance"]) / 2)
        return F.struct(F.lit(cohort).alias("cohort_id"), F.lit(name).alias("measure"), own["n"].alias("n"), own["mean"].alias("value"),
                        F.when(spread > 0, (own["mean"] - base["mean"]) / spread).alias("std_diff"))

    return total.select(F.inline(F.array(*[row(cohort, name) for cohort in cohorts for name in names])))


SELECTION_SENSITIVITY_SQL = """
WITH e AS (SELECT patid, coalesce(dx_date, admit_date) AS d, enc_type FROM diagnosis
           WHERE dx = 'I10' AND coalesce(dx_date, admit_date) BETWEEN DATE '2015-01-01' AND DATE '2022-12-31'),
c AS (SELECT 'base' AS cohort_id, patid, min(d) AS s FROM e GROUP BY patid
      UNION ALL SELECT 'two_dates', patid, min(d) FROM e GROUP BY patid HAVING count(DISTINCT d) >= 2
      UNION ALL SELECT 'acute', patid, min(d) FROM e WHERE enc_type IN ('ED', 'IP') GROUP BY patid),
v AS (SELECT patid, min(admit_date) AS f, max(admit_date) AS l FROM encounter GROUP BY patid),
m AS (SELECT cohort_id, unnest(['female', 'hispanic', 'race_black', 'race_white', 'age_cohort_entry', 'age_first_visit', 'fu']) AS measure,
        unnest([CASE WHEN sex = 'F' THEN 1.0::DOUBLE ELSE 0 END, CASE WHEN hispanic = 'Y' THEN 1 ELSE 0 END,
                CASE WHEN race = '03' THEN 1 ELSE 0 END, CASE WHEN race = '05' THEN 1 ELSE 0 END,
                date_diff('day', birth_date, s) / 365.25::DOUBLE, date_diff('day', birth_date, f) / 365.25::DOUBLE,
                date_diff('day', s, l) / 365.25::DOUBLE]) AS x
      FROM c JOIN demographic USING (patid) LEFT JOIN v USING (patid)),
t AS (SELECT cohort_id, measure, count(x) AS n, avg(x) AS value, var_pop(x) AS variance FROM m GROUP BY ALL)
SELECT t.cohort_id, t.measure, t.n, t.value, (t.value - b.value) / nullif(sqrt((t.variance + b.variance) / 2), 0) AS std_diff
FROM t JOIN t b ON b.measure = t.measure AND b.cohort_id = 'base'
"""

EPISODE_GAP_DAYS = 30
LONGEST_SUPPLY_DAYS = 365


def treatment_episodes(spark: SparkSession, root, ndc: Sequence[str] = tuple(cr.GLP_NDC), gap: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Pharmacy fills of the study drugs joined into continuous episodes, with the share of days that the supply covers.

    A fill continues an episode when it comes at most ``gap`` days after the latest day covered so far. The windows
    run over one row per patient and day, so the calendar bounds them.
    """
    supply = F.when(F.col("dispense_sup").between(1, LONGEST_SUPPLY_DAYS), F.col("dispense_sup")).otherwise(1).cast("int")
    fills = (cr.extract_source(spark, root).table("dispensing").where(F.col("ndc").isin(list(ndc)) & F.col("dispense_date").isNotNull())
             .dropDuplicates(["dispensingid"]).groupBy("patid", "dispense_date")
             .agg(F.count("*").alias("n"), F.max(F.date_add("dispense_date", supply - 1)).alias("covered_to")))
    ordered = Window.partitionBy("patid").orderBy("dispense_date")
    last = F.max("covered_to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("last").isNull() | (F.datediff("dispense_date", "last") > gap), 1).otherwise(0)
    fresh = F.greatest(F.datediff("covered_to", F.greatest("last", F.date_sub("dispense_date", 1))), F.lit(0))
    episodes = fills.withColumn("last", last).withColumns({"start": starts, "fresh": fresh}).withColumn(
        "episode_number", F.sum("start").over(ordered).cast("int"))
    found = episodes.groupBy("patid", "episode_number").agg(
        F.min("dispense_date").alias("start_date"), F.max("covered_to").alias("end_date"), F.sum("n").alias("n_fills"),
        F.sum("fresh").alias("days_covered"))
    return found.withColumn("proportion_covered", F.col("days_covered") / (F.datediff("end_date", "start_date") + 1))


TREATMENT_EPISODES_SQL = """
WITH f AS (SELECT DISTINCT dispensingid, patid, dispense_date AS d,
             CAST(CASE WHEN dispense_sup BETWEEN 1 AND 365 THEN dispense_sup ELSE 1 END AS INTEGER) AS n
           FROM dispensing WHERE ndc IN ('69338090029', '38462644308') AND dispense_date IS NOT NULL),
p AS (SELECT *, max(d + n - 1) OVER (PARTITION BY patid ORDER BY d, dispensingid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
      FROM f),
e AS (SELECT *, CAST(count(*) FILTER (WHERE last IS NULL OR d - last > 30) OVER (PARTITION BY patid ORDER BY d, dispensingid) AS INTEGER) AS k
      FROM p),
x AS (SELECT patid, k, dispensingid, d, n, unnest(range(n)) AS i FROM e)
SELECT patid, k AS episode_number, min(d) AS start_date, max(d + n - 1) AS end_date, count(DISTINCT dispensingid) AS n_fills,
  count(DISTINCT d + CAST(i AS INTEGER)) AS days_covered,
  count(DISTINCT d + CAST(i AS INTEGER)) / (max(d + n - 1) - min(d) + 1) AS proportion_covered
FROM x GROUP BY patid, k
"""
