"""Outcome jobs of a study: readmissions, survival, treatment pathways, comparison of all diagnoses, balanced drug groups,
and the release of events without identifiers.

Each takes (spark, extract folder) and the study's parameters. Patients' rows are reduced to patient and day, or to a value
for each patient, before a window or join sees them, so no patient's rows pile up in one task. Windows run over days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.domains import DISPENSING, MED_ADMIN, PRESCRIBING
from cohortkit.operators.events import unified_events
from cohortkit.plans import criteria_requests as cr
from cohortkit.plans.covariate_requests import site_extract_source
from cohortkit.plans.study_requests import BASELINE_COVARIATES, MATCHED_COHORT_SQL, baseline_covariates, matched_comparison_cohort
from cohortkit.sources.results import materialize, retain_table

STUDY_END = dt.date(2024, 12, 31)
#: Codes of the compared drugs, over fills, orders and administrations.
DRUG_CODES = {"A": ["69338090029", "594004"], "B": ["38462644308", "1002450"], "C": ["05832882503", "376109"]}
#: Ages are released up to 90 years.
OLDEST_AGE_DAYS = 32872

# --- release without identifiers ---------------------------------------------------------------------------


def release_key(value: Column, secret: str, purpose: str) -> Column:
    """A key in place of an id; only who has the secret can work it out, and ids of different purposes never share one."""
    inner, outer = (sha256(f"{part}:{purpose}:{secret}".encode()).hexdigest() for part in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), value), 256)), 256)


def deidentified_release(spark: SparkSession, root, secret: str) -> DataFrame:
    """All coded events of the flagship cohort with keys for ids and ages for dates; a person keeps one key everywhere."""
    if not secret:
        raise ValueError("the release needs a secret; without one, ids could be found by trying them all")
    src = cr.extract_source(spark, root)
    people = cr.flagship_request(spark, src).select("patid").join(
        src.table("demographic").where("birth_date IS NOT NULL").select("patid", "birth_date"), "patid")
    events = unified_events(src).join(people, "patid")
    age = F.least(F.datediff("event_date", "birth_date"), F.lit(OLDEST_AGE_DAYS))
    return events.select(release_key(F.col("patid"), secret, "person").alias("person_key"),
                         release_key(F.col("encounterid"), secret, "encounter").alias("encounter_key"),
                         "domain", "code", "vocabulary", "enc_type", F.when(F.col("event_date").isNotNull(), age).alias("age_days"))


# --- readmissions ------------------------------------------------------------------------------------------

HOSPITAL_SETTINGS = ["IP", "EI"]


def readmission_report(spark: SparkSession, root, days: int = 30, last_end: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Hospital stays by site and year of discharge, and how many were followed by another within ``days``.

    Encounters that share a day, directly or through others, are one stay, so a transfer is no readmission.
    """
    src = site_extract_source(spark, root)
    end = F.greatest("admit_date", F.coalesce("discharge_date", "admit_date"))
    by_day = (src.table("encounter").where(F.col("enc_type").isin(HOSPITAL_SETTINGS)).groupBy("patid", F.col("admit_date").alias("start"))
              .agg(F.max(end).alias("end")))
    own = Window.partitionBy("patid").orderBy("start")
    earlier = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.col("_earlier"), F.lit(True)).cast("int")
    stays = (by_day.withColumn("_earlier", earlier).withColumn("_stay", F.sum(begins).over(own.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("patid", "_stay").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("again", F.coalesce(F.datediff(F.lead("start").over(own), "end") <= days, F.lit(False))))
    return (stays.where(F.col("end") <= F.lit(last_end)).join(src.table("demographic").select("patid", "site"), "patid")
            .groupBy("site", F.year("end").alias("year")).agg(F.count(F.lit(1)).alias("n_stays"), F.count_if("again").alias("n_readmitted"))
            .withColumn("rate", F.col("n_readmitted") / F.col("n_stays")))


READMISSION_SQL = """
WITH e AS (SELECT patid, admit_date AS s, greatest(admit_date, coalesce(discharge_date, admit_date)) AS e FROM encounter
           WHERE enc_type IN ('IP', 'EI')),
m AS (SELECT *, max(e) OVER (PARTITION BY patid ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM e),
g AS (SELECT *, sum(CASE WHEN before IS NULL OR s > before THEN 1 ELSE 0 END)
        OVER (PARTITION BY patid ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k FROM m),
t AS (SELECT patid, k, min(s) AS s, max(e) AS e FROM g GROUP BY patid, k),
n AS (SELECT *, lead(s) OVER (PARTITION BY patid ORDER BY s) AS next FROM t)
SELECT site, CAST(year(e) AS INTEGER) AS year, count(*) AS n_stays, count(*) FILTER (date_diff('day', e, next) <= 30) AS n_readmitted,
  n_readmitted / n_stays AS rate
FROM n JOIN demographic USING (patid) WHERE e <= DATE '2024-12-01' GROUP BY site, year(e)
"""

# --- survival ----------------------------------------------------------------------------------------------


def drug_of(code: Column, drugs: Mapping[str, Sequence[str]]) -> Column:
    """The drug whose codes hold ``code``; null for others."""
    return F.coalesce(*[F.when(code.isin(list(codes)), F.lit(drug)) for drug, codes in drugs.items()])


def kaplan_meier(people: DataFrame, group: str, days: str, died: str) -> DataFrame:
    """Survival by ``group``: a row for day 0 and each day with deaths, with those at risk, the deaths and the standard error.

    Patients are counted by group and day first, so the running sums go over days.
    """
    zero = F.explode(F.array(F.struct(F.col(days).alias("day"), F.lit(1).alias("n"), F.col(died).cast("int").alias("d")),
                             F.struct(F.lit(0).alias("day"), F.lit(0).alias("n"), F.lit(0).alias("d"))))
    by_day = people.select(group, zero.alias("_")).groupBy(group, "_.day").agg(F.sum("_.n").alias("n"), F.sum("_.d").alias("n_deaths"))
    before = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(group).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    at_risk, deaths = F.col("n_at_risk"), F.col("n_deaths")
    steps = by_day.withColumn("n_at_risk", F.sum("n").over(after)).where("day = 0 OR n_deaths > 0")
    found = steps.withColumns({"survival": F.product(1 - deaths / at_risk).over(before),
                               "_spread": F.sum(F.try_divide(deaths, at_risk * (at_risk - deaths))).over(before)})
    error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_spread"))
    return found.select(group, "day", "n_at_risk", "n_deaths", "survival", error.alias("std_error"))


def survival_curves(spark: SparkSession, root, end: dt.date = STUDY_END) -> DataFrame:
    """Kaplan-Meier survival after the first study medication, by drug, until ``end``."""
    src = cr.extract_source(spark, root)
    start = cr.flagship_request(spark, src).select("patid", F.col("criterion_any_glp_date").alias("index_date"),
                                                   drug_of(F.col("medication_code_any_glp"), DRUG_CODES).alias("drug"))
    deaths = src.table("death").groupBy("patid").agg(F.min("death_date").alias("death_date"))
    people = start.join(deaths, "patid", "left").where("death_date IS NULL OR death_date >= index_date")
    died = F.coalesce(F.col("death_date") <= F.lit(end), F.lit(False))
    return kaplan_meier(people.select("drug", F.datediff(F.when(died, F.col("death_date")).otherwise(F.lit(end)), "index_date").alias("days"),
                                      died.alias("died")), "drug", "days", "died")


SURVIVAL_SQL = f"""
WITH c AS (SELECT patid, criterion_any_glp_date AS i,
    CASE WHEN medication_code_any_glp IN ('69338090029', '594004') THEN 'A' ELSE 'B' END AS drug FROM ({cr.FLAGSHIP_REQUEST_SQL})),
p AS (SELECT drug, i, (SELECT min(death_date) FROM death d WHERE d.patid = c.patid) AS dd FROM c),
t AS (SELECT drug, date_diff('day', i, CASE WHEN dd <= DATE '2024-12-31' THEN dd ELSE DATE '2024-12-31' END) AS t,
        coalesce(dd <= DATE '2024-12-31', false) AS died FROM p WHERE dd IS NULL OR dd >= i),
s AS (SELECT DISTINCT drug, t AS day FROM t WHERE died UNION SELECT drug, 0 FROM t),
n AS (SELECT s.drug, s.day, count(*) AS n_at_risk, count(*) FILTER (t.t = s.day AND t.died) AS n_deaths
      FROM s JOIN t ON t.drug = s.drug AND t.t >= s.day GROUP BY s.drug, s.day),
k AS (SELECT *, product(1 - n_deaths / n_at_risk) OVER w AS survival,
        sum(CASE WHEN n_deaths < n_at_risk THEN n_deaths / (n_at_risk * (n_at_risk - n_deaths)) END) OVER w AS v
      FROM n WINDOW w AS (PARTITION BY drug ORDER BY day))
SELECT drug, CAST(day AS INTEGER) AS day, n_at_risk, n_deaths, survival, CASE WHEN survival > 0 THEN survival * sqrt(v) END AS std_error FROM k
"""

# --- treatment pathways ------------------------------------------------------------------------------------


def treatment_pathways(spark: SparkSession, root, drugs: Mapping[str, Sequence[str]] = DRUG_CODES, end: dt.date = STUDY_END) -> DataFrame:
    """In which order hypertension patients start the study drugs after diagnosis, and how many of each site do so.

    ``>`` joins drugs in the order of their first use and ``+`` those started on one day.
    """
    src = site_extract_source(spark, root)
    cohort = cr.criterion_diagnosis(spark, root).select("patid", F.col("criterion_htn_date").alias("index_date")).join(
        src.table("demographic").select("patid", "site"), "patid")
    used = unified_events(src, [DISPENSING, PRESCRIBING, MED_ADMIN], collapse_repeats=False).select(
        "patid", "event_date", drug_of(F.col("code"), drugs).alias("drug")).where(F.col("drug").isNotNull() & (F.col("event_date") <= F.lit(end)))
    days = used.distinct().withColumnRenamed("patid", "_patid")
    names = sorted(drugs)
    starts = (cohort.join(days, (F.col("patid") == F.col("_patid")) & (F.col("event_date") >= F.col("index_date")), "left")
              .groupBy("patid", "site", "index_date").agg(*[F.min(F.when(F.col("drug") == d, F.col("event_date"))).alias(d) for d in names]))
    started = F.array_compact(F.array(*[F.when(F.col(d).isNotNull(), F.struct(F.col(d).alias("day"), F.lit(d).alias("drug"))) for d in names]))
    on_day = lambda day: F.array_join(F.transform(F.filter("started", lambda s: s["day"] == day), lambda s: s["drug"]), "+")
    order = F.array_sort(F.array_distinct("started.day"))
    pathway = F.when(F.size("started") == 0, "none").otherwise(F.array_join(F.transform(order, on_day), ">"))
    return (starts.withColumn("started", started).select("site", pathway.alias("pathway"), F.datediff(F.array_min("started.day"), "index_date").alias("days"))
            .groupBy("site", "pathway").agg(F.count(F.lit(1)).alias("n_patients"), F.percentile("days", F.lit(0.5)).alias("median_days")))


PATHWAYS_SQL = f"""
WITH c AS (SELECT h.patid, h.criterion_htn_date AS i, d.site FROM ({cr.HYPERTENSION_TWO_DATES_SQL}) h JOIN demographic d USING (patid)),
u AS (SELECT patid, ndc AS code, dispense_date AS d FROM dispensing UNION ALL SELECT patid, rxnorm_cui, rx_order_date FROM prescribing
      UNION ALL SELECT patid, medadmin_code, medadmin_start_date FROM med_admin),
v AS (SELECT patid, d, CASE WHEN code IN ('69338090029', '594004') THEN 'A' WHEN code IN ('38462644308', '1002450') THEN 'B'
        WHEN code IN ('05832882503', '376109') THEN 'C' END AS drug FROM u),
s AS (SELECT c.patid, v.drug, min(v.d) AS d FROM c JOIN v ON v.patid = c.patid AND v.d BETWEEN c.i AND DATE '2024-12-31'
      WHERE v.drug IS NOT NULL GROUP BY c.patid, v.drug),
g AS (SELECT patid, d, string_agg(drug, '+' ORDER BY drug) AS drugs FROM s GROUP BY patid, d),
p AS (SELECT patid, min(d) AS d, string_agg(drugs, '>' ORDER BY d) AS pathway FROM g GROUP BY patid)
SELECT site, coalesce(pathway, 'none') AS pathway, count(*) AS n_patients, median(date_diff('day', i, d)) AS median_days
FROM c LEFT JOIN p USING (patid) GROUP BY site, pathway
"""

# --- all diagnoses of cases and comparison patients --------------------------------------------------------


def phenome_wide_comparison(spark: SparkSession, root, days: int = 365) -> DataFrame:
    """For every diagnosis code, whether cases get it more or less often than their matches in the year after the index date.

    The odds ratio has half a patient added to each cell, so codes that one group lacks have one too.
    """
    src = cr.extract_source(spark, root)
    matched = materialize(matched_comparison_cohort(spark, root).select("match_id", "patid", "role", "index_date"))
    people = matched.join(matched.where("role = 'comparison'").select("match_id").distinct(), "match_id", "left_semi")
    size = {r.role: r.n for r in people.groupBy("role").agg(F.count(F.lit(1)).alias("n")).collect()}
    code = F.upper(F.regexp_replace("dx", "[ .]", ""))
    found = (src.table("diagnosis").select("patid", code.alias("code"), F.coalesce("dx_date", "admit_date").alias("day")).where("code <> ''")
             .distinct().join(people, "patid").where(F.datediff("day", "index_date").between(1, days)).select("code", "role", "patid").distinct())
    a, b = F.col("n_cases"), F.col("n_comparisons")
    c, d = F.lit(size.get("case", 0)) - a, F.lit(size.get("comparison", 0)) - b
    spread = F.sqrt(sum(1 / (n + 0.5) for n in (a, b, c, d)))
    return (found.groupBy("code").agg(F.count_if(F.col("role") == "case").alias("n_cases"), F.count_if(F.col("role") == "comparison").alias("n_comparisons"))
            .withColumn("odds_ratio", (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).withColumn("z", F.log("odds_ratio") / spread))


PHENOME_SQL = f"""
WITH m AS ({MATCHED_COHORT_SQL}),
p AS (SELECT * FROM m WHERE match_id IN (SELECT match_id FROM m WHERE role = 'comparison')),
e AS (SELECT DISTINCT upper(replace(replace(dx, ' ', ''), '.', '')) AS code, role, patid FROM diagnosis JOIN p USING (patid)
      WHERE date_diff('day', index_date, coalesce(dx_date, admit_date)) BETWEEN 1 AND 365),
n AS (SELECT code, count(*) FILTER (role = 'case') AS a, count(*) FILTER (role = 'comparison') AS b,
        (SELECT count(*) FROM p WHERE role = 'case') - a AS c, (SELECT count(*) FROM p WHERE role = 'comparison') - b AS d
      FROM e WHERE code <> '' GROUP BY code)
SELECT code, a AS n_cases, b AS n_comparisons, (a + 0.5::DOUBLE) * (d + 0.5) / ((b + 0.5) * (c + 0.5)) AS odds_ratio,
  ln(odds_ratio) / sqrt(1 / (a + 0.5::DOUBLE) + 1 / (b + 0.5::DOUBLE) + 1 / (c + 0.5::DOUBLE) + 1 / (d + 0.5::DOUBLE)) AS z FROM n
"""

# --- balanced drug groups ----------------------------------------------------------------------------------


def covariate_balance(people: DataFrame, group: str, covariates: Sequence[str], weight: str) -> DataFrame:
    """Each covariate's standardised difference between the groups (1 less 0), before and after weighting."""
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("x")) for c in covariates]))
    rows = people.select(group, F.col(weight).alias("w"), value.alias("_")).select(group, "w", "_.*")
    sides = rows.groupBy("covariate").pivot(group, [0, 1]).agg(
        F.avg("x").alias("mean"), F.var_samp("x").alias("spread"), F.try_divide(F.sum(F.col("x") * F.col("w")), F.sum("w")).alias("weighted"))
    apart = F.sqrt((F.col("0_spread") + F.col("1_spread")) / 2)
    return sides.select("covariate", F.try_divide(F.col("1_mean") - F.col("0_mean"), apart).alias("difference_before"),
                        F.try_divide(F.col("1_weighted") - F.col("0_weighted"), apart).alias("difference_after"))


def propensity_weights(spark: SparkSession, root, tag: str = "req") -> DataFrame:
    """Weights that make patients who start drug B comparable with those who start drug A in their baseline covariates.

    A logistic model of the whole cohort, with a ridge of half the squared coefficients, gives each patient's propensity.
    The covariates' differences before and after weighting are retained as the result table ``covariate_balance``.
    """
    src = cr.extract_source(spark, root)
    start = cr.flagship_request(spark, src).select("patid", F.col("criterion_any_glp_date").alias("index_date"),
                                                   F.col("medication_code_any_glp").isin(DRUG_CODES["B"]).cast("int").alias("starts_b"))
    people = start.join(src.table("demographic").where("birth_date IS NOT NULL").select("patid", "sex", "birth_date"), "patid")
    flags = baseline_covariates(spark, src)
    names = [*BASELINE_COVARIATES, "female", "age"]
    rows = materialize(people.join(flags.drop("index_date"), "patid").select(
        "patid", "starts_b", *[F.coalesce(F.col(c) == "yes", F.lit(False)).cast("double").alias(c) for c in BASELINE_COVARIATES],
        F.coalesce(F.col("sex") == "F", F.lit(False)).cast("double").alias("female"), (F.datediff("index_date", "birth_date") / 3652.5).alias("age")))
    n, n_b = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("starts_b"), F.lit(0))).first()
    if n_b in (0, n):
        return rows.where("false").selectExpr("patid", "starts_b", "0D AS propensity", "0D AS weight")
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = LogisticRegression(labelCol="starts_b", regParam=1 / n, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-13).fit(data)
    propensity = vector_to_array("probability")[1]
    scored = model.transform(data).withColumn("propensity", propensity).withColumn("weight", F.when(
        F.col("starts_b") == 1, n_b / n / F.col("propensity")).otherwise((n - n_b) / n / (1 - F.col("propensity"))))
    weighed = materialize(scored.select("patid", "starts_b", "propensity", "weight", *names))
    retain_table(covariate_balance(weighed, "starts_b", names, "weight"), "covariate_balance", tag)
    return weighed.select("patid", "starts_b", "propensity", "weight")
