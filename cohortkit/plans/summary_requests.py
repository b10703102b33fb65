"""Summary and release jobs: counts, statistics, Table 1, attrition and masked network tables.

Each job takes (spark, extract folder). Jobs that release counts pool site
counts first and mask small cells afterwards, so a site never masks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import report as rp
from cohortkit.operators import summary as sm
from cohortkit.operators.reshape import ordered_slice
from cohortkit.operators.sequences import equal_count_bands
from cohortkit.plans import covariate_requests as cq
from cohortkit.plans import criteria_requests as cr
from cohortkit.sources.results import new_run_folder, read_site_results, write_results_csv

# The lab test summarised by the single-test jobs.
STUDY_LAB = "90025-6"
HTN_CODES = cr.HTN_CODES
RELEASE_YEARS = (2010, 2024)


def categorical_counts(spark: SparkSession, root) -> DataFrame:
    """Encounter counts per stored level of care setting, primary and secondary payer."""
    enc = cr.extract_source(spark, root).table("encounter")
    return sm.categorical_counts(enc, ["enc_type", "payer_type_primary", "payer_type_secondary"])


ENCOUNTER_LEVELS_SQL = """
SELECT block, block || '_' || coalesce(level, 'NA') AS variable, level AS "Characteristics", 'cat' AS var_type,
       count(*) AS value
FROM (SELECT 'enc_type' AS block, enc_type AS level FROM encounter
      UNION ALL SELECT 'payer_type_primary', payer_type_primary FROM encounter
      UNION ALL SELECT 'payer_type_secondary', payer_type_secondary FROM encounter)
GROUP BY block, level
"""


def distinct_lab_results(src, loinc: str | None = None) -> DataFrame:
    """One row per result id (repeats are exact copies) with a code and a numeric value."""
    lab = src.table("lab_result_cm").select("lab_result_cm_id", "lab_loinc", "result_num")
    lab = lab.where(F.col("lab_loinc") == loinc) if loinc else lab.where(F.col("lab_loinc").isNotNull())
    return lab.dropDuplicates(["lab_result_cm_id"])


def continuous_summary(spark: SparkSession, root) -> DataFrame:
    """Mean, SD, median and quartiles of the study lab's numeric results."""
    labs = distinct_lab_results(cr.extract_source(spark, root), STUDY_LAB).where(F.col("result_num").isNotNull())
    return sm.continuous_summary(labs, "result_num")


_DISTINCT_LAB_SQL = """(SELECT DISTINCT lab_result_cm_id, lab_loinc, result_num FROM lab_result_cm
  WHERE lab_loinc IS NOT NULL)"""

LAB_STATISTICS_SQL = f"""
WITH v AS (SELECT result_num AS x FROM {_DISTINCT_LAB_SQL} WHERE lab_loinc = '90025-6' AND result_num IS NOT NULL),
s AS (SELECT avg(x) AS mean, stddev_samp(x) AS sd, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v)
SELECT 'mean' AS statistic, mean AS value FROM s UNION ALL SELECT 'sd', sd FROM s
UNION ALL SELECT 'median', median FROM s UNION ALL SELECT 'quantile_25', q25 FROM s
UNION ALL SELECT 'quantile_75', q75 FROM s
"""


def grouped_quantiles(spark: SparkSession, root) -> DataFrame:
    """Median and interquartile range of numeric results per lab test."""
    labs = distinct_lab_results(cr.extract_source(spark, root)).where(F.col("result_num").isNotNull())
    return sm.grouped_quantiles(labs, "lab_loinc", "result_num")


LAB_QUANTILES_SQL = f"""
SELECT lab_loinc, count(*) AS n, quantile_cont(result_num, 0.25) AS q25, quantile_cont(result_num, 0.5) AS median,
       quantile_cont(result_num, 0.75) AS q75, avg(result_num) AS mean
FROM {_DISTINCT_LAB_SQL} WHERE result_num IS NOT NULL GROUP BY lab_loinc
"""


def approx_lab_quantiles(spark: SparkSession, root) -> DataFrame:
    """Approximate quartiles of numeric results per lab test, for high-cardinality results."""
    labs = distinct_lab_results(cr.extract_source(spark, root)).where(F.col("result_num").isNotNull())
    return sm.approx_grouped_quantiles(labs, "lab_loinc", "result_num")


def approx_patients_per_code(spark: SparkSession, root) -> DataFrame:
    """Approximate distinct patients and exact rows per diagnosis code and year over the whole extract."""
    dx = cr.extract_source(spark, root).table("diagnosis")
    d = F.coalesce("dx_date", "admit_date")
    return (dx.where(F.col("dx").isNotNull() & d.isNotNull())
            .groupBy("dx", F.year(d).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("patid", 0.01).alias("n_patients_est")))


def windowed_statistics(spark: SparkSession, root) -> DataFrame:
    """Each lab result with its test's mean and median, for comparison with the typical value."""
    labs = distinct_lab_results(cr.extract_source(spark, root))
    return sm.attach_group_statistics(labs, "lab_loinc", "result_num", "loinc").select(
        "lab_result_cm_id", "lab_loinc", "result_num", "loinc_mean", "loinc_median")


LAB_ROW_STATISTICS_SQL = f"""
WITH v AS {_DISTINCT_LAB_SQL}
SELECT lab_result_cm_id, lab_loinc, result_num,
       avg(result_num) OVER (PARTITION BY lab_loinc) AS loinc_mean,
       quantile_cont(result_num, 0.5) OVER (PARTITION BY lab_loinc) AS loinc_median
FROM v
"""


def ntile_bands(spark: SparkSession, root) -> DataFrame:
    """Four equal-count bands of the study lab's numeric results."""
    labs = distinct_lab_results(cr.extract_source(spark, root), STUDY_LAB).where(F.col("result_num").isNotNull())
    return equal_count_bands(labs.select("lab_result_cm_id", "result_num"),
                             [F.col("result_num").asc(), F.col("lab_result_cm_id").asc()], 4)


LAB_BANDS_SQL = f"""
SELECT lab_result_cm_id, result_num,
       CAST(ntile(4) OVER (ORDER BY result_num, lab_result_cm_id) AS INTEGER) AS band
FROM {_DISTINCT_LAB_SQL} WHERE lab_loinc = '90025-6' AND result_num IS NOT NULL
"""


def mask_small_cells(spark: SparkSession, root) -> DataFrame:
    """Distinct patients per diagnosis code, counts below 11 released as 10."""
    dx = cr.extract_source(spark, root).table("diagnosis").where(F.col("dx").isNotNull())
    counts = dx.groupBy("dx").agg(F.count_distinct("patid").alias("n"))
    return counts.select("dx", sm.mask_small(F.col("n")).alias("n_patients"))


MASKED_PATIENTS_PER_CODE_SQL = """
SELECT dx, CASE WHEN count(DISTINCT patid) BETWEEN 1 AND 10 THEN 10 ELSE count(DISTINCT patid) END AS n_patients
FROM diagnosis WHERE dx IS NOT NULL GROUP BY dx
"""


def top_codes_by_patients(spark: SparkSession, root, k: int = 20) -> DataFrame:
    """The diagnosis codes carried by the most distinct patients (a top-k report)."""
    dx = cr.extract_source(spark, root).table("diagnosis").where(F.col("dx").isNotNull())
    counts = dx.groupBy("dx", "dx_type").agg(F.count_distinct("patid").alias("n_patients"),
                                             F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_patients").desc(), F.col("dx").asc(), F.col("dx_type").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "dx", "dx_type", "n_patients", "n_rows")


TOP_CODES_SQL = """
WITH c AS (SELECT dx, dx_type, count(DISTINCT patid) AS n_patients, count(*) AS n_rows FROM diagnosis
           WHERE dx IS NOT NULL GROUP BY dx, dx_type),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_patients DESC, dx, dx_type NULLS FIRST) AS INTEGER) AS rank, *
      FROM c)
SELECT rank, dx, dx_type, n_patients, n_rows FROM r WHERE rank <= 20
"""


def table_one(spark: SparkSession, root) -> DataFrame:
    """'Table 1' of the ICD-in-setting cohort: age band, sex and race counts, age statistics and the total."""
    demo = cq.patient_demographics(spark, root)
    return sm.table_one(demo, ["age_cat", "sex_label", "race_label"], ["age_at_end"])


TABLE_ONE_SQL = f"""
WITH p AS ({cq.DEMOGRAPHICS_SQL}),
cat AS (SELECT block, block || '_' || coalesce(level, 'NA') AS variable, level AS "Characteristics",
               'cat' AS var_type, CAST(count(*) AS DOUBLE) AS value
        FROM (SELECT 'age_cat' AS block, age_cat AS level FROM p UNION ALL SELECT 'sex_label', sex_label FROM p
              UNION ALL SELECT 'race_label', race_label FROM p) GROUP BY block, level),
s AS (SELECT avg(age_at_end) AS mean, stddev_samp(age_at_end) AS sd, quantile_cont(age_at_end, 0.5) AS median,
             quantile_cont(age_at_end, 0.25) AS q25, quantile_cont(age_at_end, 0.75) AS q75 FROM p),
cont AS (SELECT 'age_at_end' AS block, 'age_at_end_' || k AS variable, k AS "Characteristics", 'cont' AS var_type,
                CAST(v AS DOUBLE) AS value
         FROM (SELECT 'mean' AS k, mean AS v FROM s UNION ALL SELECT 'sd', sd FROM s
               UNION ALL SELECT 'median', median FROM s UNION ALL SELECT 'quantile_25', q25 FROM s
               UNION ALL SELECT 'quantile_75', q75 FROM s))
SELECT * FROM cat UNION ALL SELECT * FROM cont
UNION ALL SELECT 'Total', 'Total', 'Total', 'Total', CAST(count(*) AS DOUBLE) FROM p
"""


CHAIN_STEPS = [(1, "Hypertension, 2+ dates 2015-2022"), (2, "Study medication"), (3, "No death record")]


def attrition_counts(spark: SparkSession, root) -> DataFrame:
    """Distinct patients after each step of the chained cohort, zero steps included."""
    src = cr.extract_source(spark, root)
    s1 = cr.chain_step1(spark, src)
    s2 = cr.chain_step2(spark, src, s1)
    s3 = cr.chain_step3(spark, src, s2)
    return sm.attrition_counts([(n, label, c) for (n, label), c in zip(CHAIN_STEPS, [s1, s2, s3])])


CHAIN_ATTRITION_SQL = f"""
WITH s1 AS ({cr.HYPERTENSION_TWO_DATES_SQL}), s3 AS ({cr.CRITERIA_CHAIN_SQL}),
s2 AS (SELECT DISTINCT patid FROM ({cr._MED_EVENTS_SQL}) WHERE patid IN (SELECT patid FROM s1))
SELECT CAST(1 AS INTEGER) AS step_number, 'Hypertension, 2+ dates 2015-2022' AS attrition_step,
       (SELECT count(DISTINCT patid) FROM s1) AS num_pts
UNION ALL SELECT 2, 'Study medication', (SELECT count(DISTINCT patid) FROM s2)
UNION ALL SELECT 3, 'No death record', (SELECT count(DISTINCT patid) FROM s3)
"""


FLAGSHIP_STEPS = [(1, "All patients"), (2, "ICD diagnosis in AV/TH/ED/IP"), (3, "Study medication 2013-2024")]


def attrition_report(spark: SparkSession, root) -> DataFrame:
    """Flagship attrition per site with retention against the prior and first step."""
    src = cr.extract_source(spark, root)
    sites = cq.site_extract_source(spark, root).table("demographic").select("patid", "site")
    s1 = cr.flagship_step1(spark, src)
    s2 = cr.flagship_step2(spark, src, s1)
    steps = [sites.select("patid"), s1, s2]
    with_site = [c.select("patid").join(sites, "patid", "left") for c in steps]
    counts = sm.attrition_counts([(n, label, c) for (n, label), c in zip(FLAGSHIP_STEPS, with_site)], "site")
    return sm.attrition_metrics(counts, "site").select(
        "site", "step_number", "attrition_step", "num_pts", "prop_retained_prior", "ct_diff_prior",
        "prop_diff_prior", "prop_retained_start")


FLAGSHIP_ATTRITION_SQL = f"""
WITH s2 AS ({cr.FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL}), s3 AS ({cr.FLAGSHIP_REQUEST_SQL}),
t AS (SELECT 1 AS step_number, patid FROM demographic UNION SELECT 2, patid FROM s2 UNION SELECT 3, patid FROM s3),
c AS (SELECT d.site, t.step_number, count(DISTINCT t.patid) AS n FROM t LEFT JOIN demographic d USING (patid)
      GROUP BY d.site, t.step_number),
g AS (SELECT site, s AS step_number FROM (SELECT DISTINCT site FROM c), (VALUES (1), (2), (3)) v(s)),
f AS (SELECT g.site, g.step_number, coalesce(c.n, 0) AS num_pts FROM g LEFT JOIN c
      ON g.site IS NOT DISTINCT FROM c.site AND g.step_number = c.step_number),
w AS (SELECT *, lag(num_pts) OVER (PARTITION BY site ORDER BY step_number) AS prior,
             first(num_pts) OVER (PARTITION BY site ORDER BY step_number) AS start FROM f)
SELECT site, CAST(step_number AS INTEGER) AS step_number,
  CASE step_number WHEN 1 THEN 'All patients' WHEN 2 THEN 'ICD diagnosis in AV/TH/ED/IP'
       ELSE 'Study medication 2013-2024' END AS attrition_step, num_pts,
  num_pts / nullif(prior, 0)::DOUBLE AS prop_retained_prior, prior - num_pts AS ct_diff_prior,
  (prior - num_pts) / nullif(prior, 0)::DOUBLE AS prop_diff_prior,
  CASE WHEN step_number > 1 THEN num_pts / nullif(start, 0)::DOUBLE END AS prop_retained_start
FROM w
"""

SITE_COUNTS_SCHEMA = T.StructType([T.StructField("block", T.StringType()), T.StructField("level", T.StringType()),
                                   T.StructField("n", T.LongType())])
DEMOGRAPHIC_BLOCKS = ["sex", "race", "hispanic"]


def site_level_counts(demographic: DataFrame, blocks: list[str]) -> DataFrame:
    """Per site, rows per stored level of each block; null is the level 'NA'."""
    pairs = F.explode(F.array(*[F.struct(F.lit(b).alias("block"),
                                         F.coalesce(F.col(b).cast("string"), F.lit("NA")).alias("level"))
                                for b in blocks])).alias("_p")
    return (demographic.select("site", pairs).select("site", "_p.block", "_p.level")
            .groupBy("site", "block", "level").agg(F.count(F.lit(1)).alias("n")))


def multi_site_summary_report(spark: SparkSession, root) -> DataFrame:
    """Network report of the patient population: site counts written per site, pooled, masked, with percentages.

    Each site's unmasked counts are written as CSV (one folder per site); the
    pooling step reads whatever site folders there are in one scan and writes
    the pooled masked table. Levels are never null, so a null read back was
    empty text.
    """
    demo = cq.site_extract_source(spark, root).table("demographic")
    run = new_run_folder(spark, "site_summary")
    site_dir = f"{run}/site_counts"
    counts = site_level_counts(demo, DEMOGRAPHIC_BLOCKS)
    write_results_csv(counts, site_dir, partition_by=["site"])
    back = read_site_results(spark, site_dir, SITE_COUNTS_SCHEMA).fillna("", ["level"])
    pooled = sm.pool_site_counts(back, ["block", "level"]).withColumn("pooled_count", sm.mask_small(F.col("pooled_count")))
    report = (pooled.where(F.col("pooled_count") > 0)
              .withColumn("percentage", sm.block_percentage(F.col("pooled_count"), ["block"]))
              .select("block", "level", "n_sites", "pooled_count", "percentage"))
    report.write.parquet(f"{run}/pooled")
    return spark.read.parquet(f"{run}/pooled")


POPULATION_REPORT_SQL = """
WITH l AS (SELECT site, 'sex' AS block, coalesce(sex, 'NA') AS level FROM demographic
           UNION ALL SELECT site, 'race', coalesce(race, 'NA') FROM demographic
           UNION ALL SELECT site, 'hispanic', coalesce(hispanic, 'NA') FROM demographic),
s AS (SELECT site, block, level, count(*) AS n FROM l GROUP BY ALL),
p AS (SELECT block, level, count(*) AS n_sites, sum(n) AS c FROM s GROUP BY block, level),
m AS (SELECT block, level, n_sites, CAST(CASE WHEN c < 11 THEN 10 ELSE c END AS BIGINT) AS pooled_count FROM p)
SELECT block, level, n_sites, pooled_count,
       round_even(100.0 * pooled_count / sum(pooled_count) OVER (PARTITION BY block), 2) AS percentage FROM m
"""


def code_frequency_by_year(spark: SparkSession, root) -> DataFrame:
    """Distinct patients per year with a hypertension code, per site and pooled ('ALL', masked after pooling)."""
    src = cr.extract_source(spark, root)
    sites = cq.site_extract_source(spark, root).table("demographic").select("patid", "site")
    d = F.coalesce("dx_date", "admit_date")
    years = (src.table("diagnosis").where(F.col("dx").isin(HTN_CODES))
             .select("patid", F.year(d).alias("year"))
             .where(F.col("year").between(*RELEASE_YEARS))
             .distinct().join(sites, "patid", "inner"))
    per_site = years.groupBy("site", "year").agg(F.count(F.lit(1)).alias("n_patients"))
    pooled = (years.select("year", "patid").distinct().groupBy("year")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("ALL").alias("site"), "year", sm.mask_small(F.col("n")).alias("n_patients")))
    return per_site.unionByName(pooled).select("site", F.col("year").cast("int"), F.col("n_patients").cast("long"))


CODE_FREQUENCY_SQL = """
WITH y AS (SELECT DISTINCT x.patid, CAST(year(coalesce(x.dx_date, x.admit_date)) AS INTEGER) AS year, d.site
           FROM diagnosis x JOIN demographic d USING (patid)
           WHERE x.dx IN ('I10', 'I94.17', '443.12')
             AND year(coalesce(x.dx_date, x.admit_date)) BETWEEN 2010 AND 2024)
SELECT site, year, count(DISTINCT patid) AS n_patients FROM y GROUP BY site, year
UNION ALL
SELECT 'ALL', year, CASE WHEN count(DISTINCT patid) < 11 THEN 10 ELSE count(DISTINCT patid) END FROM y GROUP BY year
"""


REPORT_ORDER = ["age_cat", "sex_label", "race_label"]
REPORT_COHORTS = [("any_dx", "Any ICD diagnosis")]


def report_summary_table(spark: SparkSession, root) -> DataFrame:
    """Table 1 rows labelled for the report: cohort name, section, presence labels, percentages, display order."""
    names = spark.createDataFrame(REPORT_COHORTS, "cohort_id string, cohort_name string")
    t1 = rp.label_cohorts(table_one(spark, root).withColumn("cohort_id", F.lit("any_dx")), names)
    labelled = t1.withColumns({"Characteristics": rp.label_presence(F.col("block"), F.col("Characteristics")),
                               "section": rp.classify_report_domains(F.col("block"))})
    ordered = rp.order_summary_blocks(rp.block_percentages(labelled), REPORT_ORDER)
    return ordered.select("Cohort", "section", "block", "variable", "Characteristics", "var_type", "value",
                          "percentage", "display_order")


REPORT_TABLE_SQL = f"""
WITH t AS ({TABLE_ONE_SQL}),
l AS (SELECT 'Any ICD diagnosis' AS "Cohort",
  CASE WHEN block IN ('Total', 'age_at_end', 'age_cat', 'sex_label', 'race_label') OR contains(block, 'payer')
       THEN 'Demographics' WHEN block = 'bmi_category' THEN 'Vitals'
       WHEN starts_with(block, 'dx_') THEN 'Diagnosis-based Covariates' ELSE 'Visit-based Covariates' END AS section,
  block, variable,
  CASE WHEN "Characteristics" IS NULL AND contains(block, 'payer') THEN 'Missing'
       WHEN "Characteristics" IS NULL THEN 'Absent' WHEN "Characteristics" = 'yes' THEN 'Present'
       ELSE "Characteristics" END AS "Characteristics", var_type, value FROM t)
SELECT *, CASE WHEN var_type = 'cat' THEN round_even(100 * value / sum(value) OVER (PARTITION BY "Cohort", block), 2)
              END AS percentage,
  CAST(row_number() OVER (ORDER BY CASE block WHEN 'Total' THEN 0 WHEN 'age_at_end' THEN 1 WHEN 'age_cat' THEN 2
       WHEN 'sex_label' THEN 3 ELSE 4 END,
       CASE WHEN block = 'age_at_end' THEN list_position(['mean', 'sd', 'median', 'quantile_25', 'quantile_75'],
            "Characteristics") END NULLS FIRST, value DESC, "Characteristics") AS INTEGER) AS display_order
FROM l
"""


def summary_slice(spark: SparkSession, root, section: str = "Demographics") -> DataFrame:
    """Categorical and total rows of one report section, by block then descending count, with their position."""
    table = report_summary_table(spark, root)
    rows = F.col("section") == section
    kinds = F.col("var_type").isin("cat", "Total")
    return ordered_slice(table, rows & kinds, [F.col("block"), F.col("value").desc(), F.col("Characteristics")]) \
        .select("position", "block", "Characteristics", "value", "percentage")


SUMMARY_SLICE_SQL = f"""
WITH t AS ({REPORT_TABLE_SQL})
SELECT CAST(row_number() OVER (ORDER BY block, value DESC, "Characteristics") AS INTEGER) AS position, block,
       "Characteristics", value, percentage
FROM t WHERE section = 'Demographics' AND var_type IN ('cat', 'Total')
"""


def lab_value_trajectory(spark: SparkSession, root, loinc: str = STUDY_LAB) -> DataFrame:
    """Per patient of the ICD-in-setting cohort: first and last result of a lab test on or after the index date.

    Results are one per result id with a value and a date (result date, else
    order date). The first is the earliest (ties by lowest id), the last the
    latest (ties by highest id); ``change`` is last minus first. Results are
    reduced to one row per patient and day before they meet the cohort.
    """
    src = cr.extract_source(spark, root)
    index = cr.criterion_diagnosis_setting(spark, src).select(
        "patid", F.col("criterion_any_dx_date").alias("index_date"))
    d = F.coalesce("result_date", "lab_order_date")
    labs = (src.table("lab_result_cm").where((F.col("lab_loinc") == loinc) & F.col("result_num").isNotNull()
                                             & d.isNotNull())
            .select("lab_result_cm_id", "patid", d.alias("d"), "result_num").dropDuplicates(["lab_result_cm_id"]))
    point = F.struct(F.col("d"), F.col("lab_result_cm_id"), F.col("result_num"))
    days = labs.groupBy("patid", "d").agg(F.count(F.lit(1)).alias("n"), F.min(point).alias("_f"), F.max(point).alias("_l"))
    rows = days.join(index, "patid").where(F.col("d") >= F.col("index_date"))
    return (rows.groupBy("patid", "index_date")
            .agg(F.sum("n").alias("n_results"), F.min("_f").alias("_f"), F.max("_l").alias("_l"))
            .select("patid", "index_date", "n_results", F.col("_f.d").alias("first_date"),
                    F.col("_f.result_num").alias("first_value"), F.col("_l.d").alias("last_date"),
                    F.col("_l.result_num").alias("last_value"),
                    (F.col("_l.result_num") - F.col("_f.result_num")).alias("change")))


LAB_TRAJECTORY_SQL = f"""
WITH idx AS (SELECT patid, criterion_any_dx_date AS index_date FROM ({cr.FIRST_ICD_DIAGNOSIS_IN_SETTING_SQL})),
l AS (SELECT DISTINCT lab_result_cm_id, patid, coalesce(result_date, lab_order_date) AS d, result_num
      FROM lab_result_cm WHERE lab_loinc = '90025-6' AND result_num IS NOT NULL
        AND coalesce(result_date, lab_order_date) IS NOT NULL),
j AS (SELECT l.*, idx.index_date FROM l JOIN idx USING (patid) WHERE l.d >= idx.index_date)
SELECT patid, index_date, count(*) AS n_results, arg_min(d, (d, lab_result_cm_id)) AS first_date,
  arg_min(result_num, (d, lab_result_cm_id)) AS first_value, arg_max(d, (d, lab_result_cm_id)) AS last_date,
  arg_max(result_num, (d, lab_result_cm_id)) AS last_value,
  arg_max(result_num, (d, lab_result_cm_id)) - arg_min(result_num, (d, lab_result_cm_id)) AS change
FROM j GROUP BY patid, index_date
"""
