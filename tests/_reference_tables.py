"""Small made-up LMS references for tests: values are invented and linear, not clinical."""

from __future__ import annotations

from pyspark.sql import functions as F


def cdc_like(spark):
    ages = spark.range(0, 217).select((F.lit(24.0) + F.col("id")).alias("agemos"))
    a = F.col("agemos")
    return ages.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("sexn"), "agemos").select(
        "sexn", "agemos", F.lit(-2.0).alias("bmi_l"), (F.lit(16.0) + 0.02 * (a - 24)).alias("bmi_m"),
        F.lit(0.1).alias("bmi_s"), F.lit(-0.5).alias("wt_l"), (F.lit(12.0) + 0.25 * (a - 24)).alias("wt_m"),
        F.lit(0.12).alias("wt_s"), F.lit(1.0).alias("ht_l"), (F.lit(86.0) + 0.4 * (a - 24)).alias("ht_m"),
        F.lit(0.04).alias("ht_s"))


def who_like(spark):
    days = spark.range(0, 1857).select(F.col("id").cast("int").alias("agedays"))
    d = F.col("agedays")
    return days.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("sexn"), "agedays").select(
        "sexn", "agedays", F.lit(0.2).alias("wei_l"), (F.lit(3.3) + 0.013 * d).alias("wei_m"),
        F.lit(0.12).alias("wei_s"), F.lit(1.0).alias("len_l"), (F.lit(50.0) + 0.05 * d).alias("len_m"),
        F.lit(0.035).alias("len_s"), F.lit(-0.3).alias("bmi_l"), (F.lit(15.5) + 0.001 * d).alias("bmi_m"),
        F.lit(0.085).alias("bmi_s"))
