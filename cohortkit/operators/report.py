"""Report-ready summary tables: cohort names, report sections, presence labels, percentages and display order.

All of these run on summary tables (a few rows per block and level), never on
patient rows, so the one unpartitioned ordering window here stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.summary import CONTINUOUS_STATISTICS, block_percentage

# Blocks shown under Demographics; any block naming a payer is demographic too.
DEMOGRAPHIC_BLOCKS = ["Total", "age_at_end", "age_cat", "sex_label", "race_label", "hispanic_label",
                      "year_month_of_hei", "month_of_hei", "year_of_hei", "payer_cat"]
# Blocks of area-level measures.
AREA_BLOCKS = ["adi_quartile", "ruca_code", "state_name"]


def label_cohorts(df: DataFrame, names: DataFrame, cohort: str = "cohort_id") -> DataFrame:
    """Add ``Cohort``, the display name of each row's cohort id from a (cohort_id, cohort_name) map; unknown is null."""
    lookup = names.select(F.col("cohort_id").alias(cohort), F.col("cohort_name").alias("Cohort")).dropDuplicates([cohort])
    return df.join(lookup, cohort, "left")


def classify_report_domains(block: Column, treatments: Sequence[str] = ()) -> Column:
    """Report section of a summary block: exact names first, then name prefixes; the rest are visit-based.

    ``treatments`` names the study's own blocks of cancer treatments.
    """
    return (F.when(block.isin(DEMOGRAPHIC_BLOCKS) | block.contains("payer"), "Demographics")
            .when(block == "bmi_category", "Vitals")
            .when(block.isin(AREA_BLOCKS), "Area-level Measure")
            .when(block.startswith("px_cs"), "Procedure-based Covariates")
            .when(block.startswith("dx_"), "Diagnosis-based Covariates")
            .when(block.isin(list(treatments)), "Cancer Treatments Covariates")
            .otherwise("Visit-based Covariates"))


def label_presence(block: Column, level: Column) -> Column:
    """Null levels read 'Missing' in payer blocks and 'Absent' elsewhere; 'yes' reads 'Present'."""
    return (F.when(level.isNull() & block.contains("payer"), "Missing").when(level.isNull(), "Absent")
            .when(level == "yes", "Present").otherwise(level))


def block_percentages(df: DataFrame, partition: Sequence[str] = ("Cohort", "block")) -> DataFrame:
    """``percentage`` of each categorical row within its cohort and block, 2 places; null for other rows."""
    return df.withColumn("percentage", F.when(F.col("var_type") == "cat",
                                              block_percentage(F.col("value"), list(partition))))


def order_summary_blocks(df: DataFrame, categorical_order: Sequence[str], position: str = "display_order") -> DataFrame:
    """Consecutive display positions: Total, the age statistics in their fixed order, then each listed block
    by descending count (ties by level)."""
    block = F.col("block")
    stat = F.array_position(F.array(*[F.lit(s) for s in CONTINUOUS_STATISTICS]), F.col("Characteristics"))
    group = (F.when(block == "Total", 0).when(block == "age_at_end", 1)
             .otherwise(F.array_position(F.array(*[F.lit(b) for b in categorical_order]), block) + 1))
    order = Window.orderBy(group, F.when(block == "age_at_end", stat), F.col("value").desc(), F.col("Characteristics"))
    return df.withColumn(position, F.row_number().over(order).cast("int"))
