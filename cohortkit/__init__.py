"""cohortkit: patient-cohort analytics on health-record tables, built on Spark.

The package selects patients by coded events, date windows, care setting and
event frequency; adds demographic, address, payer and BMI covariates; scores
child growth against caller-supplied references; and produces summary and
attrition tables that can be pooled across sites and masked for small counts.

Every operator is a function from DataFrames to DataFrames built from Spark's
own column expressions, so patient-level work stays distributed and Catalyst
plans the whole request as one lazy query.
"""

from cohortkit.sources.cdm import CdmSource, read_cdm_table
from cohortkit.operators.codesets import CodeSet
from cohortkit.operators.criteria import RelativeBound, define_criteria

__all__ = ["CdmSource", "read_cdm_table", "CodeSet", "RelativeBound", "define_criteria"]
