"""Code-set files: a folder of CSVs ``(codetype, code[, descrip])``, one code set per file.

The whole folder is read in one scan; each row is tagged with its file name
as the code-set name (``htn.csv``, or a folder ``htn.csv`` of part files as
Spark writes it). Lookup maps kept in the same folder under reserved
names are not code sets and are skipped; the crosswalk among them says where
each code type is matched. Codes are read as text, never
inferred, so leading zeros survive.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.codesets import CodeSet
from cohortkit.sources.results import read_if_present

# File names (without .csv) that hold lookup maps or the crosswalk, not code sets.
RESERVED_FILES = ["ses_map", "ruca_map", "state_map", "payer_type_primary_map", "cohort_names_map", "crosswalks"]

FILE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _read_codes(spark: SparkSession, pattern: str) -> DataFrame:
    """(codeset, codetype, code) of all files that match; columns go by each file's own header, in any case and order.

    The header of every file is looked at first; files with equal headers are then read in one scan.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(pattern).inputFiles():
        path = re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file))
        header = tuple(c.strip().lower() for c in spark.read.options(**FILE_OPTIONS).csv(path).columns)
        if header:
            by_header.setdefault(header, []).append(path)
    codeset = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.csv(/[^/]*)?$", 1)
    found = [spark.createDataFrame([], "codeset string, codetype string, code string")]
    for header, paths in by_header.items():
        if {"codetype", "code"} <= set(header):
            text = T.StructType([T.StructField(c, T.StringType()) for c in header])
            found.append(spark.read.schema(text).options(**FILE_OPTIONS).csv(paths).select(codeset.alias("codeset"), "codetype", "code"))
        elif wrong := [p for p in paths if not re.search(rf"/({'|'.join(RESERVED_FILES)})\.csv(/[^/]*)?$", p)]:
            raise ValueError(f"code-set files need columns codetype and code: {', '.join(wrong)}")
    return reduce(DataFrame.unionByName, found)


def load_codeset_directory(spark: SparkSession, folder: str) -> DataFrame:
    """All code sets of ``folder`` as (codeset, codetype, code), without descriptions or reserved files."""
    return _read_codes(spark, f"{folder.rstrip('/')}/*.csv").where(~F.col("codeset").isin(RESERVED_FILES))


def load_crosswalk(spark: SparkSession, folder: str) -> DataFrame | None:
    """The folder's ``crosswalks.csv`` as (codetype, table, pcornet_vocab_type), all text; None if it has none."""
    found = read_if_present(spark.read.options(**FILE_OPTIONS), "csv", f"{folder.rstrip('/')}/crosswalks.csv")
    if found is None:
        return None
    named = found.toDF(*[c.strip().lower() for c in found.columns])
    columns = ["codetype", "table", "pcornet_vocab_type"]
    if missing := [c for c in columns if c not in named.columns]:
        raise ValueError(f"the crosswalk of {folder} lacks columns: {', '.join(missing)}")
    return named.select(columns).where(F.col("codetype").isNotNull())


def load_codeset(spark: SparkSession, path: str, name: str | None = None) -> CodeSet:
    """One code-set file (or folder of part files) as a CodeSet."""
    return CodeSet(_read_codes(spark, path).select("codetype", "code"), None, name)
