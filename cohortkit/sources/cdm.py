"""Reading common-data-model tables by logical name.

A site delivers its extract under its own physical names and sometimes with
upper-case column names. ``CdmSource`` maps the logical table names the
operators use (``diagnosis``, ``procedures`` ...) to the site's physical tables,
lower-cases column names, drops site columns unless asked to keep them, casts
declared columns to their declared types and checks that required columns
exist. Types are never inferred from values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, X = T.StringType(), T.DateType(), T.LongType(), T.DoubleType()

# Declared column types of the data-model tables, in delivery order.
CDM_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "demographic": [("patid", S), ("birth_date", D), ("sex", S), ("hispanic", S), ("race", S),
                    ("pat_pref_language_spoken", S), ("raw_sex", S)],
    "encounter": [("encounterid", S), ("patid", S), ("admit_date", D), ("admit_time", S),
                  ("discharge_date", D), ("enc_type", S), ("facilityid", S), ("payer_type_primary", S),
                  ("payer_type_secondary", S), ("raw_payer_name_primary", S)],
    "diagnosis": [("diagnosisid", L), ("patid", S), ("encounterid", S), ("enc_type", S), ("admit_date", D),
                  ("providerid", S), ("dx", S), ("dx_type", S), ("dx_date", D), ("dx_source", S),
                  ("dx_origin", S), ("pdx", S), ("raw_dx", S)],
    "procedures": [("proceduresid", L), ("patid", S), ("encounterid", S), ("enc_type", S), ("admit_date", D),
                   ("px_date", D), ("px", S), ("px_type", S), ("px_source", S), ("raw_px", S)],
    "prescribing": [("prescribingid", L), ("patid", S), ("encounterid", S), ("rx_order_date", D),
                    ("rx_start_date", D), ("rxnorm_cui", S), ("raw_rx_med_name", S), ("rx_days_supply", L),
                    ("rx_source", S)],
    "dispensing": [("dispensingid", L), ("patid", S), ("prescribingid", L), ("dispense_date", D), ("ndc", S),
                   ("dispense_sup", L), ("dispense_amt", X), ("dispense_source", S)],
    "med_admin": [("medadminid", L), ("patid", S), ("encounterid", S), ("medadmin_start_date", D),
                  ("medadmin_type", S), ("medadmin_code", S), ("medadmin_dose_admin", X), ("medadmin_route", S)],
    "lab_result_cm": [("lab_result_cm_id", L), ("patid", S), ("encounterid", S), ("lab_loinc", S),
                      ("lab_order_date", D), ("result_date", D), ("result_num", X), ("result_unit", S),
                      ("result_qual", S), ("raw_lab_name", S)],
    "vital": [("vitalid", L), ("patid", S), ("encounterid", S), ("measure_date", D), ("ht", X), ("wt", X),
              ("original_bmi", X), ("vital_source", S)],
    "immunization": [("immunizationid", L), ("patid", S), ("encounterid", S), ("vx_code_type", S),
                     ("vx_code", S), ("vx_admin_date", D), ("vx_status", S), ("vx_source", S)],
    "lds_address_history": [("addressid", L), ("patid", S), ("address_use", S), ("address_type", S),
                            ("address_preferred", S), ("address_city", S), ("address_state", S),
                            ("address_zip5", S), ("address_zip9", S), ("address_period_start", D),
                            ("address_period_end", D)],
    "death": [("patid", S), ("death_date", D), ("death_date_impute", S), ("death_source", S),
              ("death_match_confidence", S)],
    "obs_clin": [("obsclinid", L), ("patid", S), ("encounterid", S), ("obsclin_start_date", D), ("obsclin_type", S),
                 ("obsclin_code", S), ("obsclin_result_num", X), ("obsclin_result_unit", S), ("obsclin_source", S)],
}

# Columns each table must carry for the operators to work on it.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "demographic": ["patid", "birth_date", "sex", "hispanic", "race"],
    "encounter": ["patid", "encounterid", "enc_type", "admit_date"],
    "diagnosis": ["patid", "encounterid", "enc_type", "dx", "dx_type", "dx_date", "admit_date"],
    "procedures": ["patid", "encounterid", "enc_type", "px", "px_type", "px_date", "admit_date"],
    "prescribing": ["patid", "encounterid", "rxnorm_cui", "rx_order_date"],
    "dispensing": ["patid", "ndc", "dispense_date"],
    "med_admin": ["patid", "encounterid", "medadmin_code", "medadmin_start_date"],
    "lab_result_cm": ["patid", "encounterid", "lab_loinc", "result_date", "lab_order_date"],
    "vital": ["patid", "vitalid", "measure_date", "ht", "wt"],
    "immunization": ["patid", "encounterid", "vx_code", "vx_admin_date"],
    "lds_address_history": ["patid", "addressid", "address_zip5", "address_state", "address_period_start",
                            "address_period_end"],
    "death": ["patid", "death_date"],
    "obs_clin": ["patid", "encounterid", "obsclin_code", "obsclin_start_date"],
}

# The physical names of this delivery format, where they differ from the logical ones.
DEFAULT_NAME_MAP = {"procedures": "procedure_events"}


class MissingColumnsError(ValueError):
    """A data-model table lacks columns that the operators need."""


def normalize_cdm_frame(df: DataFrame, name: str, keep_site: bool = False,
                        required: list[str] | None = None) -> DataFrame:
    """Lower-case column names, drop site columns, cast declared columns and check required ones."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    if not keep_site:
        lowered = lowered.drop(*[c for c in lowered.columns if "site" in c])
    need = REQUIRED_COLUMNS.get(name, []) if required is None else required
    missing = [c for c in need if c not in lowered.columns]
    if missing:
        raise MissingColumnsError(f"table {name!r} lacks required columns: {', '.join(missing)}")
    declared = dict(CDM_SCHEMAS.get(name, []))
    current = dict(lowered.dtypes)
    casts = {c: F.col(c).cast(t) for c, t in declared.items()
             if c in current and current[c] != t.simpleString()}
    return lowered.withColumns(casts) if casts else lowered


def _read_text_table(spark: SparkSession, path: str, name: str, fmt: str, options: dict[str, str]) -> DataFrame:
    declared = dict(CDM_SCHEMAS[name])
    if fmt == "csv":
        rows = spark.read.options(**{"header": "true", "enforceSchema": "false", **options}).csv(path)
        rows = rows.toDF(*[c.strip().lower() for c in rows.columns])
    else:
        names = [*declared, "site"] if name == "demographic" else list(declared)
        fields = F.transform_keys(F.from_json("value", "map<string,string>", options), lambda key, _: F.lower(key))
        rows = spark.read.text(path).select(fields.alias("_fields")).select(*[F.col("_fields")[c].alias(c) for c in names])
    return rows.withColumns({c: F.col(c).try_cast(declared[c]) for c in rows.columns if c in declared})


def read_cdm_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", keep_site: bool = False,
                   required: list[str] | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table from ``path`` and normalize it as a data-model table named ``name``.

    Text formats are read as text, by column name in any case and order, and
    cast to the declared types, so ids and codes keep their leading zeros and
    unreadable values become null. The CSV files of one table must agree on
    their header; a file that departs from it is an error. JSON holds one
    object a line. Parquet and ORC carry their own types.
    """
    if fmt in ("csv", "json"):
        if name not in CDM_SCHEMAS:
            raise ValueError(f"no declared schema for text table {name!r}")
        df = _read_text_table(spark, path, name, fmt, dict(options or {}))
    else:
        df = spark.read.options(**(options or {})).format(fmt).load(path)
    return normalize_cdm_frame(df, name, keep_site=keep_site, required=required)


class CdmSource:
    """Tables of one site's extract, addressed by logical name.

    ``root`` is a folder of ``<physical>.parquet`` datasets, or a catalog
    namespace when ``fmt`` is ``"table"``. ``name_map`` maps logical names to
    the site's physical names; ``vocabulary_root`` is the separate namespace of
    vocabulary tables.
    """

    def __init__(self, spark: SparkSession, root: str, name_map: Mapping[str, str] | None = None,
                 fmt: str = "parquet", keep_site: bool = False, vocabulary_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name_map = {**DEFAULT_NAME_MAP, **(name_map or {})}
        self.fmt = fmt
        self.keep_site = keep_site
        self.vocabulary_root = vocabulary_root
        self._frames: dict[tuple[str, bool], DataFrame] = {}

    def physical_name(self, name: str) -> str:
        return self.name_map.get(name, name)

    def table(self, name: str, keep_site: bool | None = None) -> DataFrame:
        keep = self.keep_site if keep_site is None else keep_site
        key = (name, keep)
        if key not in self._frames:
            physical = self.physical_name(name)
            if self.fmt == "table":
                raw = self.spark.table(f"{self.root}.{physical}")
                self._frames[key] = normalize_cdm_frame(raw, name, keep_site=keep)
            else:
                self._frames[key] = read_cdm_table(self.spark, f"{self.root}/{physical}.{self.fmt}", name,
                                                   fmt=self.fmt, keep_site=keep)
        return self._frames[key]

    def with_table(self, name: str, df: DataFrame) -> "CdmSource":
        """This source with ``name`` served from ``df`` (normalized like a read table)."""
        other = CdmSource(self.spark, self.root, self.name_map, self.fmt, self.keep_site, self.vocabulary_root)
        other._frames = dict(self._frames)
        other._frames[(name, self.keep_site)] = normalize_cdm_frame(df, name, keep_site=self.keep_site, required=[])
        return other

    def vocabulary_table(self, name: str) -> DataFrame:
        """Read a table of the vocabulary namespace, normalized the same way."""
        if not self.vocabulary_root:
            raise ValueError("no vocabulary namespace configured")
        if self.fmt == "table":
            raw = self.spark.table(f"{self.vocabulary_root}.{name}")
        else:
            raw = self.spark.read.format(self.fmt).load(f"{self.vocabulary_root}/{name}.{self.fmt}")
        return normalize_cdm_frame(raw, name, required=[])

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def source_from_frames(spark: SparkSession, frames: Mapping[str, DataFrame], keep_site: bool = False) -> CdmSource:
    """A source whose tables are DataFrames the caller already holds, normalized like read tables."""
    src = CdmSource(spark, "", keep_site=keep_site)
    for name, df in frames.items():
        src._frames[(name, keep_site)] = normalize_cdm_frame(df, name, keep_site=keep_site, required=[])
    return src
