"""Rules for matching, routing, date bounds, score edges and site columns.

Rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortkit.operators.codesets import CodeSet, UnknownCodeTypeError
from cohortkit.operators.criteria import define_criteria, parse_bound
from cohortkit.sources.cdm import MissingColumnsError, normalize_cdm_frame, source_from_frames

DX_SCHEMA = ("diagnosisid long, patid string, encounterid string, enc_type string, admit_date date, dx string, "
             "dx_type string, dx_date date")


def _dx(spark):
    rows = [(1, "a", "e1", "AV", dt.date(2020, 1, 1), "I10", "10", None),
            (2, "b", "e2", "AV", dt.date(2020, 1, 1), "*", "10", None),
            (3, "c", "e3", "AV", dt.date(2020, 1, 1), "i10", "09", None)]
    return source_from_frames(spark, {"diagnosis": spark.createDataFrame(rows, DX_SCHEMA)})


def test_matching_is_exact_and_ignores_vocabulary(spark):
    src = _dx(spark)
    got = define_criteria(src, CodeSet.from_pairs(spark, [("DX09", "I10")]), "x").collect()
    assert [r.patid for r in got] == ["a"]


def test_star_with_other_codes_is_a_literal_code(spark):
    src = _dx(spark)
    got = define_criteria(src, CodeSet.from_pairs(spark, [("DX10", "*"), ("DX10", "Q99")]), "x").collect()
    assert [r.patid for r in got] == ["b"]


def test_all_star_codes_select_a_vocabulary(spark):
    src = _dx(spark)
    got = define_criteria(src, CodeSet.from_pairs(spark, [("DX09", "*")]), "x").collect()
    assert [r.patid for r in got] == ["c"]


def test_wildcards_need_a_vocabulary_column(spark):
    src = source_from_frames(spark, {})
    with pytest.raises(ValueError):
        define_criteria(src, CodeSet.from_pairs(spark, [("PR00", "*")]), "x").collect()


def test_code_set_spanning_domains_is_an_error(spark):
    with pytest.raises(ValueError):
        CodeSet.from_pairs(spark, [("DX10", "I10"), ("PX10", "0DT70ZZ")]).domain()


def test_unknown_code_type_is_an_error(spark):
    with pytest.raises(UnknownCodeTypeError):
        CodeSet.from_pairs(spark, [("ZZ99", "1")]).domains()


@pytest.mark.parametrize("text,want", [("2020-03-04", dt.date(2020, 3, 4)), ("03/04/2020", dt.date(2020, 3, 4))])
def test_date_bounds_accept_iso_and_month_first(text, want):
    assert parse_bound(text) == want


@pytest.mark.parametrize("bad", ["04.03.2020", "next year", "2020-13-01"])
def test_unreadable_date_bounds_raise(bad):
    with pytest.raises(ValueError):
        parse_bound(bad)


def test_literal_bounds_must_be_ordered(spark):
    with pytest.raises(ValueError):
        define_criteria(_dx(spark), CodeSet.from_pairs(spark, [("DX10", "I10")]), "x", start="2021-01-01",
                        end="2020-01-01")


def test_site_columns_drop_unless_kept(spark):
    df = spark.createDataFrame([("1", "site_a", dt.date(2000, 1, 1), "F", "N", "05")],
                               "PATID string, SITE string, BIRTH_DATE date, SEX string, HISPANIC string, RACE string")
    assert normalize_cdm_frame(df, "demographic").columns == ["patid", "birth_date", "sex", "hispanic", "race"]
    assert "site" in normalize_cdm_frame(df, "demographic", keep_site=True).columns
    with pytest.raises(MissingColumnsError):
        normalize_cdm_frame(df.drop("RACE"), "demographic")


def test_vocabulary_tables_read_from_their_own_namespace(spark, tmp_path):
    concept = spark.createDataFrame([(1000001, "Essential hypertension", "I10", "ICD10CM")],
                                    "CONCEPT_ID long, CONCEPT_NAME string, CONCEPT_CODE string, VOCABULARY_ID string")
    concept.write.parquet(str(tmp_path / "concept.parquet"))
    from cohortkit.sources.cdm import CdmSource
    src = CdmSource(spark, "/extract-not-read", vocabulary_root=str(tmp_path))
    got = src.vocabulary_table("concept")
    assert got.columns == ["concept_id", "concept_name", "concept_code", "vocabulary_id"]
    assert got.collect()[0].concept_code == "I10"
