"""Deliveries as sites make them: text files with their own headers, odd site names, code-set folders, repeated loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import codesets as cs
from cohortkit.plans import ingest_requests as ij
from cohortkit.plans import summary_requests as sr
from cohortkit.sources.cdm import read_cdm_table, source_from_frames
from cohortkit.sources.codesets import load_codeset, load_codeset_directory
from cohortkit.streaming import refresh as rf


def test_site_report_counts_every_patient_whatever_the_site_is_called(spark, tmp_path):
    sites = ["a:1", "b,c", "d", None]
    spark.range(80).select(
        F.col("id").cast("string").alias("patid"), F.lit(None).cast("date").alias("birth_date"),
        F.when(F.col("id") < 20, "").otherwise("F").alias("sex"), F.lit("N").alias("hispanic"), F.lit(None).cast("string").alias("race"),
        F.element_at(F.array(*[F.lit(s) for s in sites]), (F.col("id") % 4 + 1).cast("int")).alias("site")
    ).write.parquet(str(tmp_path / "demographic.parquet"))
    got = {(r.block, r.level): (r.n_sites, r.pooled_count) for r in sr.multi_site_summary_report(spark, str(tmp_path)).collect()}
    assert got == {("sex", ""): (4, 20), ("sex", "F"): (4, 60), ("hispanic", "N"): (4, 80), ("race", "NA"): (4, 80)}


def test_text_tables_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "d.csv").write_text("SITE,SEX,Race,BIRTH_DATE,HISPANIC,PATID,EXTRA\ns1,F,05,2000-01-01,N,007,x\ns1,M,05,soon,N,008,x\n")
    (tmp_path / "d.json").write_text('{"SEX":"F","PATID":"007","Birth_Date":"2000-01-01","race":"05","EXTRA":1,"SITE":"s1"}\n{"patid":"008","SEX":"M"}\n')
    for fmt in ("csv", "json"):
        got = read_cdm_table(spark, str(tmp_path / f"d.{fmt}"), "demographic", fmt, keep_site=True)
        rows = [tuple(r) for r in got.select("patid", "sex", "birth_date", "site").orderBy("patid").collect()]
        assert rows[0] == ("007", "F", dt.date(2000, 1, 1), "s1") and rows[1][:3] == ("008", "M", None)


def test_code_sets_are_read_by_each_file_s_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("code,codetype\n007,RX11\n")
    (tmp_path / "htn.csv").write_text("CODETYPE,descrip,CODE\nDX10,high,I10\n")
    (tmp_path / "state_map.csv").write_text("state,name\nPA,Pennsylvania\n")
    got = load_codeset_directory(spark, str(tmp_path)).select("codetype", "code").collect()
    assert sorted(map(tuple, got)) == [("DX10", "I10"), ("RX11", "007")]
    assert load_codeset(spark, str(tmp_path / "htn.csv")).domain() == "diagnosis"
    (tmp_path / "bad.csv").write_text("name\nx\n")
    with pytest.raises(ValueError, match="bad.csv"):
        load_codeset_directory(spark, str(tmp_path))


def test_each_kind_of_code_type_matches_from_a_folder(spark, tmp_path):
    for name, line in {"listed": "DX10,I10", "vocabulary": "DX09,*", "observed": "OCLC,9843-4", "dead": "DTH,any", "filled": "RX11,*"}.items():
        (tmp_path / f"{name}.csv").write_text(f"codetype,code\n{line}\n")
    dx = [(1, "a", "I10", "10"), (1, "a", "I10", "10"), (2, "b", "I10", "10"), (3, "b", "401", "09"), (4, "c", "402", "09"), (5, "c", None, "09")]
    source = source_from_frames(spark, {
        "diagnosis": spark.createDataFrame(dx, "diagnosisid long, patid string, dx string, dx_type string").selectExpr(
            "*", "'e' AS encounterid", "'AV' AS enc_type", "date'2020-01-01' AS dx_date", "date'2020-01-01' AS admit_date"),
        "obs_clin": spark.sql("SELECT 1L AS obsclinid, 'a' AS patid, 'e' AS encounterid, '9843-4' AS obsclin_code, 'LC' AS obsclin_type, "
                              "date'2020-01-01' AS obsclin_start_date"),
        "dispensing": spark.sql("SELECT 1L AS dispensingid, 'a' AS patid, '007' AS ndc, date'2020-01-01' AS dispense_date"),
        "death": spark.sql("SELECT 'c' AS patid, date'2021-01-01' AS death_date, explode(array('L', 'S')) AS death_source")})
    got = {tuple(r) for r in ij.codeset_matches(spark, source, str(tmp_path)).collect()}
    assert got == {("listed", "diagnosis", 2, 2), ("vocabulary", "diagnosis", 2, 2), ("observed", "obs_clin", 1, 1),
                   ("dead", "death", 2, 1), ("filled", "dispensing", 1, 1)}
    (tmp_path / "odd.csv").write_text("codetype,code\nQQ10,1\n")
    with pytest.raises(cs.UnknownCodeTypeError):
        ij.codeset_matches(spark, source, str(tmp_path))


def test_event_load_merges_into_an_existing_table_with_a_new_checkpoint(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "table")

    def load(ids, checkpoint):
        spark.createDataFrame([(i, f"row {i}") for i in ids], "id long, note string").write.mode("append").parquet(landing)
        stream = rf.event_stream(spark, landing, spark.read.parquet(landing).schema)
        rf.refresh_event_table(stream, "id", target, str(tmp_path / checkpoint)).awaitTermination()
        return sorted(r.id if r.id is not None else -1 for r in spark.read.parquet(target).collect())

    assert load([1, 2, 2, None], "first") == [-1, 1, 2]
    assert load([2, 3], "first") == [-1, 1, 2, 3]
    assert load([4, None], "second") == [-1, 1, 2, 3, 4]


def test_event_load_reads_only_the_partitions_of_its_own_ids(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "table")
    spark.range(500).write.parquet(landing)

    def load():
        stream = rf.event_stream(spark, landing, spark.read.parquet(landing).schema)
        rf.refresh_event_table(stream, "id", target, str(tmp_path / "checkpoint"), buckets=8).awaitTermination()

    load()
    held = spark.read.parquet(target)
    of_one = held.where("id = 7").first().key_bucket
    # A made-up fault: partitions that the next batch has no reason to read are no longer readable.
    others = [f for f in (tmp_path / "table").glob("key_bucket=*/*.parquet") if f.parent.name != f"key_bucket={of_one}"]
    for file in others:
        file.write_bytes(b"damaged")
    assert others
    spark.createDataFrame([(7,)], "id long").write.mode("append").parquet(landing)
    load()
    assert spark.read.parquet(f"{target}/key_bucket={of_one}").where("id = 7").count() == 1


def test_first_load_moves_whole_rows_only_to_their_files(spark, tmp_path, monkeypatch):
    """Rows are shuffled whole once, by bucket; repeats, null ids among them, are found by id before. Rows are made up."""
    rows = [(i, f"row {i}") for i in range(300)] + [(7, "row 7"), (7, "row 7"), (None, "no id"), (None, "no id")]
    spark.createDataFrame(rows, "id long, text string").write.parquet(str(tmp_path / "landing"))
    plans, frame = [], type(spark.range(0))
    hint = frame.hint

    def seen(self, name, *of):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return hint(self, name, *of)

    monkeypatch.setattr(frame, "hint", seen)
    stream, target = rf.event_stream(spark, str(tmp_path / "landing"), spark.read.parquet(str(tmp_path / "landing")).schema), str(tmp_path / "table")
    rf.refresh_event_table(stream, "id", target, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(target).select("id", "text").collect()), key=repr) == sorted(set(rows), key=repr)
    before_lookup = plans[0].split("BroadcastExchange")[0]
    assert "LeftOuter" in before_lookup and "Exchange" not in before_lookup and "Aggregate" not in before_lookup
