"""The command-line runner and the session helpers."""

from __future__ import annotations

import os

from cohortkit.__main__ import main
from cohortkit.session import RECOMMENDED_CONF, apply_recommended_conf, folder_bytes, size_shuffles


def test_runner_writes_a_job_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "table_one")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        main(["summary_requests.table_one", sf_small, out, "--format", "csv"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == before, "a small extract keeps the session's setting"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert any(name.endswith(".csv") for name in os.listdir(out))
    back = spark.read.option("header", "true").csv(out)
    assert back.where("block = 'Total'").count() == 1


def test_shuffle_sizing_and_recommended_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffles(spark, 10 * 256 * 1024 * 1024 + 1) == 11
        assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
        apply_recommended_conf(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_folder_size_counts_files_at_every_depth(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "one.parquet").write_bytes(b"x" * 10)
    (tmp_path / "a" / "two.parquet").write_bytes(b"x" * 32)
    assert folder_bytes(spark, str(tmp_path)) == 42


def test_site_results_keep_every_site_and_a_missing_folder_is_empty(spark, tmp_path):
    from pyspark.sql import types as T

    from cohortkit.sources.results import read_site_results, write_results_csv
    schema = T.StructType([T.StructField("level", T.StringType()), T.StructField("n", T.LongType())])
    kept = [("a:1", " F", 3), ("b,c", "M ", 4), ("d", "M", 5), ("007", "M", 6)]
    rows = spark.createDataFrame(kept, "site string, level string, n long")
    write_results_csv(rows, str(tmp_path / "counts"), partition_by=["site"])
    back = read_site_results(spark, str(tmp_path / "counts"), schema)
    assert sorted(tuple(r) for r in back.select("site", "level", "n").collect()) == sorted(kept)
    assert read_site_results(spark, str(tmp_path / "none"), schema).count() == 0


def test_retained_tables_replace_their_own_name_and_refuse_managed_ones(spark):
    import uuid

    import pytest

    from cohortkit.sources.results import read_result_table, retain_table
    name = f"retained_{uuid.uuid4().hex[:8]}"
    retain_table(spark.range(3), name, "t")
    retain_table(spark.range(5), name, "t")
    assert read_result_table(spark, name, "t").count() == 5
    spark.range(2).write.saveAsTable(f"{name}_managed_t")
    with pytest.raises(ValueError):
        retain_table(spark.range(1), f"{name}_managed", "t")
    assert spark.table(f"{name}_managed_t").count() == 2


def test_runner_lists_jobs_of_extract_alone():
    from cohortkit.__main__ import list_jobs
    jobs = list_jobs()
    assert "criteria_requests.flagship_request" in jobs and "summary_requests.table_one" in jobs
    assert "bmi_requests.patient_bmi" not in jobs
