"""Run one job on an extract and write its result.

    python -m cohortkit criteria_requests.flagship_request /data/extract /results/flagship --format parquet

The job is named as ``<module>.<function>`` of ``cohortkit.plans``; it takes
the Spark session and the extract folder. The output folder must not exist.
Shuffles get more partitions than the session's setting if the extract's size asks for them.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

from cohortkit.session import TARGET_PARTITION_BYTES, apply_recommended_conf, folder_bytes, size_shuffles


def list_jobs() -> list[str]:
    """Every ``<module>.<function>`` of ``cohortkit.plans`` that runs on (spark, extract) alone."""
    import cohortkit.plans as plans
    jobs = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"cohortkit.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "root"]:
                jobs.append(f"{info.name}.{name}")
    return sorted(jobs)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cohortkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in cohortkit.plans, e.g. summary_requests.table_one; "
                                    "'list' prints the jobs")
    parser.add_argument("extract", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(list_jobs()))
        return
    if not args.extract or not args.output:
        parser.error("give the extract folder and the output folder")
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"cohortkit.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"cohortkit {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    least = int(spark.conf.get("spark.sql.shuffle.partitions")) * TARGET_PARTITION_BYTES
    size_shuffles(spark, max(least, folder_bytes(spark, args.extract)))
    writer = job(spark, args.extract).write
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
