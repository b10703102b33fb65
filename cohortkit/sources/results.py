"""Result tables: retained cohorts, CSV exports and site result files.

Intermediate cohorts that later steps reuse are cut from their lineage with a
reliable checkpoint in the cluster's shared checkpoint folder, so a lost
executor never forces the whole request to be recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the session's ``spark.checkpoint.dir`` with the Spark context and return it.

    When the setting is missing, a folder under the session's warehouse is
    used, which all executors share like the tables in it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def results_root(spark: SparkSession) -> str:
    """Folder for result files: ``spark.cohortkit.results.dir``, else ``results`` under the checkpoint folder."""
    path = spark.conf.get("spark.cohortkit.results.dir", None)
    return path.rstrip("/") if path else f"{ensure_checkpoint_dir(spark)}/results"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run has used, under the results root; nothing is deleted to make room."""
    return f"{results_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tagged_name(name: str, tag: str | None) -> str:
    return f"{name}_{tag}" if tag else name


def _full_name(name: str, tag: str | None, database: str | None) -> str:
    return f"{database}.{tagged_name(name, tag)}" if database else tagged_name(name, tag)


def retain_table(df: DataFrame, name: str, tag: str | None = None, database: str | None = None) -> DataFrame:
    """Save ``df`` as the result table ``name`` plus the request tag, replacing any table of that name.

    Each save writes a new folder under the results root and points the
    catalog name at it (an external table, so dropping the old name deletes
    no data), so the name always shows exactly the latest rows and nothing is
    appended; earlier folders are left in place. A managed table of the same
    name is refused rather than dropped.
    Returns the table read back by its tagged name, so later steps read the
    saved rows instead of recomputing the plan.
    """
    spark = df.sparkSession
    full = _full_name(name, tag, database)
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "MANAGED":
        raise ValueError(f"{full} is a managed table holding its own data; retained results replace only the "
                         "external tables they create, so it is left as it is")
    location = new_run_folder(spark, f"table-{full}")
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=location, source="parquet", schema=df.schema)
    return spark.table(full)


def read_result_table(spark: SparkSession, name: str, tag: str | None = None, database: str | None = None) -> DataFrame:
    return spark.table(_full_name(name, tag, database))


def table_exists(spark: SparkSession, name: str, tag: str | None = None, database: str | None = None) -> bool:
    return spark.catalog.tableExists(_full_name(name, tag, database))


def release_table(spark: SparkSession, name: str, tag: str | None = None, database: str | None = None) -> None:
    """Take a retained table out of the catalog by its tagged name; one that doesn't exist is no error.

    Its files stay in the results folder, whose retention is the caller's. A
    managed table of the same name is refused, as ``retain_table`` does.
    """
    full = _full_name(name, tag, database)
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "MANAGED":
        raise ValueError(f"{full} is a managed table holding its own data, not a retained result")
    spark.sql(f"DROP TABLE IF EXISTS {full}")


# CSV options that keep text exactly as stored: surrounding spaces survive and every value is quoted.
CSV_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_results_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as CSV with a header row into a new folder, keeping text exactly."""
    writer = df.write.options(**CSV_TEXT_OPTIONS).option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_if_present(reader: DataFrameReader, fmt: str, path: str) -> DataFrame | None:
    """What ``reader`` finds at ``path``; None if nothing is there. Any other failure is raised."""
    try:
        return reader.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_site_results(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The CSV results that sites left under ``folder``, one subfolder ``site=<name>`` each, in one scan.

    Spark takes the site's name from the subfolder, as text and with escaped
    characters restored. A site without a subfolder has no rows, and a folder
    that does not exist is an empty result. Empty text comes back as null.
    """
    columns = T.StructType([*schema.fields, T.StructField("site", T.StringType())])
    found = read_if_present(spark.read.schema(columns).options(**CSV_TEXT_OPTIONS), "csv", folder)
    return spark.createDataFrame([], columns) if found is None else found
