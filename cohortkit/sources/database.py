"""Site databases over JDBC: reading data-model tables by logical name and writing results in batches.

Reads are split across executors on a numeric column's range, so a large
table is fetched by many tasks in parallel; writes go in fixed-size batches,
the first replacing the target table and the rest appending to it, which is
what Spark's JDBC writer does with ``batchsize`` under ``overwrite``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.cdm import DEFAULT_NAME_MAP, normalize_cdm_frame

# Rows per insert statement when writing results back.
WRITE_BATCH_ROWS = 80_000


def read_database_table(spark: SparkSession, url: str, name: str, name_map: Mapping[str, str] | None = None,
                        schema: str | None = None, properties: Mapping[str, str] | None = None,
                        partition_column: str | None = None, lower_bound: int | None = None,
                        upper_bound: int | None = None, num_partitions: int | None = None,
                        keep_site: bool = False) -> DataFrame:
    """Read the data-model table ``name`` through the site's name map and normalize it.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries run by separate tasks.
    """
    physical = {**DEFAULT_NAME_MAP, **(name_map or {})}.get(name, name)
    table = f"{schema}.{physical}" if schema else physical
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return normalize_cdm_frame(reader.load(), name, keep_site=keep_site)


def write_database_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                         batch_rows: int = WRITE_BATCH_ROWS, num_partitions: int | None = None) -> None:
    """Replace ``table`` with ``df`` in batches of ``batch_rows`` rows per insert statement.

    ``num_partitions`` caps the number of concurrent connections.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_rows)).option("truncate", "false").options(**(properties or {})))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.mode("overwrite").save()
