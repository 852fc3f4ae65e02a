"""Reading the stored tables from a folder of Parquet datasets, one per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("txn_messages", "txn_ledger", "alert_log", "offset_commits")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """A stored table from a relational database, read in parallel ranges of ``id``.

    Zoneless timestamp columns are read as TIMESTAMP_NTZ so wall-clock values are not
    shifted by the session zone.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in properties.items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
