"""Reading the project's tables with their declared schemas.

Every reader takes a location from the caller; formats and options are
parameters so the same job runs over Parquet files, a raw store connector or
any other source Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.schemas import (
    CSV_LINE_SCHEMA,
    FACT_SCHEMA,
    JOB_SCHEMA,
    MESSAGE_SCHEMA,
    TRACKING_SCHEMA,
)
from adfunnel.session import ensure_utc


# Every reader pins the session to UTC: raw times are naive UTC clock
# readings, and dates and hours of the grain are taken in the session zone.


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_tracking(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """The whole raw event table with its 29 declared columns, no filter.

    ``fmt`` and ``options`` pick the source: Parquet files by default, or for
    example ``fmt="org.apache.spark.sql.cassandra"`` with
    ``options={"keyspace": ..., "table": "tracking"}`` when the connector is
    installed. Filters applied later still reach the scan.
    """
    ensure_utc(spark)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "orc", "json", "csv"):
        reader = reader.schema(TRACKING_SCHEMA)
        df = reader.load(path) if path else reader.load()
    else:
        df = reader.load(path) if path else reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in TRACKING_SCHEMA.fields])


def read_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_tracking(spark, table_path(tables_dir, "tracking"))


def read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(JOB_SCHEMA).parquet(table_path(tables_dir, "job"))


def read_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(tables_dir, "hourly_facts"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "tracking_messages"))


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(table_path(tables_dir, "tracking_csv_lines"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any other table, with the types that its files declare."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
