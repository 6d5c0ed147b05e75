"""Quality jobs over the raw table, the job dimension and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adfunnel.operators import marks, quality
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.session import new_work_dir
from adfunnel.sources.tables import read_facts, read_job, read_tracking


def dedupe_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_tracking(read_tracking(spark, tables_dir))


def quarantine_bad_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_bad_tracking(read_tracking(spark, tables_dir))


def tracking_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tracking_column_profile(read_tracking(spark, tables_dir))


def duplicate_job_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_job_ids(read_job(spark, tables_dir))


def unknown_job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_job_events(read_tracking(spark, tables_dir), read_job(spark, tables_dir))


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    mark = marks.fetch_sink_mark(read_facts(spark, tables_dir))
    return quality.late_event_audit(read_tracking(spark, tables_dir), mark)


def reconcile_facts_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_facts_with_raw(read_tracking(spark, tables_dir), read_facts(spark, tables_dir))


def event_type_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_type_mix_daily(read_tracking(spark, tables_dir))


# Raw table rewritten by event date: the 29 raw columns, the parsed time and the date.
PARTITIONED_TRACKING_SCHEMA = T.StructType(
    TRACKING_SCHEMA.fields
    + [T.StructField("event_time", T.TimestampType(), True), T.StructField("event_date", T.DateType(), True)]
)


def write_raw_by_date(tracking: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the raw table partitioned by event date; rows without a time go to the null partition.

    No shuffle: each task writes the dates it holds, sorted locally by the
    writer; ``maxRecordsPerFile`` bounds file sizes.
    """
    (
        quality.with_event_partition(tracking)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("event_date")
        .parquet(path)
    )


def read_raw_by_date(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned raw table; filters on ``event_date`` prune folders."""
    return spark.read.schema(PARTITIONED_TRACKING_SCHEMA).option("basePath", path).parquet(path)


def partition_raw_by_date(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the raw table partitioned by event date and return the written table."""
    out = path or new_work_dir(spark, "tracking_by_date")
    write_raw_by_date(read_tracking(spark, tables_dir), out)
    return read_raw_by_date(spark, out)
