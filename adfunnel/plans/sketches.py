"""Approximate audience and bid statistics over valid raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.numbers import to_double
from adfunnel.functions.times import parse_event_time
from adfunnel.operators import sketches
from adfunnel.schemas import EVENT_TYPES
from adfunnel.sources.tables import read_tracking


def _valid(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    t = read_tracking(spark, tables_dir)
    ev = t.where(F.col("job_id").isNotNull() & F.col("ts").isNotNull() & F.col("custom_track").isin(EVENT_TYPES))
    ev = ev.select(parse_event_time("ts").alias("ts"), "job_id", "custom_track", "publisher_id", *extra)
    return ev.where(F.col("ts").isNotNull())


def approx_distinct_users_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_per_job(_valid(spark, tables_dir, "uid"))


def approx_distinct_jobs_per_publisher_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_jobs_per_publisher_day(_valid(spark, tables_dir))


def approx_bid_quantiles_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = _valid(spark, tables_dir, "bid").withColumn("bid", to_double("bid"))
    return sketches.approx_bid_quantiles_per_publisher(ev)
