"""Report jobs over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import anomalies, reports
from adfunnel.sources.tables import read_facts


def conversion_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_rate_hourly(read_facts(spark, tables_dir))


def daily_job_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_job_funnel(read_facts(spark, tables_dir))


def company_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_daily_funnel(read_facts(spark, tables_dir))


def publisher_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publisher_daily_spend(read_facts(spark, tables_dir))


def campaign_group_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_group_daily(read_facts(spark, tables_dir))


def hourly_totals_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_totals_timeline(read_facts(spark, tables_dir))


def top_publishers_by_spend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.top_publishers_by_spend(read_facts(spark, tables_dir), k)


def top_jobs_by_conversion(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_jobs_by_conversion(read_facts(spark, tables_dir), k)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_history(read_facts(spark, tables_dir))


def consolidate_hourly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consolidate_hourly_facts(read_facts(spark, tables_dir))


def fact_table_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fact_table_quality_check(read_facts(spark, tables_dir))


def publisher_hourly_anomalies(spark: SparkSession, tables_dir: str, days: int = 7, spreads: float = 3.0) -> DataFrame:
    """Hours with unusual clicks or spend of a publisher, for fraud and outage alerts."""
    return anomalies.publisher_hourly_anomalies(read_facts(spark, tables_dir), days, spreads)


def funnel_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals at every level of publisher, campaign and group."""
    return reports.funnel_cube(read_facts(spark, tables_dir))
