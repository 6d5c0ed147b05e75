"""Report jobs that read raw events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import billing, budgets, forecasts, paths, related, sessions, visitors
from adfunnel.session import new_work_dir
from adfunnel.sources import visitor_store
from adfunnel.sources.tables import read_tracking, scan_tracking, table_path


def events_per_visitor_funnel(spark: SparkSession, tables_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Each visitor session's event types in order, and the clicks it took to get an application."""
    return sessions.visitor_sessions(scan_tracking(spark, table_path(tables_dir, "visitor_events")), pause_seconds)


def company_billing_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly click charges of every company and job."""
    return billing.company_billing_statement(read_tracking(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "job_owners")))


def campaign_budget_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click with which each campaign's monthly spend passed an equal share of all spend."""
    return budgets.campaign_budget_pacing(read_tracking(spark, tables_dir))


def last_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click that earned each application."""
    return visitors.last_click_attribution(scan_tracking(spark, table_path(tables_dir, "visitor_events")))


def application_delay_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after a first click applications come, per publisher."""
    return visitors.application_delay_curve(scan_tracking(spark, table_path(tables_dir, "visitor_events")))


def publisher_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The applications that would be lost without each publisher."""
    return paths.publisher_removal_effect(scan_tracking(spark, table_path(tables_dir, "visitor_events")))


def related_jobs(spark: SparkSession, tables_dir: str, apart_seconds: int = 1800, most: int = 10) -> DataFrame:
    """The jobs to suggest on each job's page, since the same visitors look at them."""
    return related.related_jobs(scan_tracking(spark, table_path(tables_dir, "visitor_events")), apart_seconds, most)


def forecast_job_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's clicks expected in the coming week, to see which ads need a higher bid."""
    return forecasts.forecast_job_clicks(read_tracking(spark, tables_dir))


def distinct_visitors_any_period(spark: SparkSession, tables_dir: str, hours: Iterable[dt.datetime] | None = None) -> DataFrame:
    """Different visitors per publisher and day, week and month, or over the given hours, from a new visitor store."""
    store = new_work_dir(spark, "visitors")
    visitor_store.add_visits(scan_tracking(spark, table_path(tables_dir, "visitor_events")), store)
    visits = visitor_store.read_visits(spark, store)
    return visitor_store.visitors_by_day(visits) if hours is None else visitor_store.visitors_in_hours(visits, hours)
