"""Charges for clicks, by the company that owned the job when the click happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators import clean


def company_billing_statement(tracking: DataFrame, owners: DataFrame) -> DataFrame:
    """Clicks and spend per month, company and job; landings that share a ``create_time`` are billed once.

    ``owners`` says which company held a job from ``valid_from`` until before
    ``valid_to`` (null: still). Where periods overlap, the latest to begin
    counts, then the greatest company. Clicks on jobs without an owner have a
    null company. One grouping by click both drops replays and picks the owner.
    """
    clicks = clean.valid_events(tracking, types=("click",), keep=("create_time",)).select("create_time", "job_id", "ts", "bid")
    held = owners.select(F.col("job_id").alias("owned"), "company_id", "valid_from", "valid_to")
    at_click = (F.col("job_id") == F.col("owned")) & (F.col("valid_from") <= F.col("ts")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    billed = clicks.join(held, at_click, "left").groupBy("create_time").agg(
        F.max(F.struct("valid_from", "company_id"))["company_id"].alias("company_id"),
        F.min("job_id").alias("job_id"),
        F.min("ts").alias("ts"),
        F.min("bid").alias("bid"),
    )
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    return billed.groupBy(month, "company_id", "job_id").agg(F.count(F.lit(1)).alias("clicks"), F.sum("bid").alias("spend"))
