"""When a campaign's monthly spend passed its budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators import clean


def campaign_budget_pacing(tracking: DataFrame, budgets: DataFrame | None = None) -> DataFrame:
    """Per month and campaign: budget, spend, the click that passed the budget, and the clicks after it.

    ``budgets`` has ``month``, ``campaign_id`` and ``budget``. A campaign without one
    gets an equal share of what all campaigns spent in that month. Landings that
    share a ``create_time`` count once, and clicks of equal time are ordered by it.

    A few campaigns hold all clicks, so their running totals take two passes: within
    each hour, and over one row for each hour.
    """
    clicks = clean.valid_events(tracking.where("campaign_id is not null"), types=("click",), keep=("create_time",)).dropDuplicates(["create_time"])
    campaign, hour = ["month", "campaign_id"], ["month", "campaign_id", "hour"]
    clicks = clicks.select(
        F.trunc("ts", "month").alias("month"), "campaign_id", F.date_trunc("hour", "ts").alias("hour"), "ts", "create_time", F.coalesce("bid", F.lit(0.0)).alias("bid")
    )
    earlier = Window.partitionBy(*campaign).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = clicks.groupBy(*hour).agg(F.sum("bid").alias("spend"), F.count("*").alias("clicks"))
    before = hours.select(*hour, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("spend", "clicks")])

    totals = hours.groupBy(*campaign).agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"))
    month = Window.partitionBy("month")
    totals = totals.withColumn("budget", F.sum("spend").over(month) / F.count("*").over(month))
    if budgets is not None:
        given = budgets.select(*campaign, F.col("budget").cast("double").alias("given"))
        totals = totals.join(given, campaign, "left").withColumn("budget", F.coalesce("given", "budget"))

    in_hour = Window.partitionBy(*hour).orderBy("ts", "create_time").rowsBetween(Window.unboundedPreceding, 0)
    running = clicks.withColumn("spent", F.sum("bid").over(in_hour)).withColumn("place", F.count("*").over(in_hour)).join(before, hour)
    over = running.join(totals.select(*campaign, "budget"), campaign).where(F.col("spend_before") + F.col("spent") > F.col("budget"))
    passed = over.groupBy(*campaign).agg(F.min(F.struct("ts", "create_time", (F.col("clicks_before") + F.col("place")).alias("place"))).alias("passed"))
    return totals.join(passed, campaign, "left").select(
        "month", "campaign_id", "budget", "spend",
        F.col("passed.ts").alias("passed_at"), F.col("passed.create_time").alias("passed_by"),
        F.coalesce(F.col("clicks") - F.col("passed.place"), F.lit(0)).alias("clicks_after"),
    )
