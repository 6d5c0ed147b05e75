"""What jobs can expect of the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.ids import uuid_time, uuid_time_hex
from adfunnel.operators import clean

WEEK = 7


def forecast_job_clicks(tracking: DataFrame, half_life_days: float = 14.0) -> DataFrame:
    """Per job, the clicks of the last full week and of the one before, and a forecast of each next week.

    The last full day is the one before the latest event landed. A job is expected to
    keep its share of all clicks, in which a click counts half as much after
    ``half_life_days``, while all jobs together repeat their last week. ``backtest`` is
    the forecast that was possible a week ago, to be compared with ``clicks``.
    """
    latest = F.max_by("create_time", uuid_time_hex("create_time"))
    last_day = tracking.agg(F.date_sub(F.to_date(uuid_time(latest)), 1)).first()[0]
    clicks = clean.valid_events(tracking, types=("click",), keep=("create_time",)).dropDuplicates(["create_time"])
    age = F.date_diff(F.lit(last_day).cast("date"), F.to_date("ts"))
    days = clicks.select("job_id", age.alias("age")).where("age >= 0").groupBy("job_id", "age").agg(F.count("*").alias("n"))

    def week(ago: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age").between(ago * WEEK, ago * WEEK + WEEK - 1), F.col("n"))), F.lit(0))

    def weight(ago: int) -> Column:
        aged = F.pow(F.lit(0.5), (F.col("age") - ago * WEEK) / half_life_days)
        return F.coalesce(F.sum(F.when(F.col("age") >= ago * WEEK, F.col("n") * aged)), F.lit(0.0))

    jobs = days.groupBy("job_id").agg(week(0).alias("clicks"), week(1).alias("clicks_before"), weight(1).alias("weight_before"), weight(0).alias("weight"))

    def expected(week_before: str, weight: str) -> Column:
        per_weight = jobs.agg(F.sum(week_before) / F.nullif(F.sum(weight), F.lit(0.0))).scalar()
        return F.coalesce(F.col(weight) * per_weight, F.lit(0.0))

    return jobs.select(
        "job_id", "clicks", "clicks_before",
        expected("clicks_before", "weight_before").alias("backtest"), expected("clicks", "weight").alias("forecast"),
    )
