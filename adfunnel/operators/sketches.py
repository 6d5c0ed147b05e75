"""Approximate aggregates: mergeable sketches computed partially before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import event_date

# log2 of the distinct-count sketch's buckets: about 1.6% relative standard
# error once a group is large. Small groups are kept as a list of 26-bit
# hash coupons, so their count is exact up to rare coupon collisions.
DISTINCT_LG_K = 12
# Rank accuracy of the quantile sketch: positions are within n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (partial sketches merge after the shuffle)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_distinct_users_per_job(events: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct visitors (``uid``) per job over valid events."""
    return (
        events.where(F.col("uid").isNotNull())
        .groupBy("job_id")
        .agg(approx_distinct("uid", lg_k).alias("users"))
    )


def approx_distinct_jobs_per_publisher_day(events: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct jobs per event date and publisher (null publisher is one group)."""
    return events.groupBy(event_date("ts").alias("event_date"), "publisher_id").agg(
        approx_distinct("job_id", lg_k).alias("jobs")
    )


def approx_bid_quantiles_per_publisher(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of click bids per publisher, with the exact bid count."""
    clicks = events.where(
        (F.col("custom_track") == "click") & F.col("bid").isNotNull() & F.col("publisher_id").isNotNull()
    )
    q = F.percentile_approx("bid", [0.5, 0.9], accuracy)
    out = clicks.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "publisher_id", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )
