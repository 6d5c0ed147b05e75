"""Hourly funnel metrics on the grain (date, hour, job, publisher, campaign, group).

The measures are defined as four per-type aggregates merged by full outer
joins on the grain. Computed that way they cost four aggregates and three
joins; here all four come from one ``groupBy`` over the cleaned events: one
scan, one shuffle, partial aggregation before the shuffle. Null grain keys
never match in an equi-join, so a grain with a null publisher, campaign or
group yields one row per event type there; a hidden grouping key equal to the
event type for such grains (null otherwise) keeps that split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numbers import round_half_up
from adfunnel.functions.times import event_date, event_hour
from adfunnel.schemas import GRAIN, NULLABLE_GRAIN_KEYS

_SPLIT = "_type_split"


def with_hour_bucket(events: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add ``date`` and ``hour`` of the event time."""
    return events.withColumns({"date": event_date(time_col), "hour": event_hour(time_col)})


def _is(t: str) -> Column:
    return F.col("custom_track") == F.lit(t)


def _click_bid() -> Column:
    return F.when(_is("click"), F.col("bid"))


def _grain_cols() -> list[Column]:
    return [event_date("ts").alias("date"), event_hour("ts").alias("hour")] + [
        F.col(c) for c in GRAIN[2:]
    ]


def null_key_split() -> Column:
    """The event type when any nullable grain key is null, else null."""
    any_null = F.lit(False)
    for k in NULLABLE_GRAIN_KEYS:
        any_null = any_null | F.col(k).isNull()
    return F.when(any_null, F.col("custom_track"))


def _per_type(events: DataFrame, event_type: str, name: str) -> DataFrame:
    return events.where(_is(event_type)).groupBy(*_grain_cols()).agg(F.count(F.lit(1)).alias(name))


def hourly_clicks(events: DataFrame) -> DataFrame:
    """Per grain with at least one click: mean click bid to two places, total click bid, click count.

    ``click`` counts rows, null bids included, while mean and sum skip null
    bids; both are null when every bid is null.
    """
    return (
        events.where(_is("click"))
        .groupBy(*_grain_cols())
        .agg(
            round_half_up(F.avg("bid"), 2).alias("bid_set"),
            F.sum("bid").alias("spend_hour"),
            F.count(F.lit(1)).alias("click"),
        )
    )


def hourly_conversions(events: DataFrame) -> DataFrame:
    """Conversion events per grain."""
    return _per_type(events, "conversion", "conversion")


def hourly_qualified(events: DataFrame) -> DataFrame:
    """Qualified applications per grain."""
    return _per_type(events, "qualified", "qualified")


def hourly_unqualified(events: DataFrame) -> DataFrame:
    """Unqualified applications per grain."""
    return _per_type(events, "unqualified", "unqualified")


def _funnel_aggregates(absent_as_null: bool) -> list[Column]:
    def count_of(t: str, name: str) -> Column:
        n = F.count_if(_is(t))
        return (F.when(n > 0, n) if absent_as_null else n).alias(name)

    return [
        round_half_up(F.avg(_click_bid()), 2).alias("bid_set"),
        F.sum(_click_bid()).alias("spend_hour"),
        count_of("click", "click"),
        count_of("conversion", "conversion"),
        count_of("qualified", "qualified"),
        count_of("unqualified", "unqualified"),
    ]


def funnel_metrics(
    events: DataFrame, merge_null_keys: bool = False, absent_as_null: bool = True, also: Sequence[str] = ()
) -> DataFrame:
    """All four per-type measures on the grain in one aggregate.

    ``events`` are cleaned events of the four types. With
    ``merge_null_keys=False`` (the default) a grain with a null
    publisher, campaign or group gives one row per event type. Absent
    measures are null when ``absent_as_null``, else 0. ``also`` names further
    columns to group by.
    """
    keys = [*also, *_grain_cols()] + ([] if merge_null_keys else [null_key_split().alias(_SPLIT)])
    out = events.groupBy(*keys).agg(*_funnel_aggregates(absent_as_null))
    return out.select(*also, *GRAIN, "bid_set", "spend_hour", "click", "conversion", "qualified", "unqualified")


def merge_funnel_metrics(events: DataFrame) -> DataFrame:
    """The merged per-type hourly metrics, absent measures null, null keys kept apart."""
    return funnel_metrics(events, merge_null_keys=False, absent_as_null=True)


def merge_per_type_metrics(
    clicks: DataFrame, conversions: DataFrame, qualified: DataFrame, unqualified: DataFrame
) -> DataFrame:
    """Full outer equi-joins of ready per-type aggregates on the grain.

    For aggregates that already exist as tables; from raw events
    ``merge_funnel_metrics`` gives the same rows with a single shuffle.
    """
    out = clicks
    for other in (conversions, qualified, unqualified):
        out = out.join(other, on=GRAIN, how="full")
    return out.select(*GRAIN, "bid_set", "spend_hour", "click", "conversion", "qualified", "unqualified")


def per_job_mean_bid(events: DataFrame) -> DataFrame:
    """Exact mean of non-null click bids per job and its two-place half-up rounding."""
    return (
        events.where(_is("click") & F.col("bid").isNotNull())
        .groupBy("job_id")
        .agg(F.avg("bid").alias("mean_bid"))
        .withColumn("bid_set", round_half_up(F.col("mean_bid"), 2))
    )
