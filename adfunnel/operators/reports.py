"""Reports over the fact table as stored: every row counts, repeats included.

Each report is one grouped aggregate (partial aggregation before the shuffle);
ranking reports aggregate first and rank the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.numbers import round_half_up
from adfunnel.functions.times import hour_start
from adfunnel.schemas import FACT_COLUMNS, FACT_COUNT_COLUMNS, FACT_GRAIN


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in FACT_COUNT_COLUMNS]


def _spend(name: str = "spend") -> Column:
    return F.sum("spend_hour").alias(name)


def _ratio(num: str, den: str) -> Column:
    """num / den as a double; null when either is null or the divisor is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))


def conversion_rate_hourly(facts: DataFrame) -> DataFrame:
    """Hourly totals and conversion rate per job; no impressions exist, so no click-through rate."""
    out = facts.groupBy("dates", "hours", "job_id").agg(*_sums())
    return out.select(
        "dates", "hours", "job_id", "clicks", "conversion", "qualified_application", "disqualified_application",
        _ratio("conversion", "clicks").alias("conversion_rate"),
    )


def daily_job_funnel(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("dates", "job_id").agg(*_sums(), _spend())
    return out.select(
        "dates", "job_id", "clicks", "conversion", "qualified_application", "disqualified_application",
        (F.col("qualified_application") + F.col("disqualified_application")).alias("applications"),
        "spend",
    )


def company_daily_funnel(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("dates", "company_id").agg(*_sums(), _spend(), F.count_distinct("job_id").alias("jobs"))
    return out.select(
        "dates", "company_id", "clicks", "conversion", "qualified_application", "disqualified_application", "spend", "jobs"
    )


def publisher_daily_spend(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("dates", "publisher_id").agg(F.sum("clicks").alias("clicks"), F.sum("conversion").alias("conversion"), _spend())
    return out.select(
        "dates", "publisher_id", "clicks", "conversion", "spend",
        _ratio("spend", "clicks").alias("cost_per_click"),
        _ratio("spend", "conversion").alias("cost_per_conversion"),
    )


def campaign_group_daily(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("dates", "campaign_id", "group_id").agg(*_sums(), _spend())
    return out.select(
        "dates", "campaign_id", "group_id", "clicks", "conversion", "qualified_application", "disqualified_application", "spend"
    )


def hourly_totals_timeline(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("dates", "hours").agg(
        *_sums(), _spend(), F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("job_id").alias("jobs")
    )
    return out.select(
        "dates", "hours", "clicks", "conversion", "qualified_application", "disqualified_application", "spend", "fact_rows", "jobs"
    )


def top_publishers_by_spend(facts: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` publishers with the greatest click spend (ties: smaller id first)."""
    spend = (
        facts.where(F.col("publisher_id").isNotNull())
        .groupBy("dates", "publisher_id")
        .agg(_spend())
        .where(F.col("spend").isNotNull())
    )
    w = Window.partitionBy("dates").orderBy(F.col("spend").desc(), F.col("publisher_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("dates", "rank", "publisher_id", "spend")


def top_jobs_by_conversion(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most conversions (ties: smaller id first).

    ``orderBy().limit()`` keeps a top-k per partition and merges them, so no
    task holds more than ``k`` rows per partition.
    """
    per_job = facts.groupBy("job_id").agg(F.sum("conversion").alias("conversion"), F.sum("clicks").alias("clicks"))
    top = per_job.orderBy(F.col("conversion").desc(), F.col("job_id").asc()).limit(k)
    w = Window.orderBy(F.col("conversion").desc(), F.col("job_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "job_id", "conversion", "clicks")


def load_history(facts: DataFrame) -> DataFrame:
    """One row per past load (distinct ``updated_at``): size, click and conversion totals,
    hours covered and the previous load's mark.

    The window orders one row per load, so it holds as many rows as there were loads.
    """
    t = hour_start("dates", "hours")
    loads = (
        facts.where(F.col("updated_at").isNotNull())
        .groupBy("updated_at")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversion").alias("conversion"),
            F.min(t).alias("first_hour"),
            F.max(t).alias("last_hour"),
        )
    )
    w = Window.orderBy("updated_at")
    return loads.withColumn("previous_mark", F.lag("updated_at").over(w))


def consolidate_hourly_facts(facts: DataFrame) -> DataFrame:
    """One row per grain and company, folding the partial rows of several loads.

    Exact repeats (retried appends) are dropped first. ``bid_set`` is
    recomputed as total spend over the clicks of rows that had spend; the
    stored means cannot be averaged. Rows are hash-partitioned once by the
    grain and company: that placement already groups equal rows, so the
    repeat removal and the fold share one shuffle.
    """
    keys = FACT_GRAIN + ["company_id"]
    out = facts.repartition(*keys).dropDuplicates().groupBy(*keys).agg(
        *_sums(),
        _spend("spend_hour"),
        F.sum(F.when(F.col("spend_hour").isNotNull(), F.col("clicks"))).alias("_bid_clicks"),
        F.max("sources").alias("sources"),
        F.max("updated_at").alias("updated_at"),
    )
    out = out.withColumn(
        "bid_set",
        F.when(F.col("_bid_clicks") > 0, round_half_up(F.col("spend_hour") / F.col("_bid_clicks"), 2)),
    )
    return out.select(*FACT_COLUMNS)


# Fact table invariants, in report order.
QUALITY_RULES = [
    "negative_count",
    "hour_out_of_range",
    "null_job",
    "bid_measures_mismatch",
    "bids_without_clicks",
    "bid_set_above_spend",
    "repeated_row",
]


def fact_table_quality_check(facts: DataFrame) -> DataFrame:
    """Seven rows, one per invariant, with the number of fact rows breaking it.

    Rows are first grouped by all columns (one shuffle); each group counts
    ``n`` times for the row rules and ``n - 1`` times as repeats.
    """
    grouped = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    rules = {
        "negative_count": F.greatest(*[F.col(c) < 0 for c in FACT_COUNT_COLUMNS]),
        "hour_out_of_range": F.col("hours").isNull() | (F.col("hours") < 0) | (F.col("hours") > 23),
        "null_job": F.col("job_id").isNull(),
        "bid_measures_mismatch": F.col("bid_set").isNull() != F.col("spend_hour").isNull(),
        "bids_without_clicks": (F.col("clicks") == 0) & F.col("spend_hour").isNotNull(),
        "bid_set_above_spend": F.col("bid_set") > F.col("spend_hour") + F.lit(0.005),
    }
    aggs = [F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).alias(name) for name, cond in rules.items()]
    aggs.append(F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"))
    totals = grouped.agg(*aggs)
    return totals.unpivot([], QUALITY_RULES, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def funnel_cube(facts: DataFrame) -> DataFrame:
    """Daily totals at every level of publisher, campaign and group.

    ``level`` names the keys that a row is about; the others are null. Facts that lack
    a key are a group of their own. The rows are first summed at the finest level,
    so only these sums are multiplied by eight.
    """
    keys = {"publisher": "publisher_id", "campaign": "campaign_id", "group": "group_id"}
    measures = ["clicks", "conversion", "qualified_application", "disqualified_application"]
    finest = facts.groupBy("dates", *keys.values()).agg(*_sums(), _spend())
    chosen = [[c for i, c in enumerate(keys.values()) if levels >> i & 1] for levels in range(8)]
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(name)) for name, c in keys.items()])
    cube = finest.groupingSets([["dates", *some] for some in chosen], "dates", *keys.values())
    cube = cube.agg(named.alias("level"), *[F.sum(c).alias(c) for c in (*measures, "spend")])
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level")
    return cube.select("dates", level, *keys.values(), *measures, "spend")
