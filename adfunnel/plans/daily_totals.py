"""Stored daily totals per job that follow the fact table without counting it again.

Every run that changed the fact table adds rows, and a rerun also takes rows away.
Only these rows are summed, with their sign, and added to the stored totals of
their days. The new days are first written aside and complete; if the update stops
while they replace the old ones, the next one takes them from there. A file named
after the run then marks it as counted, so none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.schemas import FACT_COUNT_COLUMNS
from adfunnel.sources import fact_store, files

KEY = ["dates", "job_id"]
SUMS = [*FACT_COUNT_COLUMNS, "spend", "priced", "facts"]
TOTALS = "dates date, job_id long, clicks long, conversion long, qualified_application long, disqualified_application long, spend double, priced long, facts long"


def signed_totals(facts: DataFrame, sign: int) -> DataFrame:
    """Sums by day and job, with the numbers of rows that have a spend (``priced``) and of all rows (``facts``)."""
    spend = F.coalesce(F.sum("spend_hour"), F.lit(0.0))
    sums = [*(F.sum(c) for c in FACT_COUNT_COLUMNS), spend, F.count("spend_hour"), F.count("*")]
    return facts.groupBy(*KEY).agg(*[(s * sign).alias(c) for s, c in zip(sums, SUMS, strict=True)])


def stored_totals(spark: SparkSession, totals: str) -> DataFrame:
    if not files.exists(spark, f"{totals}/days"):
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{totals}/days")


def replace_days(spark: SparkSession, change: DataFrame, totals: str, aside: str) -> None:
    """Add ``change`` to the stored totals of its days. Days and jobs without rows keep a row of zeros."""
    change = change.persist()
    days = [r.dates for r in change.select("dates").distinct().collect()]
    both = stored_totals(spark, totals).where(F.col("dates").isin(days)).unionByName(change)
    both.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS]).write.mode("overwrite").partitionBy("dates").parquet(aside)
    change.unpersist()


def update_totals(spark: SparkSession, root: str, totals: str) -> int:
    """Bring the totals in the folder ``totals`` up to date with the fact table at ``root``; gives the number of runs counted."""
    position = max(files.names(spark, f"{totals}/counted"), default="")
    changes = fact_store.changes_since(spark, root, position)
    for run, replaced, before in changes:
        aside = f"{totals}/changes/{run.began}"
        begun = files.exists(spark, f"{aside}/_SUCCESS")  # by an earlier attempt
        if not begun:
            change = signed_totals(fact_store.read_runs(spark, root, [run], []), 1)
            if replaced:
                gone = fact_store.read_runs(spark, root, replaced, before)
                if run.name != fact_store.REBUILT:
                    gone = gone.where(F.date_format("updated_at", "yyyyMMddHHmmss") == run.hi)
                change = change.unionByName(signed_totals(gone, -1))
            replace_days(spark, change, totals, aside)
        days = spark.read.schema(TOTALS).parquet(aside).hint("rebalance", F.col("dates"))
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dates").parquet(f"{totals}/days")
        files.touch(spark, f"{totals}/counted/{run.began}")
        if not begun:
            files.remove(spark, aside)
    return len(changes)


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Clicks, conversions, applications and spend of every day and job that has facts."""
    applications = F.col("qualified_application") + F.col("disqualified_application")
    return stored_totals(spark, totals).where("facts > 0").select(
        *KEY, "clicks", "conversion", "qualified_application", "disqualified_application",
        applications.alias("applications"), F.when(F.col("priced") > 0, F.col("spend")).alias("spend"),
    )
