"""Hours in which a publisher leaves its own usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.times import hour_start

MEASURES = ("clicks", "spend")
ROUNDING = 1e-9  # relative; a mean of equal values may differ from them by this much at most


def publisher_hourly_anomalies(facts: DataFrame, days: int = 7, spreads: float = 3.0) -> DataFrame:
    """Hours whose clicks or spend differ by more than ``spreads`` standard deviations from
    the same hour of the ``days`` days before.

    A publisher's hours run from its first to the table's latest, and those
    without facts count 0, so outages show. Its first ``days`` days are not
    judged. Facts shrink to one row per publisher and hour before any window
    is formed.
    """
    hours = facts.groupBy("publisher_id", hour_start("dates", "hours").alias("hour_start")).agg(
        F.sum("clicks").cast("double").alias("clicks"), F.coalesce(F.sum("spend_hour"), F.lit(0.0)).alias("spend")
    )
    latest = facts.select(F.max(hour_start("dates", "hours"))).scalar()
    spans = hours.groupBy("publisher_id").agg(F.min("hour_start").alias("first")).withColumn("last", latest)
    every_hour = F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_start")
    silent = spans.select("publisher_id", every_hour, *[F.lit(0.0).alias(m) for m in MEASURES])
    filled = hours.unionByName(silent).groupBy("publisher_id", "hour_start").agg(*[F.sum(m).alias(m) for m in MEASURES])

    before = Window.partitionBy("publisher_id", F.hour("hour_start")).orderBy("hour_start").rowsBetween(-days, -1)
    usual = {m: F.struct(F.avg(m).over(before).alias("level"), F.stddev_pop(m).over(before).alias("spread")) for m in MEASURES}
    known = filled.select("*", F.count(F.lit(1)).over(before).alias("known"), *[u.alias(f"usual_{m}") for m, u in usual.items()])
    one = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"usual_{m}").alias("usual")) for m in MEASURES]
    judged = known.where(F.col("known") == days).select("publisher_id", "hour_start", F.explode(F.array(*one)).alias("m"))
    judged = judged.select("publisher_id", "hour_start", "m.measure", "m.value", "m.usual.*")
    distance = F.abs(F.col("value") - F.col("level"))
    return judged.where(distance > spreads * F.col("spread") + ROUNDING * F.abs("level")).withColumn(
        "direction", F.when(F.col("value") > F.col("level"), "high").otherwise("low")
    )
