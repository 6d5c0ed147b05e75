"""Which visitors each publisher had in every hour, kept to count different visitors over any period.

Numbers of different visitors can't be added up, so the store keeps the visitors
themselves, once for each publisher and hour, in a folder for each day. New events only
add files. A visitor may be stored again for an hour, as when a failed load is
repeated; every count takes each visitor once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.functions.times import ts_lit
from adfunnel.operators import clean

VISITS = "publisher_id int, hour timestamp, uid string, day date"


def add_visits(events: DataFrame, store: str) -> None:
    """Add the visitors of valid events; older hours may be among them."""
    valid = clean.valid_events(events.where("uid <> ''"), keep=("uid",))
    visits = valid.select("publisher_id", F.date_trunc("hour", "ts").alias("hour"), "uid", F.to_date("ts").alias("day")).distinct()
    visits.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(store)


def read_visits(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(VISITS).parquet(store)


def visitors_in_hours(visits: DataFrame, hours: Iterable[dt.datetime]) -> DataFrame:
    """Each publisher's number of different visitors over any set of hours, given by their starts (UTC)."""
    hours = list(hours)
    within = F.col("day").isin(sorted({h.date() for h in hours})) & F.col("hour").isin([ts_lit(h) for h in hours])
    return visits.where(within).select("publisher_id", "uid").distinct().groupBy("publisher_id").agg(F.count("*").alias("visitors"))


def visitors_by_day(visits: DataFrame) -> DataFrame:
    """Different visitors of each publisher on each day, and in the 7 and 30 days that end with it.

    A visitor counts from a day on which they were seen until the period has passed or they
    are seen again, so the days on which they begin and cease to count tell all totals.
    """
    days = visits.select("publisher_id", "uid", "day").distinct()
    again = F.lead("day").over(Window.partitionBy("publisher_id", "uid").orderBy("day"))

    def change(day, seen: int, week: int, month: int):
        return F.struct(day.alias("day"), F.lit(seen).alias("seen"), F.lit(week).alias("week"), F.lit(month).alias("month"))

    ends = [F.least(F.date_add("day", n), F.col("again")) for n in (7, 30)]  # least() skips nulls
    changes = F.explode(F.array(change(F.col("day"), 1, 1, 1), change(ends[0], 0, -1, 0), change(ends[1], 0, 0, -1)))
    daily = days.withColumn("again", again).select("publisher_id", changes.alias("change")).groupBy("publisher_id", "change.day")
    daily = daily.agg(*[F.sum(f"change.{c}").alias(c) for c in ("seen", "week", "month")])
    so_far = Window.partitionBy("publisher_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select(
        "publisher_id", "day", F.col("seen").alias("visitors_1d"),
        F.sum("week").over(so_far).alias("visitors_7d"), F.sum("month").over(so_far).alias("visitors_30d"),
    )
    return totals.where("visitors_1d > 0")
