"""What visitors did before they applied: the click that earned an application, and how long it took.

A few visitor ids, such as shared terminals, hold a large share of all events. A
visitor's events are therefore put in order hour by hour, and only one row for each
hour is compared with the hours before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.times import format_time, ts_lit
from adfunnel.operators import clean
from adfunnel.operators.sessions import APPLICATIONS
from adfunnel.schemas import EMPTY_SINK_MARK


def visitor_events(events: DataFrame) -> DataFrame:
    """Valid events with a non-empty ``uid``, each ``create_time`` once, and their ``hour``."""
    valid = clean.valid_events(events.where("uid <> ''"), keep=("uid", "create_time")).dropDuplicates(["create_time"])
    return valid.select("uid", "create_time", "custom_track", "job_id", "publisher_id", "ts", F.date_trunc("hour", "ts").alias("hour"))


def applied() -> Column:
    return F.col("custom_track").isin(*APPLICATIONS)


def last_click_attribution(events: DataFrame) -> DataFrame:
    """Every application with the visitor's last click before it, on any job; null without one.

    Events of equal time are ordered by ``create_time``.
    """
    seen = visitor_events(events)
    # The greatest of these is the latest click.
    seen = seen.withColumn("click", F.when(F.col("custom_track") == "click", F.struct("ts", "create_time", "job_id", "publisher_id")))
    in_hour = Window.partitionBy("uid", "hour").orderBy("ts", "create_time")
    applications = seen.withColumn("click", F.max("click").over(in_hour)).where(applied())

    earlier = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seen.groupBy("uid", "hour").agg(F.max("click").alias("click"))
    hours = hours.select("uid", "hour", F.max("click").over(earlier).alias("before"))
    click = F.coalesce("click", "before")
    return applications.join(hours, ["uid", "hour"]).select(
        "create_time", "uid", "job_id", "custom_track", F.col("ts").alias("event_time"),
        click["create_time"].alias("click_create_time"), click["ts"].alias("click_time"),
        click["job_id"].alias("click_job_id"), click["publisher_id"].alias("publisher_id"),
    )


def application_delay_curve(events: DataFrame, until: str | None = None) -> DataFrame:
    """Per publisher, the share of visitors who have applied so many minutes after their first click.

    Visitors who have not applied by ``until`` (default: the latest event) are counted as
    long as they were watched, so recent visitors don't lower the share (a Kaplan-Meier estimate).
    """
    seen = visitor_events(events)
    until = until or seen.agg(format_time(F.max("ts"))).first()[0] or EMPTY_SINK_MARK
    seen = seen.where(F.col("ts") <= ts_lit(until))
    clicks = seen.where("custom_track = 'click'")
    first = clicks.groupBy("uid").agg(F.min(F.struct("ts", "create_time", "publisher_id")).alias("click"))
    answers = seen.where(applied()).select("uid", F.struct("ts", "create_time").alias("answer")).join(first, "uid")
    answers = answers.where(F.col("answer") > F.struct("click.ts", "click.create_time")).groupBy("uid").agg(F.min("answer.ts").alias("answered"))
    minutes = F.floor((F.unix_timestamp(F.coalesce("answered", ts_lit(until))) - F.unix_timestamp("click.ts")) / 60)
    waits = first.join(answers, "uid", "left").select(F.col("click.publisher_id").alias("publisher_id"), minutes.alias("minutes"), F.col("answered").isNotNull().alias("applied"))
    # One row for each publisher and minute from here on.
    waits = waits.groupBy("publisher_id", "minutes").agg(F.count_if("applied").alias("applied"), F.count("*").alias("visitors"))
    longest_first = Window.partitionBy("publisher_id").orderBy(F.desc("minutes"))
    waits = waits.withColumn("at_risk", F.sum("visitors").over(longest_first)).where("applied > 0")
    open_share = F.product(1 - F.col("applied") / F.col("at_risk")).over(Window.partitionBy("publisher_id").orderBy("minutes"))
    return waits.select("publisher_id", "minutes", "applied", "at_risk", (1 - open_share).alias("applied_share"))
