"""Visitor sessions: the events of one visitor, in order, without a long pause between them.

A few visitor ids, such as shared terminals, hold a large share of all events,
so a visitor is never sorted as a whole. Events are first put in order within
each visitor's hour, which gives pieces of sessions; only the pieces' times,
a handful per hour, are compared across hours to see which belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators import clean

APPLICATIONS = ("qualified", "unqualified")


def clicks_before_application(sequence: Column) -> Column:
    """Clicks before the first application in a list of event types; null without one."""
    found = F.array(*[F.array_position(sequence, t) for t in APPLICATIONS])
    first = F.array_min(F.filter(found, lambda at: at > 0)).cast("int")
    return F.when(first.isNotNull(), F.size(F.filter(F.slice(sequence, 1, first - 1), lambda t: t == "click")).cast("long"))


def session_pieces(events: DataFrame, pause_seconds: int, *values: Column) -> DataFrame:
    """``values`` over the pieces that a session has in each hour, with its ``session_start`` and the piece's ``end``.

    ``events`` have ``uid``, ``create_time``, ``ts`` and what the aggregates in ``values`` read.
    """

    def paused(time: Column, before: Column) -> Column:
        return before.isNull() | (F.unix_timestamp(time) - F.unix_timestamp(before) > pause_seconds)

    events = events.withColumn("hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy("uid", "hour").orderBy("ts", "create_time")
    begun = events.withColumn("begin", F.when(paused(F.col("ts"), F.lag("ts").over(in_hour)), F.col("ts")))
    pieces = begun.withColumn("piece", F.max("begin").over(in_hour)).groupBy("uid", "hour", "piece").agg(F.max("ts").alias("end"), *values)

    by_time = Window.partitionBy("uid").orderBy("piece")
    times = pieces.select("uid", "hour", "piece", "end")
    starts = times.withColumn("begin", F.when(paused(F.col("piece"), F.lag("end").over(by_time)), F.col("piece")))
    starts = starts.select("uid", "hour", "piece", F.max("begin").over(by_time).alias("session_start"))
    return pieces.join(starts, ["uid", "hour", "piece"])


def visitor_sessions(events: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """One row per session of every visitor with a non-empty ``uid``.

    A session ends where the visitor's next event is more than
    ``pause_seconds`` later. Events of equal time are ordered by
    ``create_time``; landings that share it count once.
    """
    valid = clean.valid_events(events.where("uid <> ''"), keep=("uid", "create_time")).dropDuplicates(["create_time"])
    seen = F.array_sort(F.collect_list(F.struct("ts", "create_time", "custom_track"))).alias("seen")
    pieces = session_pieces(valid.select("uid", "create_time", "custom_track", "ts"), pause_seconds, seen)
    sessions = pieces.groupBy("uid", "session_start").agg(
        F.max("end").alias("session_end"), F.array_sort(F.collect_list(F.struct("piece", "seen"))).alias("pieces")
    )
    sequence = F.transform(F.flatten(F.col("pieces.seen")), lambda e: e["custom_track"])
    sessions = sessions.select("uid", "session_start", "session_end", sequence.alias("sequence"))
    return sessions.select(
        "uid", "session_start", "session_end",
        F.size("sequence").cast("long").alias("events"),
        "sequence",
        clicks_before_application(F.col("sequence")).alias("clicks_to_application"),
    )
