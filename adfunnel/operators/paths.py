"""What a publisher adds to the paths on which visitors come to an application."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators.visitors import applied, visitor_events

START, APPLICATION, LOSS = "start", "application", "loss"
NO_PUBLISHER = "none"


def path_steps(events: DataFrame) -> DataFrame:
    """How often visitors went from each ``source`` to each ``target``, as ``steps``.

    A path leads from the start over the publishers of successive clicks to an
    application, after which the next click starts a new path, or else to a loss.
    Applications without a click since the one before, and conversions, are no steps.

    Only the last state of each hour is compared across a visitor's hours.
    """
    state = F.when(applied(), APPLICATION).otherwise(F.coalesce(F.col("publisher_id").cast("string"), F.lit(NO_PUBLISHER)))
    seen = visitor_events(events).where("custom_track <> 'conversion'").select("uid", "hour", "ts", "create_time", state.alias("target"))
    hours = seen.groupBy("uid", "hour").agg(F.max_by("target", F.struct("ts", "create_time")).alias("last"))
    by_hour = Window.partitionBy("uid").orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(by_hour)).withColumn("later", F.lead("hour").over(by_hour))

    in_hour = Window.partitionBy("uid", "hour").orderBy("ts", "create_time")
    seen = seen.withColumn("previous", F.lag("target").over(in_hour)).join(hours.select("uid", "hour", "before"), ["uid", "hour"])
    source = F.coalesce("previous", "before", F.lit(START))
    steps = seen.select(F.when(source == APPLICATION, START).otherwise(source).alias("source"), "target")
    losses = hours.where(F.col("later").isNull() & (F.col("last") != APPLICATION)).select(F.col("last").alias("source"), F.lit(LOSS).alias("target"))
    steps = steps.where((F.col("source") != START) | (F.col("target") != APPLICATION))
    return steps.unionAll(losses).groupBy("source", "target").agg(F.count("*").alias("steps"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """The share of applications lost if all steps to a publisher led to a loss, for each publisher.

    These are the paths that meet the publisher and come to an application from there.
    Both chances follow from the expected number of visits to each state.
    """
    publishers = sorted(set(steps["source"]) - {START})
    place = {state: i for i, state in enumerate([START, *publishers, APPLICATION, LOSS])}
    n = len(publishers) + 1
    moves = np.zeros((n, n + 2))
    moves[steps["source"].map(place), steps["target"].map(place)] = steps["steps"]
    chance = moves / moves.sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(n) - chance[:, :n])
    applies = visits @ chance[:, n]
    effect = np.zeros(n)
    if applies[0] > 0:
        effect = visits[0] / visits.diagonal() * applies / applies[0]
    effect = effect[1:]
    credited = moves[:, n].sum() * effect / (effect.sum() or 1.0)
    ids = pd.array([None if p == NO_PUBLISHER else int(p) for p in publishers], dtype="Int32")
    clicks = moves[:, 1:n].sum(axis=0).astype("int64")
    return pd.DataFrame({"publisher_id": ids, "clicks": clicks, "removal_effect": effect, "applications_credited": credited})


def publisher_removal_effect(events: DataFrame) -> DataFrame:
    """Per publisher: clicks, the share of applications lost without it, and the applications credited to it.

    Visitors' steps are taken as a Markov chain. One task solves it from one row for each
    pair of publishers, however many events there are; this suits up to some thousand publishers.
    """
    schema = "publisher_id int, clicks long, removal_effect double, applications_credited double"
    return path_steps(events).groupBy().applyInPandas(removal_effects, schema)
