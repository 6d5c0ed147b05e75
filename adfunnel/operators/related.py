"""Jobs that the same visitors look at around the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators import clean


def related_jobs(events: DataFrame, apart_seconds: int = 1800, most: int = 10) -> DataFrame:
    """For each job the ``most`` jobs that most visitors clicked at most ``apart_seconds`` before or after it.

    Time is cut into spans a second longer than that. Two clicks in one span are always
    near enough, and in successive spans they are if the last click on one job and the
    first on the other are. So only these two times of a visitor's clicks on a job are
    kept for each span, and a busy visitor's clicks are never compared one by one.
    """
    clicks = clean.valid_events(events.where("uid <> ''"), types=("click",), keep=("uid",))
    clicks = clicks.select("uid", "job_id", F.unix_timestamp("ts").alias("time"))
    spans = clicks.groupBy("uid", F.floor(F.col("time") / (apart_seconds + 1)).alias("span"), "job_id")
    spans = spans.agg(F.min("time").alias("first"), F.max("time").alias("last"))

    others = spans.select("uid", F.col("job_id").alias("other"), "first", F.col("span").alias("own"), F.explode(F.array("span", F.col("span") - 1)).alias("span"))
    same = (F.col("own") == F.col("span")) & (F.col("job_id") < F.col("other"))
    following = (F.col("own") > F.col("span")) & (F.col("job_id") != F.col("other")) & (F.col("first") - F.col("last") <= apart_seconds)
    pairs = spans.select("uid", "span", "job_id", "last").join(others, ["uid", "span"]).where(same | following)
    pairs = pairs.select("uid", F.least("job_id", "other").alias("a"), F.greatest("job_id", "other").alias("b")).distinct()
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("visitors"))

    both_ways = F.explode(F.array(F.struct(F.col("a").alias("job_id"), F.col("b").alias("related_job_id")), F.struct(F.col("b").alias("job_id"), F.col("a").alias("related_job_id"))))
    related = pairs.select("visitors", both_ways.alias("pair")).select("pair.*", "visitors")
    rank = F.row_number().over(Window.partitionBy("job_id").orderBy(F.desc("visitors"), "related_job_id"))
    return related.withColumn("rank", rank).where(F.col("rank") <= most).select("job_id", "rank", "related_job_id", "visitors")
