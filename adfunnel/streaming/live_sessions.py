"""Visitor sessions reported from the stream as soon as they have ended.

Events must arrive in the order in which they landed, and those that landed more than
``late_seconds`` after their time belong to no session. So once an event lands that much
and a pause after a session's last event, nothing can be added to the session any more.

Each batch adds its events to those of the sessions still open, reports the sessions that
have ended, and writes down the events of the others for the next batch. Everything a
batch writes lies under its number, so a batch repeated after a stop replaces its own
files, and no session is lost or reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.ids import uuid_time
from adfunnel.operators import clean
from adfunnel.operators.sessions import APPLICATIONS, session_pieces
from adfunnel.sources.files import remove
from adfunnel.streaming.common import ONCE, finish, with_trigger

EVENT = "uid string, create_time string, custom_track string, job_id long, ts timestamp"
SESSION = "uid string, session_start timestamp, session_end timestamp, events long, clicks long, applied boolean, last_job_id long"
LATE = f"{EVENT}, landed_at timestamp"


def sessions_so_far(events: DataFrame, pause_seconds: int) -> DataFrame:
    """What each session consists of until now, in the columns of ``SESSION``."""
    place = F.struct("ts", "create_time")
    pieces = session_pieces(
        events, pause_seconds,
        F.count("*").alias("events"), F.count_if(F.col("custom_track") == "click").alias("clicks"),
        F.bool_or(F.col("custom_track").isin(*APPLICATIONS)).alias("applied"),
        F.max(F.struct(place.alias("place"), "job_id")).alias("last"),
    )
    return pieces.groupBy("uid", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
        F.bool_or("applied").alias("applied"), F.max("last")["job_id"].alias("last_job_id"),
    )


def columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def start_live_sessions(
    stream: DataFrame, sessions: str, late: str, checkpoint: str,
    pause_seconds: int = 1800, late_seconds: int = 3600, trigger: dict = ONCE,
) -> StreamingQuery:
    """Start (or resume) reporting the ended sessions of raw events to ``sessions``, and late events to ``late``."""
    spark = stream.sparkSession
    own_folders = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        place = f"batch={batch_id:012d}"
        batch = batch.persist()
        latest = batch.agg(F.max(F.unix_micros(uuid_time("create_time")))).first()[0]
        valid = clean.valid_events(batch.where("uid <> ''"), keep=("uid", "create_time"))
        valid = valid.withColumn("landed_at", uuid_time("create_time")).select(columns(LATE)).dropDuplicates(["create_time"])
        is_late = F.unix_micros("landed_at") - F.unix_micros("ts") > late_seconds * 1_000_000
        valid.where(is_late).write.mode("overwrite").parquet(f"{late}/{place}")

        events = valid.where(~is_late).drop("landed_at")
        if batch_id:
            before = spark.read.schema(EVENT).parquet(f"{checkpoint}/open/batch={batch_id - 1:012d}")
            events = events.unionByName(before).dropDuplicates(["create_time"])
        events = events.persist()
        found = sessions_so_far(events, pause_seconds).persist()
        ended = F.lit(latest) - F.unix_micros("session_end") > (pause_seconds + late_seconds) * 1_000_000
        found.where(ended).select(columns(SESSION)).write.mode("overwrite").parquet(f"{sessions}/{place}")

        # A visitor's ended sessions all lie before the open ones.
        still_open = found.where(~ended).groupBy("uid").agg(F.min("session_start").alias("since"))
        kept = events.join(still_open, "uid").where("ts >= since").select(columns(EVENT))
        kept.write.mode("overwrite").parquet(f"{checkpoint}/open/{place}")
        for table in (found, events, batch):
            table.unpersist()
        own_folders.append(f"{checkpoint}/open/{place}")
        if len(own_folders) > 2:  # a repeated batch needs the one before it
            remove(spark, own_folders.pop(0))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/stream")
    return finish(with_trigger(writer, trigger).start(), trigger)


def read_sessions(spark: SparkSession, sessions: str) -> DataFrame:
    """All sessions reported so far."""
    return spark.read.schema(SESSION).parquet(f"{sessions}/batch=*")


def read_late_events(spark: SparkSession, late: str) -> DataFrame:
    """The events that came too late for a session. One that landed twice may have been in two batches."""
    return spark.read.schema(LATE).parquet(f"{late}/batch=*").dropDuplicates(["create_time"])
