"""Stateful hourly windows on event time, each emitted once after it closes.

Events are grouped into one-hour tumbling windows with a watermark of
``lateness`` behind the newest event time; an event behind the watermark
on arrival is dropped. Append mode emits a window once the watermark passes
its end; the emitted rows get the owning company per micro-batch (the job
dimension is read afresh) and are written under the batch id. A bounded
backfill ends with ``flush_open_windows``, which finalises the windows still
held in the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.numbers import round_half_up
from adfunnel.operators import facts as fact_ops
from adfunnel.streaming.common import ONCE, finish, with_trigger

KEYS = ["job_id", "publisher_id", "campaign_id", "group_id"]

# Window measures as running counts and sums, in state order.
MEASURES = ["clicks", "conversion", "qualified_application", "disqualified_application", "spend_hour", "bids"]
_STATE_VALUE = T.StructType(
    [T.StructField(m, T.LongType() if m != "spend_hour" else T.DoubleType(), True) for m in MEASURES]
)

OUTPUT_COLUMNS = [
    "window_start", "window_end", "job_id", "publisher_id", "campaign_id", "group_id", "company_id",
    "clicks", "conversion", "qualified_application", "disqualified_application", "bid_set", "spend_hour",
]


def _measures() -> list[Column]:
    def n(t: str) -> Column:
        return F.count_if(F.col("custom_track") == t)

    click_bid = F.when(F.col("custom_track") == "click", F.col("bid"))
    return [
        n("click").alias("clicks"),
        n("conversion").alias("conversion"),
        n("qualified").alias("qualified_application"),
        n("unqualified").alias("disqualified_application"),
        F.sum(click_bid).alias("spend_hour"),
        F.count(click_bid).alias("bids"),
    ]


def hourly_windows(valid_events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Watermarked one-hour windows per job, publisher, campaign and group (nulls equal)."""
    ev = valid_events.withWatermark("ts", lateness)
    return ev.groupBy(F.window("ts", "1 hour").alias("window"), *KEYS).agg(*_measures())


def finish_windows(windows: DataFrame, job: DataFrame) -> DataFrame:
    """Closed windows as output rows: window bounds, company, counts, mean and total click bid."""
    flat = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *KEYS, *MEASURES
    )
    rows = fact_ops.enrich_company(flat, fact_ops.load_job_dimension(job))
    rows = rows.withColumn("bid_set", F.when(F.col("bids") > 0, round_half_up(F.col("spend_hour") / F.col("bids"), 2)))
    return rows.select(*OUTPUT_COLUMNS)


def start_hourly_windows(
    valid_stream: DataFrame,
    job_reader: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    trigger: dict = ONCE,
) -> StreamingQuery:
    """Start (or resume) the windowed stream; each batch's closed windows go to ``out_path/batch=<id>``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        finish_windows(batch, job_reader()).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id:012d}")

    # Judge late events against the watermark of the batch they arrive in.
    # By default a query that may chain stateful operators uses the previous
    # batch's watermark, which lets an event behind the current watermark into
    # a window that closes in the same batch. This query has one stateful
    # operator, so the stricter rule is safe.
    # A started query runs on its own copy of the session, so the caller's
    # setting is restored right after the start.
    conf = valid_stream.sparkSession.conf
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = conf.get(key, None)
    conf.set(key, "false")
    try:
        agg = hourly_windows(valid_stream, lateness)
        writer = agg.writeStream.outputMode("append").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        query = with_trigger(writer, trigger).start()
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
    return finish(query, trigger)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation's state, read with Spark's state data source."""
    st = spark.read.format("statestore").load(checkpoint)
    held = st.schema["value"].dataType
    kinds = [type(f.dataType) for f in held.fields]
    if kinds != [type(f.dataType) for f in _STATE_VALUE.fields]:
        # The running counts and sums are read by position; refuse any other layout.
        raise RuntimeError(f"unexpected window state layout: {held.simpleString()}")
    v = F.col("value").cast(_STATE_VALUE)
    return st.select(
        F.struct(F.col("key.window.start").alias("start"), F.col("key.window.end").alias("end")).alias("window"),
        *[F.col(f"key.{k}").alias(k) for k in KEYS],
        *[v.getField(m).alias(m) for m in MEASURES],
    )


def flush_open_windows(spark: SparkSession, checkpoint: str, job: DataFrame, out_path: str) -> None:
    """End a bounded run: emit the windows the watermark has not closed yet.

    Call it only once the source is complete; resuming the stream afterwards
    would emit those windows a second time.
    """
    finish_windows(open_windows(spark, checkpoint), job).write.mode("overwrite").parquet(f"{out_path}/batch=final")


def read_windows(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*OUTPUT_COLUMNS)
