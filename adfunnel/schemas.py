"""Declared schemas of the raw event table, the job dimension, the fact table,
the event topic and the history-file lines."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw event table's 29 columns in the raw store's order.
TRACKING_FIELDS: list[tuple[str, T.DataType]] = [
    ("create_time", T.StringType()),
    ("bid", T.IntegerType()),
    ("bn", T.StringType()),
    ("campaign_id", T.IntegerType()),
    ("cd", T.IntegerType()),
    ("custom_track", T.StringType()),
    ("de", T.StringType()),
    ("dl", T.StringType()),
    ("dt", T.StringType()),
    ("ed", T.StringType()),
    ("ev", T.IntegerType()),
    ("group_id", T.IntegerType()),
    ("id", T.StringType()),
    ("job_id", T.LongType()),
    ("md", T.StringType()),
    ("publisher_id", T.IntegerType()),
    ("rl", T.StringType()),
    ("sr", T.StringType()),
    ("ts", T.StringType()),
    ("tz", T.IntegerType()),
    ("ua", T.StringType()),
    ("uid", T.StringType()),
    ("utm_campaign", T.StringType()),
    ("utm_content", T.StringType()),
    ("utm_medium", T.StringType()),
    ("utm_source", T.StringType()),
    ("utm_term", T.StringType()),
    ("v", T.IntegerType()),
    ("vp", T.StringType()),
]
TRACKING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRACKING_FIELDS])
TRACKING_COLUMNS = [n for n, _ in TRACKING_FIELDS]

# The seven raw columns the analytics read, in the order the cleaning step keeps them.
ANALYTICS_COLUMNS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]

# The eight fields a wire message carries, in wire order.
MESSAGE_FIELDS = ["create_time", "bid", "custom_track", "job_id", "publisher_id", "group_id", "campaign_id", "ts"]

# Integer columns of the raw table and their types, used wherever text must become a typed row.
INTEGER_COLUMNS = {n: t for n, t in TRACKING_FIELDS if isinstance(t, (T.IntegerType, T.LongType))}

JOB_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("company_id", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("posted_at", T.TimestampType(), True),
    ]
)

# The fact table's fifteen columns in their fixed order.
FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("job_id", T.LongType()),
    ("dates", T.DateType()),
    ("hours", T.IntegerType()),
    ("disqualified_application", T.LongType()),
    ("qualified_application", T.LongType()),
    ("conversion", T.LongType()),
    ("company_id", T.IntegerType()),
    ("group_id", T.IntegerType()),
    ("campaign_id", T.IntegerType()),
    ("publisher_id", T.IntegerType()),
    ("bid_set", T.DoubleType()),
    ("clicks", T.LongType()),
    ("spend_hour", T.DoubleType()),
    ("sources", T.StringType()),
    ("updated_at", T.TimestampType()),
]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]
FACT_COUNT_COLUMNS = ["clicks", "conversion", "qualified_application", "disqualified_application"]

# The hourly grain shared by every per-type aggregate.
GRAIN = ["date", "hour", "job_id", "publisher_id", "campaign_id", "group_id"]
FACT_GRAIN = ["dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id"]
# Grain keys that may be null; a null in any of them keeps event types apart.
NULLABLE_GRAIN_KEYS = ["publisher_id", "campaign_id", "group_id"]

# Topic records as a stream source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# History files, one row per text line.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The four event types, matched exactly.
EVENT_TYPES = ["click", "conversion", "qualified", "unqualified"]

# Time text form of raw events and of the marks.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Sink mark of an empty fact table.
EMPTY_SINK_MARK = "1970-01-01 23:59:59"

# Default lineage label of rows written by a load.
DEFAULT_SOURCE_LABEL = "Cassandra"
