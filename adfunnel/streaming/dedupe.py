"""Removing replayed messages from the stream with bounded state.

A message is dropped when an earlier message (by partition and offset) has
the same canonical event id and a broker timestamp at most ``D`` before its
own (and not after it). Ids are spread over ``buckets`` state groups by a
hash, so each micro-batch makes one Python call per bucket rather than one
per id. A bucket's state maps each id to the sorted timestamps seen; those more
than ``D`` and ``lag`` behind the bucket's newest are forgotten, so the state
holds about that span of ids.

No watermark is set, because Spark would discard the messages behind it unseen.
A message that arrives late is judged like any other and never lost; only a
replay that lags by more than ``lag`` is no longer recognised.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adfunnel.schemas import MESSAGE_FIELDS

_STATE = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.StringType()), True),
        T.StructField("seen", T.ArrayType(T.ArrayType(T.LongType())), True),
    ]
)
DEFAULT_BUCKETS = 256


def _output_schema(decoded: DataFrame) -> T.StructType:
    keep = ["partition", "offset", *MESSAGE_FIELDS]
    return T.StructType([decoded.schema[c] for c in keep])


def _keeper(window_us: int, lag_us: int, columns: list[str]):
    """The per-bucket state function; self-contained, so workers need not import this package."""

    def _replayed(times: list[int], t: int) -> bool:
        # True when the sorted list holds a time in [t - window, t].
        i = bisect.bisect_left(times, t - window_us)
        return i < len(times) and times[i] <= t

    def keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {}
        if state.exists:
            ids, times = state.get
            seen = {i: list(t) for i, t in zip(ids, times)}
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["partition", "offset"], kind="stable")
        keep = []
        for cid, t in zip(pdf["create_time"].tolist(), pdf["_ts_us"].tolist()):
            times = seen.setdefault(cid, [])
            keep.append(not _replayed(times, t))
            bisect.insort(times, t)
        oldest = max(ts[-1] for ts in seen.values()) - window_us - lag_us
        seen = {i: [t for t in ts if t >= oldest] for i, ts in seen.items() if ts[-1] >= oldest}
        state.update((list(seen), list(seen.values())))
        if any(keep):
            yield pdf[keep][columns]

    return keep_first


def drop_replays(
    decoded: DataFrame, window_seconds: int = 3600, lag_seconds: int = 3600, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Decoded messages (with ``timestamp``) less the replays of an earlier message within the window.

    ``buckets`` bounds the tasks that share the work, and is fixed for the life
    of a checkpoint, as the number of shuffle partitions is.
    """
    out_schema = _output_schema(decoded)
    cols = [f.name for f in out_schema.fields]
    src = decoded.withColumn("_ts_us", F.unix_micros("timestamp")).withColumn("_bucket", F.pmod(F.xxhash64("create_time"), F.lit(buckets)))
    return src.groupBy("_bucket").applyInPandasWithState(
        _keeper(window_seconds * 1_000_000, lag_seconds * 1_000_000, cols), out_schema, _STATE, "append", GroupStateTimeout.NoTimeout
    )
