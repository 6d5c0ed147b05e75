"""Running vectorised Python over the partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import new_work_dir

LONG = pa.int64()
ROWS = 1_000  # keeps what a worker makes of long texts small


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to the rows of ``df``, at most ``ROWS`` at a time.

    ``start`` is called once per task and returns that function, so models and
    caches are built once and live as long as the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            if batch.num_rows:
                step = step or start()
                for i in range(0, batch.num_rows, ROWS):
                    yield step(batch.slice(i, ROWS))

    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The strings of a text column, with null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    What is computed from it later neither repeats its work nor depends on the
    executors that did it.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
