"""Continuous fact loads from the raw table as a stream.

Progress is the stream's position (files already read), not a time mark,
so late events count. Each micro-batch becomes one load: its valid events
are aggregated as in a batch load and stamped with the batch's newest event
time, then added to the fact store under the batch id. A replayed batch is
recognised by it, so each batch is added once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.times import format_time, from_text
from adfunnel.operators import clean, facts, metrics
from adfunnel.schemas import DEFAULT_SOURCE_LABEL, EVENT_TYPES
from adfunnel.sources import fact_store
from adfunnel.streaming.common import ONCE, finish, with_trigger


def batch_facts(events: DataFrame, job: DataFrame, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame | None:
    """Fact rows of one micro-batch: every valid event, no time window.

    ``updated_at`` is the batch's newest valid event time; None when the
    batch has no valid event.
    """
    valid = clean.valid_events(events)
    top = from_text(valid.agg(format_time(F.max("ts"))).first()[0])
    if top is None:
        return None
    m = metrics.funnel_metrics(valid, merge_null_keys=False, absent_as_null=False)
    return facts.finalize_facts(facts.enrich_company(m, facts.load_job_dimension(job)), top, label)


def _persisted(batch: DataFrame) -> DataFrame:
    """Keep a micro-batch for its two passes (newest time, then the aggregate);
    a lost executor recomputes its part from the batch's files."""
    return batch.persist(StorageLevel.MEMORY_AND_DISK)


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's fact rows to the fact table, unless an earlier attempt has done so."""
    spark, name = rows.sparkSession, f"{fact_store.BATCH}-{batch_id:012d}"
    if all(r.name != name for r in fact_store.history(spark, root).done):
        run = fact_store.start(spark, root, "add", None, None, name)
        fact_store.write_rows(rows, root, run)
        fact_store.finish(spark, root, run)


def start_continuous_facts(
    raw_stream: DataFrame,
    job_reader: Callable[[], DataFrame],
    fact_root: str,
    checkpoint: str,
    trigger: dict = ONCE,
    label: str = DEFAULT_SOURCE_LABEL,
) -> StreamingQuery:
    """Start (or resume) the continuous load. ``job_reader`` reads the job dimension afresh per batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        kept = _persisted(batch)
        try:
            rows = batch_facts(kept, job_reader(), label)
            if rows is not None:
                write_batch(rows, fact_root, batch_id)
        finally:
            kept.unpersist()

    # Before the batch is cut off from the scan, so that columns and filters reach the files.
    events = clean.filter_event_type(clean.drop_null_job(clean.project_tracking(raw_stream)), EVENT_TYPES)
    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)
