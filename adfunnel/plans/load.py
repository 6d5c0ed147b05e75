"""The load protocol: incremental loads, reruns, full rebuilds and the polling loop.

A load reads the sink mark (newest ``updated_at`` in the fact table), the
source mark (newest event time in the raw table), and loads the events in
between when the source is ahead. The window is recorded before its rows are
written, and they take effect all at once when it is finished; an unfinished
window is redone first, so a crash in the middle of a write neither strands
rows nor counts them twice.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.times import from_text, ts_lit
from adfunnel.operators import late_repair, marks
from adfunnel.plans.funnel import load_facts
from adfunnel.schemas import DEFAULT_SOURCE_LABEL, EMPTY_SINK_MARK
from adfunnel.session import new_work_dir
from adfunnel.sources import fact_store
from adfunnel.sources.tables import read_job, read_tracking

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """What one poll saw and did."""

    source_mark: _dt.datetime | None
    sink_mark: _dt.datetime
    loaded: bool
    seconds: float
    redone: bool = False
    window_end: _dt.datetime | None = None
    error: str | None = None


def sink_mark_of_store(spark: SparkSession, root: str) -> _dt.datetime:
    """The newest mark of the store, also of a load that found no valid rows.

    It is read from file names, so the cost doesn't grow with the fact table.
    """
    return fact_store.newest_mark(spark, root) or from_text(EMPTY_SINK_MARK)


def _write_window(
    spark: SparkSession, tracking: DataFrame, job: DataFrame, root: str,
    lo: _dt.datetime, hi: _dt.datetime, label: str, kind: str = "load",
) -> None:
    run = fact_store.start(spark, root, kind, lo, hi)
    fact_store.write_rows(load_facts(tracking, job, lo, hi, label=label), root, run)
    fact_store.finish(spark, root, run)


def recover(spark: SparkSession, tracking: DataFrame, job: DataFrame, root: str, label: str = DEFAULT_SOURCE_LABEL) -> bool:
    """Redo every window that was started but not finished since; True when one was redone."""
    pending = fact_store.history(spark, root).open
    for run in pending:
        log.warning("redoing unfinished load window (%s, %s]", *run.window)
        _write_window(spark, tracking, job, root, *run.window, label, run.kind)
    return bool(pending)


def run_load(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    root: str,
    hi: _dt.datetime | None = None,
    label: str = DEFAULT_SOURCE_LABEL,
) -> LoadReport:
    """One poll: recover, read both marks, load ``(sink, source]`` when the source is ahead.

    The source mark is read only over rows whose raw time text sorts after
    the sink mark, a filter the scan applies. Junk or an empty raw table
    gives no source mark, and then nothing is loaded.
    """
    t0 = time.monotonic()
    redone = recover(spark, tracking, job, root, label)
    lo = sink_mark_of_store(spark, root)
    src = marks.fetch_source_mark(tracking, after=lo)
    top = min(src, hi) if (src is not None and hi is not None) else src
    due = top is not None and top > lo
    if due:
        _write_window(spark, tracking, job, root, lo, top, label)
    report = LoadReport(src, lo, due, time.monotonic() - t0, redone, top if due else None)
    log.info("poll: source mark %s, sink mark %s, loaded %s, %.1f s", src, lo, due, report.seconds)
    return report


def rerun_window(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    root: str,
    lo: _dt.datetime | None = None,
    hi: _dt.datetime | None = None,
    label: str = DEFAULT_SOURCE_LABEL,
) -> DataFrame:
    """Recompute one load window and replace the rows that load wrote.

    Defaults: ``hi`` is the newest ``updated_at`` and ``lo`` the next smaller
    one (the empty-table mark if none). A repeated run leaves the same table.
    """
    if hi is None:
        hi = next(iter(fact_store.newest_marks(spark, root)), None)
        if hi is None:
            return fact_store.read_fact_store(spark, root)
    if lo is None:
        lo = next(iter(fact_store.newest_marks(spark, root, before=hi)), from_text(EMPTY_SINK_MARK))
    _write_window(spark, tracking, job, root, lo, hi, label, "again")
    return fact_store.read_fact_store(spark, root)


def poll_until_current(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    root: str,
    interval_seconds: float = 30.0,
    max_polls: int | None = None,
    forever: bool = False,
    sleep: Callable[[float], None] = time.sleep,
    latest: Callable[[], _dt.datetime] | None = None,
    compact_after: int = 1_000,
) -> list[LoadReport]:
    """The polling loop: load whenever the raw table is ahead, wait, poll again.

    It stops at the first poll that finds nothing to load (the fixed point
    of tables that stopped changing) unless ``forever``; a forever-running
    loop also outlives a failed poll. Each poll's duration and marks are
    logged and returned. ``latest`` gives the latest event time to load at each
    poll, for example the present: else one event dated years ahead would
    move the mark there and keep all later events out. Once ``compact_after``
    runs have piled up, their files are merged.
    """
    reports: list[LoadReport] = []
    while max_polls is None or len(reports) < max_polls:
        t0 = time.monotonic()
        try:
            r = run_load(spark, tracking, job, root, hi=latest() if latest else None)
            if r.loaded and len(fact_store.history(spark, root).done) > compact_after:
                fact_store.compact(spark, root)
        except Exception as exc:
            # A poll that fails (a source briefly unreachable) ends a bounded
            # run; a forever-running poller logs it and tries again next time.
            if not forever:
                raise
            log.exception("poll failed")
            r = LoadReport(None, from_text(EMPTY_SINK_MARK), False, time.monotonic() - t0, error=f"{type(exc).__name__}: {exc}")
        reports.append(r)
        if not r.loaded and not forever:
            break
        sleep(interval_seconds)
    return reports


def repair_late_facts(
    spark: SparkSession, tracking: DataFrame, job: DataFrame, root: str, label: str = DEFAULT_SOURCE_LABEL
) -> DataFrame:
    """Add the fact rows of events that landed too late for their load; returns the rows added.

    Marks stay as they are. An event is late if it landed after its load ran. What
    an earlier repair, or a rerun of the load, has counted is not added again.
    """
    run = fact_store.start(spark, root, "add", None, None, fact_store.REPAIR)
    lost = late_repair.lost_events(tracking, fact_store.load_times(spark, root), ts_lit(run.began_text))
    fact_store.write_rows(late_repair.late_facts(lost, job, label), root, run)
    added = fact_store.read_runs(spark, root, [run], [])
    fact_store.finish(spark, root, run)
    return added


def rebuild_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Full load into an empty fact table: every valid event up to the source mark.

    Replaces any table at ``root`` with a fact store holding this one load
    (partitioned by ``dates``) and its committed window, so incremental
    loads can follow it; returns the table.
    """
    root = root or new_work_dir(spark, "facts_rebuilt")
    tracking = read_tracking(spark, tables_dir)
    lo = from_text(EMPTY_SINK_MARK)
    hi = marks.fetch_source_mark(tracking, after=lo)
    if hi is None:
        return fact_store.read_fact_store(spark, root)
    rows = load_facts(tracking, read_job(spark, tables_dir), lo, hi)
    fact_store.replace_store(rows, root, lo, hi)
    return fact_store.read_fact_store(spark, root)
