"""Repairing past loads with events that landed too late for them."""

import datetime as dt
import itertools

from adfunnel.plans import load
from adfunnel.sources import fact_store
from tests.test_load_protocol import _events, _job

TICKS = 122192928000000000  # from the epoch of version-1 UUIDs to 1970


def _id(landed: str, n: int) -> str:
    """A made-up version-1 id with the given landing time."""
    micros = (dt.datetime.fromisoformat(landed) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    h = format(micros * 10 + TICKS, "015x")
    return f"{h[7:]}-{h[3:7]}-1{h[:3]}-8000-{n:012d}"


def _state(spark, root):
    rows = fact_store.read_fact_store(spark, root).collect()
    return sorted((r.updated_at, r.hours, r.job_id, r.clicks, r.spend_hour) for r in rows)


def _at(monkeypatch, text: str) -> None:
    """Let the table's clock tell this time, and a little more at each look."""
    ticks = itertools.count()
    monkeypatch.setattr(fact_store, "now", lambda: dt.datetime.fromisoformat(text) + dt.timedelta(microseconds=next(ticks)))


def test_late_events_are_added_once_and_a_rerun_takes_them_over(spark, tmp_path, monkeypatch):
    root, job = str(tmp_path / "facts"), _job(spark)
    first, second = dt.datetime(2024, 1, 1, 10, 30), dt.datetime(2024, 1, 3, 9)
    # Made-up events: two in time, then two that land after the first load, one of them twice.
    early = [(_id("2024-01-01 10:30:00", 1), "2024-01-01 10:30:00", 1, "click", 2)]
    later = [(_id("2024-01-03 09:00:00", 2), "2024-01-03 09:00:00", 1, "click", 3)]
    late = [(_id("2024-01-01 10:30:05", 3), "2024-01-01 10:10:00", 1, "click", 4)] * 2
    late += [(_id("2024-01-03 10:00:00", 4), "2024-01-02 08:00:00", 2, "click", 5), ("no id", "2024-01-01 10:00:00", 1, "click", 9)]
    _at(monkeypatch, "2024-01-01 10:30:01")
    load.run_load(spark, _events(spark, early), job, root)
    _at(monkeypatch, "2024-01-03 09:00:01")
    load.run_load(spark, _events(spark, early + later), job, root)
    tracking = _events(spark, early + later + late)
    _at(monkeypatch, "2024-01-03 11:00:00")

    assert load.repair_late_facts(spark, tracking, job, root).count() == 2
    want = [(first, 10, 1, 1, 2.0), (first, 10, 1, 1, 4.0), (second, 8, 2, 1, 5.0), (second, 9, 1, 1, 3.0)]
    assert _state(spark, root) == want
    assert load.repair_late_facts(spark, tracking, job, root).count() == 0
    assert _state(spark, root) == want
    assert load.sink_mark_of_store(spark, root) == second

    load.rerun_window(spark, tracking, job, root)
    assert _state(spark, root) == want
    assert load.repair_late_facts(spark, tracking, job, root).count() == 0
    assert _state(spark, root) == want


def test_an_empty_fact_table_needs_no_repair(spark, tmp_path):
    root = str(tmp_path / "facts")
    assert load.repair_late_facts(spark, _events(spark, [("a", "2024-01-01 10:00:00", 1, "click", 1)]), _job(spark), root).count() == 0


def test_what_a_load_has_seen_is_not_late(spark, tmp_path, monkeypatch):
    """An event may land after the load's mark and still before the load runs, also in a rebuild."""
    root, job = str(tmp_path / "facts"), _job(spark)
    # Made-up events.
    seen = [(_id("2024-01-01 10:00:00", 1), "2024-01-01 10:00:00", 1, "click", 2), (_id("2024-01-01 10:20:00", 2), "2024-01-01 09:50:00", 1, "click", 3)]
    late = [(_id("2024-01-01 12:00:00", 3), "2024-01-01 09:40:00", 1, "click", 4)]
    _at(monkeypatch, "2024-01-01 11:00:00")
    load.run_load(spark, _events(spark, seen), job, root)
    clicks = lambda: fact_store.read_fact_store(spark, root).selectExpr("sum(clicks)").first()[0]
    assert load.repair_late_facts(spark, _events(spark, seen), job, root).count() == 0 and clicks() == 2
    _at(monkeypatch, "2024-01-01 13:00:00")
    assert load.repair_late_facts(spark, _events(spark, seen + late), job, root).count() == 1 and clicks() == 3
    tracking = _events(spark, seen + late)
    lo, hi = dt.datetime(1970, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 1, 10)
    _at(monkeypatch, "2024-01-01 14:00:00")
    fact_store.replace_store(load.load_facts(tracking, job, lo, hi), root, lo, hi)
    assert load.repair_late_facts(spark, tracking, job, root).count() == 0 and clicks() == 3


def test_repairs_go_on_after_compaction(spark, tmp_path, monkeypatch):
    root, job = str(tmp_path / "facts"), _job(spark)
    events = []
    for hour in (9, 10, 11):  # made-up events, each loaded within its minute
        events.append((_id(f"2024-01-01 {hour:02d}:00:00", hour), f"2024-01-01 {hour:02d}:00:00", 1, "click", 1))
        _at(monkeypatch, f"2024-01-01 {hour:02d}:01:00")
        load.run_load(spark, _events(spark, events), job, root)
    events.append((_id("2024-01-01 09:30:00", 90), "2024-01-01 08:30:00", 1, "click", 1))
    _at(monkeypatch, "2024-01-01 12:00:00")
    assert fact_store.compact(spark, root)
    tracking = _events(spark, events)
    assert [load.repair_late_facts(spark, tracking, job, root).count() for _ in range(2)] == [1, 0]
    assert fact_store.compact(spark, root, everything=True)
    assert load.repair_late_facts(spark, tracking, job, root).count() == 0
    assert fact_store.read_fact_store(spark, root).selectExpr("sum(clicks)").first()[0] == 4
