"""Publishers' removal effect, related jobs, click forecasts and the visitor store."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from adfunnel.operators import clean
from adfunnel.operators.paths import publisher_removal_effect
from adfunnel.operators.related import related_jobs
from adfunnel.plans import event_reports
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.sources import visitor_store
from adfunnel.sources.tables import scan_tracking, table_path
from tests.conftest import table_dirs


def _raw(spark, rows):
    """Raw events made up for the test, from (uid, ts, custom_track, job_id, publisher_id)."""
    full = []
    for i, row in enumerate(rows):
        d = dict.fromkeys(TRACKING_SCHEMA.names)
        d.update(zip(("uid", "ts", "custom_track", "job_id", "publisher_id"), row, strict=True), create_time=f"id-{i:04d}")
        full.append(tuple(d[n] for n in TRACKING_SCHEMA.names))
    return spark.createDataFrame(full, TRACKING_SCHEMA)


def _application_chance(steps, without=()):
    """The chance to come from the start to an application if steps to ``without`` are losses, by a system of equations."""
    sources = sorted({a for a, _ in steps}, key=str)
    a, b = np.eye(len(sources)), np.zeros(len(sources))
    for i, source in enumerate(sources):
        total = sum(n for (s, _), n in steps.items() if s == source)
        for (s, target), n in steps.items():
            if s == source and target == "application":
                b[i] += n / total
            elif s == source and target in sources and target not in without:
                a[i, sources.index(target)] -= n / total
    return np.linalg.solve(a, b)[sources.index("start")]


def _removal_effects(events):
    """The report in plain Python, from each visitor's events in order."""
    visitors = defaultdict(list)
    for r in clean.valid_events(events.where("uid <> ''"), keep=("uid", "create_time")).distinct().collect():
        visitors[r.uid].append((r.ts, r.create_time, r.custom_track, ("publisher", r.publisher_id)))
    steps, paths, clicks = Counter(), 0, Counter()
    for seen in visitors.values():
        at = "start"
        for *_, track, publisher in sorted(seen, key=lambda e: e[:2]):
            if track == "click":
                steps[at, publisher] += 1
                clicks[publisher] += 1
                at = publisher
            elif track != "conversion" and at != "start":
                steps[at, "application"] += 1
                paths += 1
                at = "start"
        if at != "start":
            steps[at, "loss"] += 1
    whole = _application_chance(steps)
    effects = {p: 1 - _application_chance(steps, [p]) / whole if whole else 0 for p in clicks}
    total = sum(effects.values()) or 1
    return {p[1]: (clicks[p], e, paths * e / total) for p, e in effects.items()}


def _assert_effects(events):
    got = {r.publisher_id: (r.clicks, r.removal_effect, r.applications_credited) for r in publisher_removal_effect(events).collect()}
    want = _removal_effects(events)
    assert got.keys() == want.keys()
    for publisher, values in want.items():
        assert got[publisher] == pytest.approx(values, abs=1e-9)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_removal_effect_equals_a_chain_without_the_publisher(spark, data_root, tables):
    folder = table_dirs(data_root, [tables])[0]
    _assert_effects(scan_tracking(spark, table_path(folder, "visitor_events")))


def test_removal_effect_of_few_paths(spark):
    rows = [
        ("a", "2024-01-01 10:00:00", "qualified", 1, 9),  # no click before it
        ("a", "2024-01-01 10:10:00", "click", 1, 1),
        ("a", "2024-01-01 12:00:00", "click", 1, None),
        ("a", "2024-01-02 10:00:00", "conversion", 1, 9),
        ("a", "2024-01-02 10:00:00", "unqualified", 1, 9),
        ("a", "2024-01-02 10:00:01", "qualified", 1, 9),  # the path has ended
        ("b", "2024-01-01 10:00:00", "click", 1, 2),
    ]
    _assert_effects(_raw(spark, rows))
    got = {r.publisher_id: r.removal_effect for r in publisher_removal_effect(_raw(spark, rows)).collect()}
    assert got == pytest.approx({1: 1.0, None: 1.0, 2: 0.0})
    _assert_effects(_raw(spark, rows[-1:]))  # nobody applied
    assert publisher_removal_effect(_raw(spark, rows[:1])).count() == 0


def test_related_jobs_at_the_edge_of_the_time_apart(spark):
    def clicks(uid, *at):
        start = dt.datetime(2024, 1, 1)
        return [(uid, str(start + dt.timedelta(seconds=s)), "click", job, 1) for s, job in at]

    for begin in range(0, 1802, 600):  # wherever spans of time are cut
        rows = clicks("a", (begin, 1), (begin + 1800, 2), (begin + 3601, 3)) + clicks("b", (begin, 1), (begin + 900, 1), (begin + 2700, 2), (begin + 2700, 2))
        assert sorted(map(tuple, related_jobs(_raw(spark, rows)).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]


def test_forecast_beats_repeating_the_week_before(spark, data_root):
    rows = event_reports.forecast_job_clicks(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) > 300
    assert sum(abs(r.backtest - r.clicks) for r in rows) < sum(abs(r.clicks_before - r.clicks) for r in rows)
    assert min(min(r.backtest, r.forecast) for r in rows) >= 0


def test_visitors_added_later_and_twice(spark, tmp_path):
    rows = [
        ("a", "2024-01-01 10:00:00", "click", 1, 1),
        ("a", "2024-01-01 12:59:59", "click", 1, 1),
        ("b", "2024-01-08 12:00:00", "click", 1, 1),
        ("b", "2024-01-01 12:00:00", "click", 1, 1),  # known late
        ("B", "2024-01-30 12:00:00", "click", 1, None),
        ("a", "2024-01-31 00:00:00", "click", 1, 1),
    ]
    store = f"{tmp_path}/visitors"
    for part in (rows[:3], rows[3:], rows[2:5]):
        visitor_store.add_visits(_raw(spark, part), store)
    visits = visitor_store.read_visits(spark, store)
    got = {(r.publisher_id, r.day.isoformat()): (r.visitors_1d, r.visitors_7d, r.visitors_30d) for r in visitor_store.visitors_by_day(visits).collect()}
    assert got == {(1, "2024-01-01"): (2, 2, 2), (1, "2024-01-08"): (1, 1, 2), (1, "2024-01-31"): (1, 1, 2), (None, "2024-01-30"): (1, 1, 1)}
    hours = [dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 8, 12), dt.datetime(2024, 1, 30, 12)]
    assert dict(map(tuple, visitor_store.visitors_in_hours(visits, hours).collect())) == {1: 2, None: 1}
    assert visitor_store.visitors_in_hours(visits, []).count() == 0
