"""Quality and sketch jobs that have no exact reference SQL, checked against plain Python."""

import collections
import datetime as dt
import math
import uuid

import pytest

from adfunnel.operators import marks, quality
from adfunnel.plans import funnel, sketches
from adfunnel.plans import quality as qjobs
from adfunnel.sources.tables import read_facts, read_tracking
from tests.brute import uuid_canonical
from tests.conftest import table_dirs

TYPES = {"click", "conversion", "qualified", "unqualified"}


def _event_time(ts):
    if ts is None:
        return None
    cut = ts.split(".", 1)[0]
    try:
        if len(cut) != 19 or cut[4] != "-" or cut[10] != " ":
            return None
        return dt.datetime.strptime(cut, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _valid_rows(spark, d):
    out = []
    for r in read_tracking(spark, d).collect():
        t = _event_time(r.ts)
        if r.job_id is not None and r.custom_track in TYPES and t is not None:
            out.append((r, t))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    dirs = table_dirs(data_root, [request.param])
    if not dirs:
        pytest.skip("tables absent")
    return dirs[0]


def test_late_event_audit(spark, tables):
    mark = marks.fetch_sink_mark(read_facts(spark, tables))
    want = {}
    for r, t in _valid_rows(spark, tables):
        u = uuid.UUID(uuid_canonical(r.create_time))
        landed = dt.datetime(1582, 10, 15) + dt.timedelta(microseconds=u.time // 10)
        if t <= mark < landed:
            want[r.create_time] = math.floor((landed - t).total_seconds())
    got = {r.create_time: r.lateness_seconds for r in qjobs.late_event_audit(spark, tables).collect()}
    assert got == want


def test_assign_event_ids(spark, tables):
    rows = funnel.assign_event_ids(spark, tables).collect()
    by_key = collections.defaultdict(set)
    for r in rows:
        u = uuid.UUID(r.event_id)
        assert u.version == 1 and u.variant == uuid.RFC_4122 and str(u) == r.event_id
        assert dt.datetime(1582, 10, 15) + dt.timedelta(microseconds=u.time // 10) == r.event_time
        by_key[r.create_time].add(r.event_id)
    assert all(len(v) == 1 for v in by_key.values())
    assert len({next(iter(v)) for v in by_key.values()}) == len(by_key)


def test_approx_distinct_users_within_ten_percent(spark, tables):
    exact = collections.defaultdict(set)
    for r, _ in _valid_rows(spark, tables):
        if r.uid is not None:
            exact[r.job_id].add(r.uid)
    got = {r.job_id: r.users for r in sketches.approx_distinct_users_per_job(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.1 * len(v) for k, v in exact.items())


def test_approx_distinct_jobs_within_ten_percent(spark, tables):
    exact = collections.defaultdict(set)
    for r, t in _valid_rows(spark, tables):
        exact[(t.date(), r.publisher_id)].add(r.job_id)
    got = {(r.event_date, r.publisher_id): r.jobs for r in sketches.approx_distinct_jobs_per_publisher_day(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.1 * len(v) for k, v in exact.items())


def test_approx_bid_quantiles_positions(spark, tables):
    bids = collections.defaultdict(list)
    for r, _ in _valid_rows(spark, tables):
        if r.custom_track == "click" and r.bid is not None and r.publisher_id is not None:
            bids[r.publisher_id].append(r.bid)
    got = {r.publisher_id: r for r in sketches.approx_bid_quantiles_per_publisher(spark, tables).collect()}
    assert set(got) == set(bids)
    for p, b in bids.items():
        b.sort()
        n = len(b)
        assert got[p].n == n
        for q, v in ((0.5, got[p].p50), (0.9, got[p].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(b) if x == v]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * n + 1e-9


def test_partition_raw_by_date_prunes(spark, tables, tmp_path):
    path = str(tmp_path / "by_date")
    qjobs.write_raw_by_date(read_tracking(spark, tables), path)
    back = qjobs.read_raw_by_date(spark, path)
    assert back.count() == read_tracking(spark, tables).count()
    assert back.where("event_date IS NULL").count() == back.where("event_time IS NULL").count() > 0
    one_day = back.where("event_date = DATE'2024-03-05'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert one_day.count() == quality.with_event_partition(read_tracking(spark, tables)).where("event_date = DATE'2024-03-05'").count()
