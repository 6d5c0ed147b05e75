"""The load protocol: marks, skips, split loads, crash recovery, reruns and the polling loop."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from adfunnel.operators import marks
from adfunnel.plans import load
from adfunnel.plans.funnel import load_facts
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.sources import fact_store
from tests.compare import spark_rows

KEYS = ["dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id", "company_id"]


def _events(spark, rows):
    """Raw rows from (create_time, ts, job_id, custom_track, bid); other columns null."""
    full = []
    for ct, ts, job, track, bid in rows:
        d = dict.fromkeys(TRACKING_SCHEMA.names)
        d.update(create_time=ct, ts=ts, job_id=job, custom_track=track, bid=bid, campaign_id=1, group_id=10, publisher_id=1)
        full.append(tuple(d[n] for n in TRACKING_SCHEMA.names))
    return spark.createDataFrame(full, TRACKING_SCHEMA)


def _job(spark):
    return spark.createDataFrame([(1, 100), (2, 200)], "id bigint, company_id int")


def _totals(df):
    return {
        tuple(r[:-2]): (r[-2], r[-1])
        for r in df.groupBy(*KEYS).agg(F.sum("clicks"), F.sum("spend_hour")).collect()
    }


# Made-up events for the tests.
DAY = [
    ("a", "2024-01-01 10:00:00", 1, "click", 1),
    ("b", "2024-01-01 10:10:00.5", 1, "click", 2),
    ("c", "2024-01-01 10:20:00", 1, "click", 6),
    ("d", "2024-01-01 11:00:00", 2, "conversion", 3),
    ("e", "2024-01-01 12:30:00", 2, "click", 4),
]


def test_first_load_then_nothing_new(spark, tmp_path):
    root = str(tmp_path / "facts")
    tracking, job = _events(spark, DAY), _job(spark)
    first = load.run_load(spark, tracking, job, root)
    assert first.loaded and first.sink_mark == dt.datetime(1970, 1, 1, 23, 59, 59)
    n = fact_store.read_fact_store(spark, root).count()
    again = load.run_load(spark, tracking, job, root)
    assert not again.loaded and fact_store.read_fact_store(spark, root).count() == n


def test_split_loads_add_up_to_one_load(spark, tmp_path):
    tracking, job = _events(spark, DAY), _job(spark)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    load.run_load(spark, tracking, job, one)
    load.run_load(spark, tracking, job, two, hi=dt.datetime(2024, 1, 1, 10, 15, 0))
    load.run_load(spark, tracking, job, two)
    a, b = fact_store.read_fact_store(spark, one), fact_store.read_fact_store(spark, two)
    assert _totals(a) == _totals(b)
    bids = sorted(r.bid_set for r in b.where("hours = 10").collect())
    assert bids == [1.5, 6.0]  # partial means are kept per load


def test_empty_and_junk_sources_load_nothing(spark, tmp_path):
    root = str(tmp_path / "facts")
    empty = spark.createDataFrame([], TRACKING_SCHEMA)
    junk = _events(spark, [("x", "junk", 1, "click", 1), ("y", None, 1, "click", 1)])
    for t in (empty, junk):
        r = load.run_load(spark, t, _job(spark), root)
        assert not r.loaded and r.source_mark is None
    assert fact_store.read_fact_store(spark, root).count() == 0


def test_load_without_valid_rows_still_moves_the_mark(spark, tmp_path):
    root = str(tmp_path / "facts")
    only_views = _events(spark, [("v", "2024-01-01 10:00:00", 1, "view", 1)])
    assert load.run_load(spark, only_views, _job(spark), root).loaded
    assert not load.run_load(spark, only_views, _job(spark), root).loaded


def test_crash_mid_write_is_redone_not_doubled(spark, tmp_path):
    root = str(tmp_path / "facts")
    tracking, job = _events(spark, DAY), _job(spark)
    lo, hi = dt.datetime(1970, 1, 1, 23, 59, 59), marks.fetch_source_mark(tracking)
    # A crashed attempt: window recorded, half the rows written, never finished.
    run = fact_store.start(spark, root, "load", lo, hi)
    fact_store.write_rows(load_facts(tracking, job, lo, hi).limit(1), root, run)
    assert fact_store.read_fact_store(spark, root).count() == 0
    r = load.run_load(spark, tracking, job, root)
    assert r.redone and not r.loaded
    clean = str(tmp_path / "clean")
    load.run_load(spark, tracking, job, clean)
    assert sorted(spark_rows(fact_store.read_fact_store(spark, root))) == sorted(spark_rows(fact_store.read_fact_store(spark, clean)))


def test_rerun_window_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "facts")
    tracking, job = _events(spark, DAY), _job(spark)
    load.run_load(spark, tracking, job, root, hi=dt.datetime(2024, 1, 1, 10, 15, 0))
    load.run_load(spark, tracking, job, root)
    once = sorted(spark_rows(load.rerun_window(spark, tracking, job, root)))
    twice = sorted(spark_rows(load.rerun_window(spark, tracking, job, root)))
    assert once == twice
    assert sorted(spark_rows(fact_store.read_fact_store(spark, root))) == once


def test_poll_until_current_reaches_a_fixed_point(spark, tmp_path):
    root = str(tmp_path / "facts")
    waits = []
    reports = load.poll_until_current(spark, _events(spark, DAY), _job(spark), root, sleep=waits.append)
    assert [r.loaded for r in reports] == [True, False] and waits == [30.0]
    assert all(r.seconds >= 0 for r in reports)


def test_late_event_is_lost_by_marks(spark, tmp_path):
    root = str(tmp_path / "facts")
    job = _job(spark)
    load.run_load(spark, _events(spark, DAY), job, root)
    late = _events(spark, DAY + [("z", "2024-01-01 10:05:00", 1, "click", 9), ("w", "2024-01-01 12:31:00", 1, "click", 9)])
    load.run_load(spark, late, job, root)
    newest = fact_store.read_fact_store(spark, root).where("hours = 12 AND job_id = 1").collect()
    assert len(newest) == 1 and newest[0].clicks == 1
    assert fact_store.read_fact_store(spark, root).agg(F.sum("clicks")).first()[0] == 5


def test_rebuild_then_incremental_load(spark, tmp_path, data_root):
    from tests.conftest import table_dirs

    d = table_dirs(data_root, ["sf0.01"])[0]
    root = str(tmp_path / "rebuilt")
    first = load.rebuild_facts(spark, d, root)
    n = first.count()
    again = load.rebuild_facts(spark, d, root)
    assert again.count() == n
    from adfunnel.sources.tables import read_job, read_tracking

    r = load.run_load(spark, read_tracking(spark, d), read_job(spark, d), root)
    assert not r.loaded and fact_store.read_fact_store(spark, root).count() == n


def test_partitioning_never_changes_a_load(spark, data_root):
    from tests.conftest import table_dirs
    from adfunnel.sources.tables import read_job, read_tracking

    d = table_dirs(data_root, ["odd"])[0]
    t, job = read_tracking(spark, d), read_job(spark, d)
    lo, hi = dt.datetime(2024, 3, 4, 7, 59, 59), marks.fetch_source_mark(t)
    one = spark_rows(load_facts(t.coalesce(1), job, lo, hi))
    many = spark_rows(load_facts(t.repartition(13), job.repartition(3), lo, hi))
    assert sorted(one, key=repr) == sorted(many, key=repr)


def test_forever_poller_outlives_a_failed_poll(spark, tmp_path):
    root = str(tmp_path / "facts")
    # A made-up source that fails whenever it is read, like an unreachable store.
    broken = _events(spark, DAY).withColumn("ts", F.raise_error(F.lit("source unreachable")).cast("string"))
    waits = []
    reports = load.poll_until_current(spark, broken, _job(spark), root, forever=True, max_polls=2, sleep=waits.append)
    assert len(reports) == 2 and all("unreachable" in r.error for r in reports) and waits == [30.0, 30.0]
    with pytest.raises(Exception):
        load.poll_until_current(spark, broken, _job(spark), root, sleep=waits.append)


def test_rerun_stopped_half_way_is_redone(spark, tmp_path):
    """Both an older and the newest committed window recover from a partial rewrite."""
    root = str(tmp_path / "facts")
    tracking, job = _events(spark, DAY), _job(spark)
    ends = [dt.datetime(1970, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 1, 10, 15), dt.datetime(2024, 1, 1, 12, 30)]
    load.run_load(spark, tracking, job, root, hi=ends[1])
    load.run_load(spark, tracking, job, root)
    whole = _totals(fact_store.read_fact_store(spark, root))
    for lo, hi in zip(ends, ends[1:]):
        run = fact_store.start(spark, root, "again", lo, hi)
        fact_store.write_rows(load_facts(tracking, job, lo, hi).limit(0), root, run)
    assert load.run_load(spark, tracking, job, root)
    assert _totals(fact_store.read_fact_store(spark, root)) == whole


def test_rebuild_stopped_half_way_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "facts")
    tracking, job = _events(spark, DAY), _job(spark)
    load.run_load(spark, tracking, job, root)
    whole = sorted(spark_rows(fact_store.read_fact_store(spark, root)), key=repr)
    lo, hi = dt.datetime(1970, 1, 1, 23, 59, 59), marks.fetch_source_mark(tracking)
    with monkeypatch.context() as m:
        m.setattr(fact_store, "finish", lambda *a, **k: 1 / 0)  # stops after the rows are written
        with pytest.raises(ZeroDivisionError):
            fact_store.replace_store(load_facts(tracking, job, lo, hi).limit(1), root, lo, hi)
    assert not load.run_load(spark, tracking, job, root).loaded
    assert sorted(spark_rows(fact_store.read_fact_store(spark, root)), key=repr) == whole
    fact_store.replace_store(load_facts(tracking, job, lo, hi), root, lo, hi)
    assert not load.run_load(spark, tracking, job, root).loaded
    assert sorted(spark_rows(fact_store.read_fact_store(spark, root)), key=repr) == whole
