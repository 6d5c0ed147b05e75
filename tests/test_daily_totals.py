"""Stored totals after every kind of change equal a count of the whole fact table."""

import datetime as dt

import pytest

from adfunnel.operators.reports import daily_job_funnel
from adfunnel.plans import daily_totals, load
from adfunnel.sources import fact_store, files
from tests.compare import spark_rows
from tests.test_load_protocol import DAY, _events, _job


def _same(spark, root, totals):
    stored = sorted(spark_rows(daily_totals.read_totals(spark, totals)), key=repr)
    return stored == sorted(spark_rows(daily_job_funnel(fact_store.read_fact_store(spark, root))), key=repr)


def test_totals_follow_loads_reruns_compaction_and_rebuilds(spark, tmp_path):
    root, totals, job = str(tmp_path / "facts"), str(tmp_path / "totals"), _job(spark)
    events = _events(spark, DAY)
    update = lambda: daily_totals.update_totals(spark, root, totals)
    load.run_load(spark, events, job, root, hi=dt.datetime(2024, 1, 1, 10, 15))
    assert update() == 1 and _same(spark, root, totals)
    load.run_load(spark, events, job, root)
    fact_store.compact(spark, root)  # before the new load is counted
    assert update() == 1 and _same(spark, root, totals)
    load.rerun_window(spark, events.where("job_id <> 2"), job, root)  # job 2 loses all its facts
    assert update() == 1 and _same(spark, root, totals)
    assert daily_totals.read_totals(spark, totals).where("job_id = 2").count() == 0
    fact_store.replace_store(load.load_facts(events, job, dt.datetime(1971, 1, 1), dt.datetime(2025, 1, 1)), root, dt.datetime(1971, 1, 1), dt.datetime(2025, 1, 1))
    assert update() == 1 and _same(spark, root, totals) and update() == 0


def test_a_stop_midway_counts_nothing_twice(spark, tmp_path, monkeypatch):
    root, totals, job = str(tmp_path / "facts"), str(tmp_path / "totals"), _job(spark)
    load.run_load(spark, _events(spark, DAY), job, root)
    with monkeypatch.context() as m:
        m.setattr(files, "touch", lambda *a: 1 / 0)  # the days are replaced, the run is not marked
        with pytest.raises(ZeroDivisionError):
            daily_totals.update_totals(spark, root, totals)
    assert daily_totals.update_totals(spark, root, totals) == 1 and _same(spark, root, totals)
