"""Merging the files of many loads: the table, its marks and its loads stay as they were."""

import datetime as dt

import pytest

from adfunnel.plans import load
from adfunnel.sources import fact_store
from tests.compare import spark_rows
from tests.test_load_protocol import DAY, _events, _job

ENDS = [dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 15), dt.datetime(2024, 1, 1, 11, 30), None]


def _rows(spark, root):
    return sorted(spark_rows(fact_store.read_fact_store(spark, root)), key=repr)


@pytest.fixture
def table(spark, tmp_path):
    root = str(tmp_path / "facts")
    for hi in ENDS:
        load.run_load(spark, _events(spark, DAY), _job(spark), root, hi=hi)
    return root


def test_compaction_changes_no_row_and_no_mark(spark, table):
    before, marks = _rows(spark, table), fact_store.newest_marks(spark, table)
    files = len(fact_store.read_fact_store(spark, table).inputFiles())
    assert fact_store.compact(spark, table)
    assert len(fact_store.read_fact_store(spark, table).inputFiles()) < files
    assert _rows(spark, table) == before and fact_store.newest_marks(spark, table) == marks
    assert len(fact_store.history(spark, table).done) == 1 and not fact_store.compact(spark, table)
    assert not load.run_load(spark, _events(spark, DAY), _job(spark), table).loaded
    assert len(fact_store.replaced_folders(spark, table)) == 4


def test_loads_can_be_rerun_after_compaction(spark, table):
    """An older load and the newest one are replaced, then everything is merged once more."""
    tracking, job, before = _events(spark, DAY), _job(spark), _rows(spark, table)
    fact_store.compact(spark, table)
    more = _events(spark, [*DAY, ("m", "2024-01-01 10:12:00", 1, "click", 7)])
    load.rerun_window(spark, more, job, table, hi=ENDS[1])
    assert len(_rows(spark, table)) == len(before) and _rows(spark, table) != before
    load.rerun_window(spark, tracking, job, table, hi=ENDS[1])
    load.rerun_window(spark, tracking, job, table)
    assert _rows(spark, table) == before
    assert fact_store.compact(spark, table, everything=True) and _rows(spark, table) == before


def test_a_stop_midway_leaves_the_table_whole(spark, table, monkeypatch):
    before = _rows(spark, table)
    for step in ("load_times", "finish"):  # after the rows are written, and before the switch
        with monkeypatch.context() as m:
            m.setattr(fact_store, step, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                fact_store.compact(spark, table)
        assert _rows(spark, table) == before
    assert fact_store.compact(spark, table) and _rows(spark, table) == before


def test_a_load_during_compaction_is_not_lost(spark, table, monkeypatch):
    later, times = _events(spark, [*DAY, ("n", "2024-01-01 13:00:00", 1, "click", 1)]), fact_store.load_times

    def meanwhile(*args):
        load.run_load(spark, later, _job(spark), table)
        return times(*args)

    monkeypatch.setattr(fact_store, "load_times", meanwhile)
    with pytest.raises(RuntimeError, match="changed while it was compacted"):
        fact_store.compact(spark, table)
    assert any("2024-01-01 13:00:00" in repr(r) for r in _rows(spark, table))


def test_unfinished_windows_outlive_compaction(spark, table):
    fact_store.start(spark, table, "again", ENDS[0], ENDS[1])
    fact_store.compact(spark, table)
    assert load.run_load(spark, _events(spark, DAY), _job(spark), table).redone


def test_polling_compacts_by_itself(spark, tmp_path):
    root, tops = str(tmp_path / "facts"), iter([*ENDS[:3], dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)])
    load.poll_until_current(spark, _events(spark, DAY), _job(spark), root, sleep=lambda s: None, latest=lambda: next(tops), compact_after=2)
    assert len(fact_store.history(spark, root).done) <= 2
    assert fact_store.read_fact_store(spark, root).selectExpr("sum(clicks)").first()[0] == 4
