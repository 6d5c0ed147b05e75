"""Physical plans: pushed filters, pruned columns, one shuffle, checked broadcast, no Python."""

import datetime as dt
import re

import pytest

from adfunnel.operators import facts
from adfunnel.plans import funnel
from tests.conftest import table_dirs


def plan_text(df, mode: str = "formatted") -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@pytest.fixture(scope="module")
def tables(data_root):
    return table_dirs(data_root, ["sf0.01"])[0]


def test_load_plan(spark, tables):
    text = plan_text(funnel.hourly_job_facts(spark, tables))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "BroadcastHashJoin" in text
    assert "GreaterThan(ts," in text and "LessThan(ts," in text
    assert "In(custom_track, [click,conversion,qualified,unqualified])" in text
    assert "ReadSchema: struct<bid:int,campaign_id:int,custom_track:string,group_id:int,job_id:bigint,publisher_id:int,ts:string>" in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_source_mark_scan_is_bounded_by_the_sink_mark(spark, tables):
    from adfunnel.functions.times import text_after
    from adfunnel.sources.tables import read_tracking

    df = read_tracking(spark, tables).where(text_after("ts", dt.datetime(2024, 3, 4, 7, 59, 59))).select("ts")
    text = plan_text(df)
    assert "GreaterThan(ts,2024-03-04 07:59:59)" in text and "ReadSchema: struct<ts:string>" in text


def test_load_over_date_partitioned_raw_prunes_folders(spark, tables, tmp_path):
    from adfunnel.operators import clean
    from adfunnel.plans import quality as qjobs
    from adfunnel.plans.funnel import load_facts
    from adfunnel.sources.tables import read_job, read_tracking
    from tests.compare import spark_rows

    path = str(tmp_path / "by_date")
    qjobs.write_raw_by_date(read_tracking(spark, tables), path)
    by_date = qjobs.read_raw_by_date(spark, path)
    lo, hi = dt.datetime(2024, 3, 10, 12, 0, 0), dt.datetime(2024, 3, 12, 6, 0, 0)
    text = plan_text(clean.valid_events(by_date, lo, hi))
    assert "PartitionFilters: [isnotnull(event_date" in text and "2024-03-10" in text
    job = read_job(spark, tables)
    a = spark_rows(load_facts(by_date, job, lo, hi))
    b = spark_rows(load_facts(read_tracking(spark, tables), job, lo, hi))
    assert sorted(a, key=repr) == sorted(b, key=repr) and a
