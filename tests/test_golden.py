"""A hand-built load whose expected fact rows were worked out by hand."""

import datetime as dt

import pytest

from adfunnel.operators import marks
from adfunnel.plans.funnel import load_facts
from tests.compare import assert_same_rows, spark_rows

# Made-up events for the test: ts, job_id, custom_track, bid (as text), campaign, group, publisher.
EVENTS = [
    ("2024-01-01 10:00:00", 1, "click", "1", 1, 10, 1),
    ("2024-01-01 10:15:00.750", 1, "click", "2", 1, 10, 1),
    ("2024-01-01 10:30:00", 1, "click", "2", 1, 10, 1),
    ("2024-01-01 10:59:59.999", 1, "click", None, 1, 10, 1),
    ("2024-01-01 10:20:00", 1, "conversion", "7", 1, 10, 1),
    ("2024-01-01 10:21:00", 1, "qualified", "7", 1, 10, 1),
    ("2024-01-01 10:22:00", 1, "unqualified", "7", 1, 10, 1),
    ("2024-01-01 10:23:00", 1, "unqualified", "7", 1, 10, 1),
    ("2024-01-01 11:00:00", 1, "conversion", "5", 1, 10, 1),
    ("2024-01-01 10:05:00", 2, "click", "3", 1, None, 1),
    ("2024-01-01 10:06:00", 2, "conversion", "3", 1, None, 1),
    ("2024-01-01 12:00:00", 2, "click", "x", 1, 10, 1),
    ("2024-01-02 00:00:00", 3, "click", "0", 4, 34, 2),
    ("2024-01-01 09:00:00.900", 1, "click", "4", 1, 10, 1),
    ("2024-01-01 08:00:00", 1, "click", "4", 1, 10, 1),
    (None, 1, "click", "4", 1, 10, 1),
    ("2024-01-01 junk", 1, "click", "4", 1, 10, 1),
    ("2024-01-01 13:00:00", 1, "Click", "4", 1, 10, 1),
    ("2024-01-02 00:30:00.5", None, "click", "4", 1, 10, 1),
]
SCHEMA = "ts string, job_id bigint, custom_track string, bid string, campaign_id int, group_id int, publisher_id int"
MARK = "2024-01-02 00:30:00.000000"

EXPECTED = [
    (1, "2024-01-01", 10, 2, 1, 1, 100, 10, 1, 1, 1.67, 4, 5.0, "Cassandra", MARK),
    (1, "2024-01-01", 11, 0, 0, 1, 100, 10, 1, 1, None, 0, None, "Cassandra", MARK),
    (2, "2024-01-01", 10, 0, 0, 0, 200, None, 1, 1, 3.0, 1, 3.0, "Cassandra", MARK),
    (2, "2024-01-01", 10, 0, 0, 1, 200, None, 1, 1, None, 0, None, "Cassandra", MARK),
    (2, "2024-01-01", 12, 0, 0, 0, 200, 10, 1, 1, None, 1, None, "Cassandra", MARK),
    (3, "2024-01-02", 0, 0, 0, 0, None, 34, 4, 2, 0.0, 1, 0.0, "Cassandra", MARK),
]


@pytest.fixture()
def tables(spark):
    tracking = spark.createDataFrame(EVENTS, SCHEMA)
    job = spark.createDataFrame([(1, 100), (2, 200)], "id bigint, company_id int")
    return tracking, job


def test_source_mark_cuts_the_fraction_and_ignores_junk(tables):
    tracking, _ = tables
    assert marks.fetch_source_mark(tracking) == dt.datetime(2024, 1, 2, 0, 30, 0)


def test_golden_load(tables):
    tracking, job = tables
    lo = dt.datetime(2024, 1, 1, 9, 0, 0)
    hi = marks.fetch_source_mark(tracking)
    assert_same_rows(spark_rows(load_facts(tracking, job, lo, hi)), EXPECTED)


def test_golden_load_with_null_keys_merged(tables):
    tracking, job = tables
    lo = dt.datetime(2024, 1, 1, 9, 0, 0)
    rows = spark_rows(load_facts(tracking, job, lo, marks.fetch_source_mark(tracking), merge_null_keys=True))
    merged = (2, "2024-01-01", 10, 0, 0, 1, 200, None, 1, 1, 3.0, 1, 3.0, "Cassandra", MARK)
    assert_same_rows(rows, [r for r in EXPECTED if not (r[0] == 2 and r[2] == 10)] + [merged])


def test_duplicate_job_rows_multiply_fact_rows(spark, tables):
    tracking, _ = tables
    job = spark.createDataFrame([(1, 100), (1, 101), (2, 200)], "id bigint, company_id int")
    lo = dt.datetime(2024, 1, 1, 9, 0, 0)
    rows = spark_rows(load_facts(tracking, job, lo, marks.fetch_source_mark(tracking)))
    assert len(rows) == len(EXPECTED) + 2
    assert {r[6] for r in rows if r[0] == 1} == {100, 101}


def test_upper_bound_is_inclusive_in_whole_seconds(tables):
    tracking, job = tables
    lo = dt.datetime(2024, 1, 1, 9, 0, 0)
    rows = spark_rows(load_facts(tracking, job, lo, dt.datetime(2024, 1, 1, 10, 59, 59)))
    grain = [r for r in rows if r[0] == 1 and r[2] == 10][0]
    assert grain[11] == 4  # the 10:59:59.999 click is inside the bound
