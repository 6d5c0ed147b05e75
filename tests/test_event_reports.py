"""Visitor sessions, billing and publisher anomalies on hand-worked rows."""

import datetime as dt

from adfunnel.operators.anomalies import publisher_hourly_anomalies
from adfunnel.operators.billing import company_billing_statement
from adfunnel.operators.sessions import visitor_sessions
from adfunnel.schemas import FACT_SCHEMA, TRACKING_SCHEMA


def _raw(spark, rows):
    """Raw events made up for the test, from (create_time, uid, ts, custom_track, bid)."""
    full = []
    for ct, uid, ts, track, bid in rows:
        d = dict.fromkeys(TRACKING_SCHEMA.names)
        d.update(create_time=ct, uid=uid, ts=ts, custom_track=track, job_id=1, bid=bid)
        full.append(tuple(d[n] for n in TRACKING_SCHEMA.names))
    return spark.createDataFrame(full, TRACKING_SCHEMA)


def test_sessions_cross_hours_and_midnight_and_end_after_a_pause(spark):
    rows = [
        ("a", "v", "2024-01-01 23:40:00", "click", 1),
        ("c", "v", "2024-01-01 23:59:59", "click", 1),
        ("b", "v", "2024-01-01 23:59:59", "conversion", 1),
        ("d", "v", "2024-01-02 00:29:59.9", "unqualified", 1),  # exactly 30 minutes later
        ("d", "v", "2024-01-02 00:29:59.9", "unqualified", 1),  # landed twice
        ("e", "v", "2024-01-02 00:30:00", "click", 1),
        ("f", "v", "2024-01-02 01:00:01", "click", 1),  # a second too late
        ("g", "V", "2024-01-02 00:30:00", "qualified", 1),
        ("h", "", "2024-01-02 00:30:00", "click", 1),
        ("i", None, "2024-01-02 00:30:00", "click", 1),
        ("j", "v", "junk", "click", 1),
    ]
    got = {(r.uid, r.session_start.isoformat(" ")): r for r in visitor_sessions(_raw(spark, rows)).selectExpr("* except (session_start)", "session_start").collect()}
    found = sorted((r.uid, r.events, r.sequence, r.clicks_to_application) for r in got.values())
    assert found == [
        ("V", 1, ["qualified"], 0),
        ("v", 1, ["click"], None),
        ("v", 5, ["click", "conversion", "click", "unqualified", "click"], 2),
    ]
    assert visitor_sessions(_raw(spark, [])).count() == 0


def test_clicks_are_billed_to_the_owner_of_the_moment(spark):
    rows = [
        ("a", None, "2024-01-10 00:00:00", "click", 2),
        ("a", None, "2024-01-10 00:00:00", "click", 2),
        ("b", None, "2024-01-20 00:00:00", "click", None),
        ("c", None, "2024-01-25 00:00:00", "click", 5),
        ("d", None, "2023-12-31 23:59:59", "click", 1),
        ("e", None, "2024-01-10 00:00:00", "conversion", 9),
    ]
    owners = spark.createDataFrame([(1, 7, "2024-01-01", "2024-01-20"), (1, None, "2024-01-20", None), (1, 8, "2024-01-20", "2024-01-25")], "job_id long, company_id int, f string, t string")
    owners = owners.selectExpr("job_id", "company_id", "cast(f as timestamp) valid_from", "cast(t as timestamp) valid_to")
    got = company_billing_statement(_raw(spark, rows), owners).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (dt.date(2023, 12, 1), None, 1, 1, 1.0),
        (dt.date(2024, 1, 1), 7, 1, 1, 2.0),
        (dt.date(2024, 1, 1), 8, 1, 1, None),
        (dt.date(2024, 1, 1), None, 1, 1, 5.0),
    ], key=repr)


def test_anomalies_include_outages_but_not_steady_or_new_publishers(spark):
    def fact(publisher, day, clicks, spend):
        d = dict.fromkeys(FACT_SCHEMA.names)
        d.update(job_id=1, dates=dt.date(2024, 1, day), hours=5, publisher_id=publisher, clicks=clicks, spend_hour=spend, conversion=0, qualified_application=0, disqualified_application=0, sources="x", updated_at=dt.datetime(2024, 2, 1))
        return tuple(d[n] for n in FACT_SCHEMA.names)

    # Made-up facts: steady, silent on the last day, new on the second, and one without a publisher that leaps.
    rows = [fact(1, day, 10, 0.1) for day in range(1, 9)]
    rows += [fact(2, day, 10, None) for day in range(1, 8)]
    rows += [fact(3, day, 10 ** day, 1.0) for day in range(2, 9)]
    rows += [fact(None, day, 9 + day % 2, 1.0) for day in range(1, 8)] + [fact(None, 8, 50, 1.0)]
    got = publisher_hourly_anomalies(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert sorted((r.publisher_id or 0, r.measure, r.value, r.direction) for r in got) == [(0, "clicks", 50.0, "high"), (2, "clicks", 0.0, "low")]
    assert publisher_hourly_anomalies(spark.createDataFrame([], FACT_SCHEMA)).count() == 0
