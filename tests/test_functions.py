"""Column functions: time parsing, integer parsing, rounding and event ids."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.ids import canonical_uuid, is_valid_uuid, uuid_time, uuid_v1
from adfunnel.functions.numbers import round_half_up, strict_integer
from adfunnel.functions.times import parse_event_time, strip_fraction, text_after, text_not_after

TIMES = [
    ("2024-03-05 10:00:00", dt.datetime(2024, 3, 5, 10)),
    ("2024-03-05 10:59:59.999", dt.datetime(2024, 3, 5, 10, 59, 59)),
    ("2024-03-05 10:00:00.123+07:00", dt.datetime(2024, 3, 5, 10)),
    ("2031-01-01 00:00:00", dt.datetime(2031, 1, 1)),
    ("2024-02-30 10:00:00", None),
    (" 2024-03-05 10:00:00", None),
    ("2024-03-05T10:00:00", None),
    ("05/03/2024 10:00:00", None),
    ("2024-03-05", None),
    ("2024-03-05 25:00:00", None),
    ("2024-03-05 10:00:00+07:00", None),
    ("junk", None),
    ("NaN", None),
    ("", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "ts string")
    got = [r[0] for r in df.select(F.date_format(parse_event_time("ts"), "yyyy-MM-dd HH:mm:ss")).collect()]
    want = [w.strftime("%Y-%m-%d %H:%M:%S") if w else None for _, w in TIMES]
    assert got == want


def test_strip_fraction(spark):
    df = spark.createDataFrame([("2024-03-05 10:59:59.999",), ("a.b.c",), ("nodot",), (None,)], "ts string")
    assert [r[0] for r in df.select(strip_fraction("ts")).collect()] == ["2024-03-05 10:59:59", "a", "nodot", None]


def test_text_bounds_are_supersets_of_the_exact_window(spark):
    lo, hi = dt.datetime(2024, 3, 5, 10), dt.datetime(2024, 3, 5, 11)
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "ts string")
    rows = df.select("ts", parse_event_time("ts").alias("t"), (text_after("ts", lo) & text_not_after("ts", hi)).alias("b"))
    for r in rows.collect():
        if r.t is not None and lo < r.t <= hi:
            assert r.b


@pytest.mark.parametrize(
    "text,kind,want",
    [("5", T.IntegerType(), 5), (" 5 ", T.IntegerType(), 5), ("+7", T.IntegerType(), 7), ("-1", T.IntegerType(), -1),
     ("4.0", T.IntegerType(), None), ("three", T.IntegerType(), None), ("n/a", T.IntegerType(), None),
     ("", T.IntegerType(), None), ("2147483648", T.IntegerType(), None), ("2147483648", T.LongType(), 2147483648),
     ("9000278916", T.LongType(), 9000278916), (None, T.IntegerType(), None), ("1e2", T.IntegerType(), None)],
)
def test_strict_integer(spark, text, kind, want):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(strict_integer("v", kind)).first()[0] == want


def test_round_half_up_on_exact_fractions(spark):
    # Means of whole bids that are exact ties at the third decimal.
    cases = [(41, 40, 1.03), (1, 8, 0.13), (5, 3, 1.67), (3, 8, 0.38), (0, 5, 0.0), (201, 200, 1.01)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r[0] for r in df.select(round_half_up(F.col("s") / F.col("n"), 2)).collect()]
    assert got == [w for _, _, w in cases]


IDS = [
    "868b6680-a88c-11ee-8000-000000000005",
    "868B6680-A88C-11EE-8000-000000000005",
    "{868b6680-a88c-11ee-8000-000000000005}",
    "urn:uuid:868b6680-a88c-11ee-8000-000000000005",
    "868b6680a88c11ee8000000000000005",
]


def test_canonical_ids_agree(spark):
    df = spark.createDataFrame([(i,) for i in IDS + ["not-a-uuid", "868b6680a88c11ee80000000000000", None]], "raw string")
    rows = df.select(canonical_uuid("raw"), is_valid_uuid("raw")).collect()
    assert {r[0] for r in rows[: len(IDS)]} == {IDS[0]}
    assert [r[1] for r in rows] == [True] * len(IDS) + [False, False, False]


def test_uuid_time_matches_the_uuid_module(spark):
    u = uuid.UUID(IDS[0])
    want = dt.datetime(1582, 10, 15) + dt.timedelta(microseconds=u.time // 10)
    df = spark.createDataFrame([(IDS[0],)], "id string")
    got = df.select(F.date_format(uuid_time("id"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert got == want.strftime("%Y-%m-%d %H:%M:%S.%f")


def test_uuid_v1_carries_the_time_exactly(spark):
    # Made-up keys and times for the test.
    rows = [(f"key-{i}", f"2024-03-0{1 + i % 9} 1{i % 10}:00:0{i % 10}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, ts string").withColumn("t", parse_event_time("ts"))
    out = df.select("k", "ts", uuid_v1("t", "k").alias("u")).collect()
    for r in out:
        u = uuid.UUID(r.u)
        assert str(u) == r.u and u.version == 1 and u.variant == uuid.RFC_4122
        t = dt.datetime(1582, 10, 15) + dt.timedelta(microseconds=u.time // 10)
        assert t.strftime("%Y-%m-%d %H:%M:%S") == r.ts and u.time % 10 == 0
    assert len({r.u for r in out}) == len(out)
    again = df.select(uuid_v1("t", "k")).collect()
    assert [r[0] for r in again] == [r.u for r in out]


def test_generate_events_domains_and_mix(spark):
    from adfunnel.operators import clean
    from adfunnel.sources import synthetic

    n = 20_000
    g = synthetic.generate_events(spark, n, seed=7, partitions=4)
    assert g.count() == n and g.select("create_time").distinct().count() == n
    r = g.agg(F.min("job_id"), F.max("job_id"), F.min("bid"), F.max("bid"), F.min("publisher_id"), F.max("publisher_id")).first()
    assert tuple(r) == (1, 240, 0, 7, 1, 38)
    assert {x[0] for x in g.select("campaign_id").distinct().collect()} == set(synthetic.CAMPAIGN_IDS)
    assert {x[0] for x in g.select("group_id").distinct().collect()} == set(synthetic.GROUP_IDS)
    share = g.where("custom_track = 'click'").count() / n
    assert 0.68 < share < 0.72
    assert clean.valid_events(g).count() == n
    assert sorted(map(tuple, g.limit(50).collect())) == sorted(map(tuple, synthetic.generate_events(spark, n, seed=7, partitions=4).limit(50).collect()))
