"""Streams over tables stored as folders of part files, and odd ids and tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.ids import is_valid_uuid, uuid_time, uuid_v1
from adfunnel.operators.quality import tracking_column_profile
from adfunnel.schemas import TRACKING_SCHEMA


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each as three part files."""
    out = tmp_path_factory.mktemp("folders").as_posix()
    for name in ("tracking", "tracking_messages", "job"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_id_with_a_line_end_is_refused(spark):
    good = "6d8f7a10-d7a0-11ee-8000-000000000001"
    row = spark.range(1).select(is_valid_uuid(F.lit(good)), is_valid_uuid(F.lit(good + "\n")), is_valid_uuid(F.lit(good.replace("-", "") + "\n"))).first()
    assert tuple(row) == (True, False, False)


def test_id_time_is_cut_to_microseconds(spark):
    """Ids whose last digit of the time field is nine tenths of a microsecond."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    t = F.timestamp_micros(F.lit(int(start.timestamp()) * 10**6) + F.col("id") * 977)
    ids = spark.range(2000).select(t.alias("t"), uuid_v1(t, F.col("id")).alias("u"))
    later = F.concat(F.lpad(F.lower(F.hex(F.conv(F.substring("u", 1, 8), 16, 10).cast("long") + 9)), 8, "0"), F.substring("u", 9, 28))
    safe = ids.where(F.substring("u", 1, 7) != "fffffff")
    assert safe.where(uuid_time(later) != F.col("t")).count() == 0


def test_profile_of_an_empty_table(spark):
    rows = tracking_column_profile(spark.createDataFrame([], TRACKING_SCHEMA)).collect()
    assert len(rows) == 29 and all(tuple(r)[1:] == (0, 0, 0) for r in rows)
