"""Event-time text handling.

Raw times are local clock readings written as ``yyyy-MM-dd HH:mm:ss``, often
with a fraction and sometimes a zone offset after it. The fraction and
anything after it are cut, not rounded; what is left must be exactly the
pattern and a real calendar time, else the event has no time. Times are read
as UTC, so the session time zone must be UTC (see ``adfunnel.session``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.schemas import TIME_PATTERN

# Exact shape of a usable time text once the fraction is cut.
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_fraction(ts: Column | str) -> Column:
    """The text before the first '.'; text without one is unchanged, null stays null."""
    return F.substring_index(_col(ts), ".", 1)


def parse_event_time(ts: Column | str) -> Column:
    """Timestamp of a raw time text, or null for junk and near misses.

    The shape check rejects a leading blank, an ISO 'T', day-first or
    date-only text before the parser sees it; ``try_to_timestamp`` then
    rejects impossible dates and hours instead of failing the job.
    """
    cut = strip_fraction(ts)
    return F.when(cut.rlike(_TIME_SHAPE), F.try_to_timestamp(cut, F.lit(TIME_PATTERN)))


def event_date(t: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(t))


def event_hour(t: Column | str) -> Column:
    """Hour of day, 0 to 23: a one-hour tumbling bucket."""
    return F.hour(_col(t))


def format_time(t: Column | str) -> Column:
    """Render a timestamp in the raw text form, whole seconds, no zone."""
    return F.date_format(_col(t), TIME_PATTERN)


def hour_start_text(dates: Column | str, hours: Column | str) -> Column:
    """Start of an hour given as a date and an hour of day, as ``yyyy-MM-dd HH:00:00``."""
    return F.concat(
        F.date_format(_col(dates), "yyyy-MM-dd"), F.lit(" "), F.lpad(_col(hours).cast("string"), 2, "0"), F.lit(":00:00")
    )


def hour_start(dates: Column | str, hours: Column | str) -> Column:
    """Start of an hour given as a date and an hour of day, as a timestamp."""
    return F.timestamp_seconds(F.unix_timestamp(F.to_timestamp(_col(dates))) + _col(hours) * 3600)


def to_text(mark: _dt.datetime) -> str:
    """A mark as raw time text, whole seconds."""
    return mark.strftime("%Y-%m-%d %H:%M:%S")


def text_after(ts: Column | str, lo: _dt.datetime | None) -> Column:
    """A filter on the raw text that keeps every row whose event time is after ``lo``.

    Valid time texts sort in time order, so ``ts > text(lo)`` is a superset of
    ``event_time > lo``. Unlike a test on the parsed value, it reaches the
    Parquet scan as a pushed filter and prunes row groups by their statistics.
    """
    if lo is None:
        return F.lit(True)
    return _col(ts) > F.lit(to_text(lo))


def text_not_after(ts: Column | str, hi: _dt.datetime | None) -> Column:
    """A pushable superset filter for ``event_time <= hi``.

    A fraction makes the text longer than its second, so the bound is the
    text of the next second, exclusive.
    """
    if hi is None:
        return F.lit(True)
    return _col(ts) < F.lit(to_text(hi + _dt.timedelta(seconds=1)))


def ts_lit(mark: _dt.datetime | str) -> Column:
    """A timestamp literal for a naive UTC mark.

    The mark is passed as text and cast in the session zone (UTC), so the
    Python process's own zone never shifts it.
    """
    text = mark if isinstance(mark, str) else to_text(mark)
    return F.lit(text).cast("timestamp")


def from_text(text: str | None) -> _dt.datetime | None:
    """A naive UTC mark from its whole-second text."""
    return None if text is None else _dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
