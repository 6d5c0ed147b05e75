"""Event ids: version-1 UUIDs.

A version-1 UUID carries a 60-bit time field, the number of 100-nanosecond
intervals since 1582-10-15 00:00:00 UTC, split as time_low (8 hex digits),
time_mid (4) and time_hi (3, after the version digit '1').
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-nanosecond intervals between 1582-10-15 and 1970-01-01.
UUID_EPOCH_OFFSET = 122192928000000000

_HEX32 = r"^[0-9a-fA-F]{32}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hyphenate(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


# Canonical form: lower-case hex digits grouped 8-4-4-4-12.
_CANONICAL = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def uuid_digits(raw: Column | str) -> Column:
    """The id's digits after removing every 'urn:' and 'uuid:', outer braces and all hyphens."""
    s = F.replace(F.replace(_col(raw), F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    s = F.regexp_replace(s, r"^\{(.*)\}$", "$1")
    return F.translate(s, "-", "")


def is_valid_uuid(raw: Column | str) -> Column:
    """True when the id is 32 hex digits once prefixes, braces and hyphens are removed; false for null."""
    r = _col(raw)
    return F.coalesce(r.rlike(_CANONICAL) | uuid_digits(r).rlike(_HEX32), F.lit(False))


def canonical_uuid(raw: Column | str) -> Column:
    """Lower-case 8-4-4-4-12 form of a valid id; null when it is not valid.

    Upper case, braces, a ``urn:uuid:`` prefix and missing hyphens all give the
    same canonical id.
    """
    r = _col(raw)
    digits = uuid_digits(r)
    # Ids already in canonical form, the usual case, skip the rewriting.
    return F.when(r.rlike(_CANONICAL), r).when(digits.rlike(_HEX32), _hyphenate(F.lower(digits)))


def uuid_time_hex(canonical: Column | str) -> Column:
    """The time field of a canonical version-1 UUID as 15 lower-case hex digits.

    Fixed width, so text order is time order: comparing it with a literal
    needs no numeric conversion and stays in generated code.
    """
    c = _col(canonical)
    return F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))


def landed_after_hex(mark: _dt.datetime) -> str:
    """The largest time-field text whose microsecond cut is not after ``mark`` (UTC)."""
    micros = (mark - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)
    return format(micros * 10 + 9 + UUID_EPOCH_OFFSET, "015x")


def uuid_time_field(canonical: Column | str) -> Column:
    """The 60-bit time field of a canonical version-1 UUID, as a long."""
    return F.conv(uuid_time_hex(canonical), 16, 10).cast("bigint")


def uuid_time(canonical: Column | str) -> Column:
    """Timestamp in a canonical version-1 UUID, cut to microseconds."""
    ticks = uuid_time_field(canonical) - F.lit(UUID_EPOCH_OFFSET)
    # Division gives a double, which is exact only for multiples of ten.
    return F.timestamp_micros(F.round((ticks - F.pmod(ticks, F.lit(10))) / F.lit(10)).cast("bigint"))


def uuid_v1(t: Column | str, key: Column | str) -> Column:
    """A version-1 UUID whose time field is the timestamp ``t`` exactly.

    The 14 clock-sequence bits and 48 node bits come from a 64-bit hash of
    ``key``, so equal keys give equal ids and distinct keys with the same
    time collide only when their hashes agree in 62 bits.
    """
    field = F.unix_micros(_col(t)) * F.lit(10) + F.lit(UUID_EPOCH_OFFSET)
    hex15 = F.lpad(F.lower(F.hex(field)), 15, "0")
    h = F.xxhash64(_col(key))
    clock = F.shiftright(h, 48).bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    node = h.bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    return F.concat_ws(
        "-",
        F.substring(hex15, 8, 8),
        F.substring(hex15, 4, 4),
        F.concat(F.lit("1"), F.substring(hex15, 1, 3)),
        F.lpad(F.lower(F.hex(clock)), 4, "0"),
        F.lpad(F.lower(F.hex(node)), 12, "0"),
    )
