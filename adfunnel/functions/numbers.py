"""Numeric conversions that never fail on junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed string of ASCII digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def to_double(c: Column | str) -> Column:
    """Cast to double; text that is no number gives null, null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(T.DoubleType())


def strict_integer(c: Column | str, data_type: T.DataType) -> Column:
    """Parse text as an integer of ``data_type`` when, trimmed of blanks, it is an
    optionally signed digit string within the type's range; else null.

    Decimals such as '4.0', words and empty text give null, and so does a
    value that overflows the type.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(data_type))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half up (away from zero), as the fact table stores mean bids.

    Spark rounds a double through its shortest decimal form, so a mean of
    41/40 gives 1.03. A mean of whole bids over ``n`` events is a tie only
    when it is exactly k/200, whose double prints as that decimal, so the
    result equals rounding the exact fraction.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places)
