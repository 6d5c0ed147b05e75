"""Column expressions: every function takes and returns a Column and stays
inside Spark's generated code (no Python UDF)."""

from adfunnel.functions.numbers import round_half_up, strict_integer, to_double
from adfunnel.functions.times import (
    event_date,
    event_hour,
    format_time,
    parse_event_time,
    strip_fraction,
)

__all__ = [
    "event_date",
    "event_hour",
    "format_time",
    "parse_event_time",
    "round_half_up",
    "strict_integer",
    "strip_fraction",
    "to_double",
]


def evaluate_once(df, expr, name: str):
    """Add ``expr`` as column ``name``, computed once per row.

    The optimizer copies a projected expression into every filter and
    column that reads it. For a parser that has no generated code, such as
    ``from_json`` or ``from_csv``, that means parsing the same text many
    times. Producing the value through a generator stops the copying.
    """
    from pyspark.sql import functions as F

    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
