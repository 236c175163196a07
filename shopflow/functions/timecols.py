"""Column expressions for timestamps, durations and exact rounded means.

Timestamps carry no zone (``timestamp_ntz``), so durations are plain microsecond counts and do
not depend on the session time zone.  Sums of durations are kept as ``decimal(38,0)``: a 64-bit
sum of microseconds overflows after some tens of millions of multi-day durations in one group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def ts_literal(value: _dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def epoch_us(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), _col(ts))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds; NULL if either side is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def add_micros(ts: Column | str, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def big_sum(values: Column) -> Column:
    """Exact sum of integer values as ``decimal(38,0)``."""
    return F.sum(values.cast("decimal(38,0)"))


def mean_half_away(total: str, count: str) -> Column:
    """Column ``total`` divided by column ``count``, rounded to an integer with halves away
    from zero; NULL when the count is 0 or the total is NULL.

    ``total`` holds an exact integer sum and ``count`` a row count.  Integer division keeps the
    result exact however large the group is, where a decimal or double quotient would round
    before the final rounding.
    """
    t = f"cast({total} as decimal(38,0))"
    return F.expr(
        f"case when {count} > 0 then cast(case when {t} >= 0 "
        f"then (2 * {t} + {count}) div (2 * {count}) "
        f"else -((-2 * {t} + {count}) div (2 * {count})) end as bigint) end"
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
