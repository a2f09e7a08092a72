"""Column expressions for the game's time grid: 2-hour league slots, monthly X periods and board ids.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation. Timestamps are
``timestamp_ntz`` holding UTC wall time; the session time zone is pinned to UTC by :func:`rankstats.session.configure`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 2 * 3600
# The first slot of the league history and the first stored X month; backfill plans start here.
LEAGUE_ORIGIN = dt.datetime(2018, 1, 1, 0, 0)
X_ORIGIN = dt.datetime(2018, 5, 1, 0, 0)
# April and May 2018 form one X period, stored under May.
FIRST_X_PERIOD_START = dt.datetime(2018, 4, 1)

LEAGUE_ID_PATTERN = r"^[0-9]{8}[TP]\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def epoch_to_ntz(c: Column | str) -> Column:
    """Epoch seconds to UTC wall time."""
    return F.timestamp_seconds(col_of(c)).cast("timestamp_ntz")


def ntz_to_epoch(c: Column | str) -> Column:
    return F.unix_seconds(col_of(c).cast("timestamp"))


def slot_start(c: Column | str) -> Column:
    """Floor an instant to its 2-hour slot; slots start on even UTC hours, so a boundary starts the new slot."""
    secs = ntz_to_epoch(c)
    return epoch_to_ntz(secs - F.pmod(secs, F.lit(SLOT_SECONDS)))


def slot_label(c: Column | str) -> Column:
    """A slot start as ``yyMMddHH``."""
    return F.date_format(col_of(c), "yyMMddHH")


def add_hours(c: Column | str, hours: int) -> Column:
    return col_of(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def parse_slot_label(c: Column | str) -> Column:
    """``yyMMddHH`` to the slot start, or null unless it is a real date-time in 2000-2099 on an even hour."""
    s = col_of(c)
    digits = s.rlike(r"^[0-9]{8}$")
    hour = F.substring(s, 7, 2).cast("int")
    ts = F.try_make_timestamp_ntz(
        F.lit(2000) + F.substring(s, 1, 2).cast("int"),
        F.substring(s, 3, 2).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        hour,
        F.lit(0),
        F.lit(0),
    )
    return F.when(digits & (F.pmod(hour, F.lit(2)) == 0), ts)


def decode_league_id(c: Column | str) -> tuple[Column, Column]:
    """Split a board id such as ``19021912T`` into slot start and group type; both null when malformed."""
    s = col_of(c)
    valid = s.rlike(LEAGUE_ID_PATTERN)
    start = F.when(valid, parse_slot_label(F.substring(s, 1, 8)))
    group_type = F.when(start.isNotNull(), F.substring(s, 9, 1))
    return start, group_type


def league_id(start: Column | str, group_type: Column | str) -> Column:
    return F.concat(slot_label(start), col_of(group_type))


def month_start(c: Column | str) -> Column:
    return F.date_trunc("month", col_of(c)).cast("timestamp_ntz")


def add_months(c: Column | str, months: int | Column) -> Column:
    n = F.lit(months) if isinstance(months, int) else months
    return col_of(c) + F.make_ym_interval(F.lit(0), n)


def x_period_month(c: Column | str) -> Column:
    """The stored month of the X period holding an instant; April 2018 belongs to the May 2018 period."""
    m = month_start(c)
    return F.when(m == ntz(FIRST_X_PERIOD_START), ntz(X_ORIGIN)).otherwise(m)


def x_period_id(month: Column | str) -> Column:
    """``yyMMddTHH`` of the period's first day and of its end, joined by ``_``."""
    m = col_of(month)
    first = F.when(m == ntz(X_ORIGIN), ntz(FIRST_X_PERIOD_START)).otherwise(m)
    fmt = "yyMMdd'T'HH"
    return F.concat_ws("_", F.date_format(first, fmt), F.date_format(add_months(m, 1), fmt))


def format_time(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text, the export format."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss")
