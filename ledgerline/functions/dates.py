"""Calendar look-back windows.

Windows are calendar months, never day counts: each starts on the first day of
a month some months before the cut-off's month and ends at the cut-off, both
ends inclusive.  The offsets below are the months back from the cut-off's own
month for each named window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Months back from the cut-off's month at which each window starts.
#: lm: last month, l60: two months, lq (also l90): quarter, ls: semester,
#: ly: year, h: history of three years (24 months before the year start).
WINDOW_MONTHS_BACK: dict[str, int] = {
    "lm": 0,
    "l30": 0,
    "l60": 1,
    "lq": 2,
    "l90": 2,
    "ls": 5,
    "ly": 11,
    "h": 35,
}

#: The six distinct window starts, in the order they are reported.
LOOKBACK_NAMES: tuple[str, ...] = ("lm", "l60", "lq", "ls", "ly", "h")


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or ISO text ``YYYY-MM-DD``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_day(text: str) -> dt.date:
    """Parse a ``yyyyMMdd`` day; anything else is an error, never an empty result."""
    if not isinstance(text, str) or len(text) != 8 or not text.isdigit():
        raise ValueError(f"day must be yyyyMMdd text, got {text!r}")
    return dt.datetime.strptime(text, "%Y%m%d").date()


def month_start(day: dt.date, months_back: int = 0) -> dt.date:
    """First day of the month ``months_back`` months before the month of ``day``."""
    index = day.year * 12 + (day.month - 1) - months_back
    return dt.date(index // 12, index % 12 + 1, 1)


def month_end(day: dt.date) -> dt.date:
    """Last day of the month of ``day``."""
    return month_start(day, -1) - dt.timedelta(days=1)


def month_ends(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every month end from the month of ``first`` to the month of ``last``."""
    first, last = as_date(first), as_date(last)
    out, current = [], month_end(first)
    while current <= last:
        out.append(current)
        current = month_end(current + dt.timedelta(days=1))
    return out


def window_bounds(cutoff: dt.date | str, names: Iterable[str]) -> dict[str, tuple[dt.date, dt.date]]:
    """Inclusive ``(start, end)`` of each named window ending at ``cutoff``."""
    cutoff = as_date(cutoff)
    return {n: (month_start(cutoff, WINDOW_MONTHS_BACK[n]), cutoff) for n in names}


def lookback_start(cutoff: Column, name: str) -> Column:
    """Column form: first day of the window ``name`` for a cut-off date column."""
    return F.trunc(F.add_months(cutoff, -WINDOW_MONTHS_BACK[name]), "MM")


def lookback_starts(cutoff: Column) -> list[Column]:
    """The six window starts of a cut-off date column, named lm, l60, lq, ls, ly and h."""
    return [lookback_start(cutoff, n).alias(n) for n in LOOKBACK_NAMES]


def wall_clock(moment: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a local wall-clock time.

    Built from ISO text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(moment, dt.datetime):
        text = moment.isoformat(sep=" ")
    elif isinstance(moment, dt.date):
        text = f"{moment.isoformat()} 00:00:00"
    else:
        text = str(moment)
    return F.lit(text).cast("timestamp_ntz")
