"""Timestamp text in and out.

Kickoff times land as ISO-like text in a few shapes; times are stored as
``timestamp_ntz`` holding UTC, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted kickoff layouts, all UTC: "2025-09-21T17:00:00Z",
# "2025-09-21 17:00:00" and "2025-09-21T17:00:00+00:00".
KICKOFF_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(Z|\+00:00)| \d{2}:\d{2}:\d{2})$"

# Export layout of creation times: microseconds and an explicit UTC offset.
ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def parse_kickoff(text: Column | str) -> Column:
    """Kickoff text to ``timestamp_ntz``; other text, empty or NULL gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    # The first 19 characters are the wall-clock time in every accepted
    # layout; an impossible date such as month 13 still gives NULL.
    return F.when(t.rlike(KICKOFF_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def iso_utc(ts: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` as ISO text with microseconds and '+00:00'."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, ISO_UTC_MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1e6)


def utc_instant(ts: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` as a ``timestamp`` instant, exactly, whatever the session zone.

    Watermarks need instants; a plain cast would read the wall clock in the
    session time zone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, t))
