"""Date and time helpers for plant timestamps.

Plant timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert
through the session time zone and shift values around daylight-saving transitions, so they are avoided here.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
SECONDS_PER_HOUR = 3600

# Default planning horizon for weekly jobs.
HORIZON_START = date(2025, 1, 6)
HORIZON_WEEKS = 26
# Default as-of date of the export tables.
EXPORT_DAY = date(2025, 3, 3)

_RUN_ID_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\z"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)")


def period_start(timestamp: Column, hours: int, first_hour: int = 0) -> Column:
    """Return the start of the tumbling window of length ``hours`` that contains the timestamp, such as its shift."""
    origin = timestamp_ntz_lit(EPOCH.replace(hour=first_hour))
    period_index = F.floor(
        seconds_between(origin, timestamp) / (hours * SECONDS_PER_HOUR)
    )
    return origin + F.make_dt_interval(hours=F.lit(hours)) * period_index


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def week_number(timestamp: Column, start_date: date) -> Column:
    """Return the zero-based week index relative to ``start_date``; negative for earlier timestamps."""
    return F.floor(F.datediff(timestamp.cast("date"), F.lit(start_date)) / 7).cast(
        "int"
    )


def format_run_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, followed by fractional seconds if present."""
    return F.translate(timestamp.cast("string"), " -:", "_")


def run_id(timestamp: Column) -> Column:
    """Format a timestamp as a planning run id (``yyyyMMdd_HHmmss``)."""
    return F.substring_index(format_run_timestamp(timestamp), ".", 1)


def parse_run_id(value: Column) -> Column:
    """Parse a run id into a timestamp, returning null if it is invalid."""
    return F.when(
        value.rlike(_RUN_ID_PATTERN),
        F.regexp_replace(value, _RUN_ID_PATTERN, "$1-$2-$3 $4:$5:$6"),
    ).try_cast("timestamp_ntz")
