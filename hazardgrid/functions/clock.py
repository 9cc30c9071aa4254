"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval_sql(seconds: float) -> str:
    """Return a SQL interval literal with microsecond precision."""
    return f"INTERVAL '{seconds:.6f}' SECOND"


def epoch_second(timestamp: str) -> Column:
    """Return the whole seconds since 1970-01-01 in the same wall-clock time."""
    return F.expr(f"bigint({timestamp} - {_EPOCH})")


def from_epoch_second(epoch_seconds: str) -> Column:
    """Convert an ``epoch_second`` value back to a timestamp."""
    return F.expr(f"{_EPOCH} + CAST({epoch_seconds} AS INTERVAL SECOND)")


def period_index(timestamp: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return F.expr(f"floor(bigint({timestamp} - {_EPOCH}) / {period_seconds})")


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return F.expr(f"(({end} - {start}) DIV {interval_sql(1e-6)}) / 1e6")


def to_date(timestamp: str) -> Column:
    """Extract the date from a timestamp."""
    return F.expr(f"date({timestamp})")


def month_starts(start_date: str, end_date: str) -> Column:
    """Return the first day of each month that overlaps the date range."""
    return F.expr(
        f"sequence(trunc({start_date}, 'month'), {end_date}, INTERVAL 1 MONTH)"
    )
