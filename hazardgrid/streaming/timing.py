"""Detection of late-arriving rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardgrid.functions import clock

REPORTING_DEADLINE_SECONDS = 7 * clock.DAY


def is_late(event_time_col: str) -> Column:
    """Return whether a row was received after the reporting deadline for its event time."""
    return F.expr(
        f"received_at > {event_time_col} + {clock.interval_sql(REPORTING_DEADLINE_SECONDS)}"
    )
