"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(moment: Column | str, period: timedelta) -> Column:
    """Return the time from the Unix epoch to ``moment`` in units of ``period``, rounded down."""
    epoch_micros = F.unix_micros(moment)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(period_index(moment, timedelta(days=1)).cast("int"))
