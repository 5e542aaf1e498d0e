"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_day(timestamp_col: str) -> Column:
    """Return a timestamp's date as days since the Unix epoch, for use as a partition key."""
    return F.unix_date(F.col(timestamp_col).cast("date"))


def period_start(timestamp_col: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its period, with periods aligned to midnight."""
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
