"""Reading dates of daily files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month folder named YYYY-MM.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A daily serial MMDD.
DAY_SERIAL_PATTERN = r"^[0-9]{4}\z"


def reading_date(period: Column, serial: Column) -> Column:
    """The date a daily file covers: the folder's year, the serial's month and day.

    Null when the folder is not YYYY-MM or the serial is not a valid MMDD of
    that year (such files are rejected).
    """
    stamp = F.concat(F.substring(period, 1, 4), serial)
    return F.when(
        period.rlike(PERIOD_PATTERN) & serial.rlike(DAY_SERIAL_PATTERN),
        F.try_to_date(stamp, "yyyyMMdd"),
    )
