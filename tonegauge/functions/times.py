"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def arrival_date() -> Column:
    """Return the UTC date on which an event arrived."""
    return utc_date("arrived_at").alias("arrival_date")


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def feature_timestamp(as_of: datetime | None = None) -> Column:
    """Return one processing timestamp for all rows: ``as_of`` if set, else the query start time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)
