"""Timestamp expressions for event times, buckets and batches.

All times are ``timestamp_ntz`` in UTC. Unlike ``date_trunc`` and ``unix_timestamp``, the arithmetic here
never uses the session time zone, so daylight-saving gaps cannot shift an event's time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
BATCH_SECONDS = MINUTE
BUCKET_SECONDS = 5 * MINUTE

_EVENT_TIME_LAYOUT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_YEAR_ONE_TO_EPOCH = 719_162 * DAY


def event_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-ddTHH:mm:ss`` timestamp, or return null. Fractional seconds and offsets are ignored."""
    return F.when(
        text.rlike(_EVENT_TIME_LAYOUT),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch. Counting from year 1 makes the cast floor pre-1970 times too."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'")).cast(
        "bigint"
    ) - _YEAR_ONE_TO_EPOCH


def from_epoch_seconds(seconds: Column) -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + seconds * F.expr("INTERVAL 1 SECOND")


def watermark_instant(timestamp: Column) -> Column:
    """Convert ``timestamp`` to an instant for watermarking. Watermarks start at 1970, so year 1 is shifted to 1970."""
    return F.timestamp_seconds(epoch_seconds(timestamp) + _YEAR_ONE_TO_EPOCH)


def from_watermark_instant(instant: Column) -> Column:
    return from_epoch_seconds(F.unix_seconds(instant) - _YEAR_ONE_TO_EPOCH)


def day_start(epoch_day: int) -> Column:
    """Return midnight at the start of ``epoch_day`` (days since 1970), as a constant that allows predicate pushdown."""
    return from_epoch_seconds(F.lit(epoch_day * DAY))


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``timestamp``, counted from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / seconds)


def period_start(timestamp: Column, seconds: int) -> Column:
    return from_epoch_seconds(period_number(timestamp, seconds) * seconds)


def bucket_start(timestamp: Column) -> Column:
    return period_start(timestamp, BUCKET_SECONDS)


def batch_start(arrived_at: Column, batch_seconds: int = BATCH_SECONDS) -> Column:
    return period_start(arrived_at, batch_seconds)


def hour_start(timestamp: Column) -> Column:
    return period_start(timestamp, HOUR)


def delay_seconds(occurred_at: Column, arrived_at: Column) -> Column:
    """Return the seconds from event time to arrival time; negative if the device's clock is ahead."""
    return epoch_seconds(arrived_at) - epoch_seconds(occurred_at)
