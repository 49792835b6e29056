"""Timestamp functions independent of the session time zone. All timestamps are stored as UTC ``timestamp_ntz``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's only timestamp format: ISO 8601 with second precision, followed by Z or a UTC offset.
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_instant(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp. Return null if it is not a valid timestamp in the source format."""
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset_sign = F.substring(text, 20, 1)
    minutes = F.substring(text, 21, 2).try_cast("int") * 60 + F.substring(
        text, 24, 2
    ).try_cast("int")
    offset = (
        F.when(offset_sign == "+", minutes)
        .when(offset_sign == "-", -minutes)
        .otherwise(0)
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_time - F.expr("INTERVAL 1 MINUTE") * offset,
    )


def is_readable_instant(text: Column) -> Column:
    """Check if :func:`parse_instant` can parse ``text``. The regex validates the time, so only the date is cast."""
    return (
        F.coalesce(text.rlike(_TIMESTAMP_PATTERN), F.lit(False))
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(20, 6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of :func:`to_epoch_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros
