"""UTC date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    overlay,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

from marketlake.functions.literals import ColumnOrName, as_column

_MICROSECONDS_PER_HOUR = 3_600_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_FULL_TIMESTAMP_PATTERN = rf"^{_ISO_DATE}T\d\d:\d\d:[\d.]++[Z+-]"


def to_utc_ntz(moment: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(moment), expr(_EPOCH_NTZ))


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a timestamp."""
    seconds = (as_column(timestamp_ntz) - expr(_EPOCH_NTZ)).cast("decimal(20, 6)")
    return timestamp_seconds(seconds)


def from_epoch_nanos(nanos: ColumnOrName) -> Column:
    """Convert Unix epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    floored_nanos = as_column(nanos) - pmod(nanos, lit(1000))
    return timestamp_micros(call_function("div", floored_nanos, lit(1000)))


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(moment).cast("date")


def utc_hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(_MICROSECONDS_PER_HOUR)))


def compact_utc_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC, the format used in document IDs."""
    return substring(translate(_to_utc_string(moment), "- :", ""), 1, 14)


def iso_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as microsecond-precision ISO 8601; round-trips via ``parse_instant``."""
    return concat(overlay(_to_utc_string(moment), lit("T"), 11), lit("+00:00"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    text = as_column(text)
    with_time = regexp_replace(text, rf"^({_ISO_DATE})$", "$1T00:00")
    with_seconds = regexp_replace(
        with_time, rf"^({_ISO_DATE}[T ]\d\d:\d\d)(?!:)", "$1:00"
    )
    with_offset = regexp_replace(with_seconds, rf"^({_ISO_DATE}[T ][\d:.]+)$", "$1Z")
    normalized = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(f"^{_ISO_DATE}"), with_offset
    )
    return normalized.try_cast("timestamp")


def _to_utc_string(moment: ColumnOrName) -> Column:
    # Avoid date_format: it uses the session time zone and shifts times that fall in its DST gap.
    return to_utc_ntz(moment).cast("string")
