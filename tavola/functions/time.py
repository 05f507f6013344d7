"""ISO timestamp parsing and UTC calendar parts.

Calendar parts are computed from epoch microseconds so that results do not
depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-time text: YYYY-MM-DDThh:mm:ss, optional fraction, optional Z
# or +hh:mm / -hh:mm offset. Text without a zone is a UTC wall time.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def iso_timestamp(text: Column) -> Column:
    """Parse ISO order-time text to a timestamp; any other text or null gives null."""
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(zoned))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_weekday(ts: Column) -> Column:
    """ISO day of week of a timestamp in UTC, 1 = Monday to 7 = Sunday."""
    return (F.weekday(utc_date(ts)) + F.lit(1)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC clock hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_week_start(ts: Column) -> Column:
    """The Monday starting the ISO week of a timestamp's UTC date."""
    return F.date_trunc("week", utc_date(ts).cast("timestamp")).cast("date")


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microseconds as fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
