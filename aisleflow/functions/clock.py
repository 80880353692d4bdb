"""UTC time arithmetic on ``timestamp_ntz``. None of it reads the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    pmod,
    timestamp_add,
    trunc,
    unix_millis,
    when,
)

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def duration_millis(span: timedelta) -> int:
    """The length of a span in whole milliseconds."""
    return span // timedelta(milliseconds=1)


def format_duration(span: timedelta) -> str:
    """A span as the text that windows, watermarks and triggers take."""
    return f"{span // timedelta(microseconds=1)} microseconds"


def as_utc(moment: datetime) -> datetime:
    """A moment as naive UTC. One without a zone is taken to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime) -> Column:
    """A literal time."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def from_millis(epoch_millis: Column) -> Column:
    """Epoch milliseconds as a time."""
    return timestamp_add("MILLISECOND", epoch_millis, timestamp_literal(EPOCH))


def to_millis(time: Column) -> Column:
    """A time in whole epoch milliseconds, rounded down."""
    return floor((time - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1000).cast(
        "long"
    )


def to_timestamp_ntz(zoned: Column) -> Column:
    """A zoned ``timestamp``, as streaming windows return it, as a UTC time."""
    return from_millis(unix_millis(zoned))


def floor_millis(epoch_millis: Column, period: timedelta) -> Column:
    """The start of the epoch-aligned period that holds a clock reading."""
    return epoch_millis - pmod(epoch_millis, lit(duration_millis(period)))


def period_start(time: Column, period: timedelta) -> Column:
    """The last epoch-aligned multiple of ``period`` at or before a time."""
    return from_millis(floor_millis(to_millis(time), period))


def period_end(time: Column, period: timedelta) -> Column:
    """The first epoch-aligned multiple of ``period`` strictly after a time."""
    return from_millis(floor_millis(to_millis(time), period) + duration_millis(period))


def time_bucket(time: Column, width: timedelta) -> Column:
    """A block number that never falls as time goes on, for cutting a long timeline."""
    return floor((time - timestamp_literal(EPOCH)).cast("long") / width.total_seconds())


def date_key(time: Column) -> Column:
    """The ``yyyy-MM-dd`` text that names a time's lake folder."""
    return time.cast("date").cast("string")


def parse_partition_date(name: Column) -> Column:
    """The date that a lake folder's name stands for; null if it isn't a :func:`date_key`."""
    return when(name.rlike(r"\A\d{4}-\d\d-\d\d\z"), name.try_cast("date"))


def week_start(time: Column) -> Column:
    """The date of the Monday on or before a time or date."""
    return trunc(time.cast("date"), "week")
