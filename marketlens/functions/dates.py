"""Date keys and calendar arithmetic, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column, zero_if_null

MONDAY, SATURDAY, SUNDAY = 0, 5, 6

_SECONDS_PER_DAY = 86_400


def to_date_id(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMMdd date key."""
    day = as_column(timestamp).cast("date")
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def from_date_id(date_id: ColumnOrName = "date_id") -> Column:
    """Convert a yyyyMMdd date key to a date."""
    date_id = as_column(date_id)
    return F.make_date(
        (date_id / 10000).cast("int"), month_id(date_id) % 100, date_id % 100
    )


def shift_date_id(date_id: ColumnOrName, days: Column | int) -> Column:
    """Add `days` to a date key, handling month and year boundaries."""
    return to_date_id(F.date_add(from_date_id(date_id), days))


def date_id_to_epoch_day(date_id: ColumnOrName = "date_id") -> Column:
    """Convert a date key to days since 1970-01-01, so consecutive days differ by one."""
    return F.unix_date(from_date_id(date_id))


def epoch_day_to_date_id(epoch_day: ColumnOrName) -> Column:
    return to_date_id(F.date_from_unix_date(epoch_day))


def month_id(date_id: ColumnOrName = "date_id") -> Column:
    """Convert a date key to a yyyyMM month key."""
    return (as_column(date_id) / 100).cast("int")


def month_start_id(date_id: ColumnOrName = "date_id") -> Column:
    """Return the date key of the first day of the month."""
    return month_id(date_id) * 100 + 1


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= SATURDAY


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour periods from `start` to `end`, rounded down; 0 if either is null.

    This differs from `datediff`, which counts calendar day boundaries.
    """
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return zero_if_null(F.floor(seconds / _SECONDS_PER_DAY))


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def first_id(self) -> int:
        return int(f"{self.start:%Y%m%d}")

    @property
    def last_id(self) -> int:
        return int(f"{self.end:%Y%m%d}")

    def holds(self, date_id: ColumnOrName = "date_id") -> Column:
        return as_column(date_id).between(self.first_id, self.last_id)

    def holds_moment(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp is in the period. Supports Parquet predicate pushdown."""
        lower_bound, upper_bound = (
            F.lit(day.isoformat()).cast("timestamp_ntz")
            for day in (self.start, self.end + timedelta(days=1))
        )
        return (as_column(timestamp) >= lower_bound) & (
            as_column(timestamp) < upper_bound
        )

    def date_ids(self) -> Column:
        """Return an array of all date keys in the period."""
        offsets = F.sequence(F.lit(0), F.lit(self.length - 1))
        return F.transform(
            offsets, lambda offset: shift_date_id(F.lit(self.first_id), offset)
        )

    def ramp(
        self, date_id: ColumnOrName, start_value: int, end_value: int
    ) -> tuple[Column, int]:
        """Interpolate linearly over the period, returning an exact `(numerator, denominator)`."""
        steps = max(self.length - 1, 1)
        elapsed = date_id_to_epoch_day(date_id) - date_id_to_epoch_day(
            F.lit(self.first_id)
        )
        return start_value * steps + (end_value - start_value) * elapsed, steps
