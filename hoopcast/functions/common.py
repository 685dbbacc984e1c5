"""General-purpose column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    log,
    signum,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike `dropna`, this pushes down to Parquet scans."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def parse_unsigned_int(text: Column, data_type: str) -> Column:
    """Cast a string of ASCII digits to `data_type`. Return null for other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in `value`.

    Each bucket has a relative width of about 1/resolution, which bounds the number of buckets
    without knowing the range of the data.
    """
    min_magnitude = 1e-9
    log_magnitude = log(greatest(F.abs(value) / min_magnitude, lit(1.0)))
    return floor(signum(value) * log_magnitude * resolution)
