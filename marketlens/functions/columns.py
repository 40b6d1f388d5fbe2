"""Column expressions shared by the models: casts, spans, statuses, calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0

# Delivery status labels, in order of severity.
ON_TIME = "OnTime"
LATE_SMALL = "Late_Small"
LATE_SEVERE = "Late_Severe"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ts(c) -> Column:
    """Raw 'YYYY-MM-DD HH:MM:SS' text to a timestamp without zone."""
    return col(c).cast("timestamp_ntz")


def to_money(c) -> Column:
    """Raw money text to decimal(18,2); a bare decimal would round to integers."""
    return col(c).cast(MONEY)


def to_int(c) -> Column:
    return col(c).cast("int")


def span_micros(start, end) -> Column:
    """Signed end - start in microseconds, NULL if either end is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def span_hours(start, end) -> Column:
    return span_micros(start, end) / F.lit(MICROS_PER_HOUR)


def span_days(start, end) -> Column:
    """Signed fractional days between two timestamps."""
    return span_micros(start, end) / F.lit(MICROS_PER_DAY)


def delivery_status(delivered, estimated, severe_after_days: int = 3) -> Column:
    """OnTime when delivered no later than estimated, Late_Small when at most
    ``severe_after_days`` late, otherwise (a missing estimate included) Late_Severe."""
    late = span_micros(estimated, delivered)
    return (
        F.when(col(delivered) <= col(estimated), F.lit(ON_TIME))
        .when(late <= F.lit(severe_after_days * 86_400_000_000), F.lit(LATE_SMALL))
        .otherwise(F.lit(LATE_SEVERE))
    )


def year_month(ts) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def iso_weekday(ts) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(col(ts)) + F.lit(1)).cast("int")


def flag(cond: Column) -> Column:
    """Boolean to 0/1 int where NULL counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))
