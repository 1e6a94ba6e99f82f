"""Reporting period helpers. Times are store-local and independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    date_sub,
    hour,
    lit,
    lpad,
    make_dt_interval,
    weekday,
    weekofyear,
    year,
)


def day_start(day: date) -> Column:
    """Return the start of the day as a literal that supports Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def order_day() -> Column:
    return col("order_date").cast("date")


def month_label(day: Column) -> Column:
    """Format a date as year and month, such as ``2026-03``."""
    return date_format(day, "yyyy-MM")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def week_label(day: Column) -> Column:
    """Format a date as ISO week-year and week; for example, 2025-12-29 becomes ``2026-01``."""
    thursday = date_add(week_start(day), 3)
    week = lpad(weekofyear(day).cast("string"), 2, "0")
    return concat(year(thursday).cast("string"), lit("-"), week)


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which shifts times in a daylight-saving gap."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def wait_seconds() -> Column:
    """Return the time from order placement to handover in fractional seconds."""
    return (col("closed_date") - col("order_date")).cast("decimal(18,6)").cast("double")
