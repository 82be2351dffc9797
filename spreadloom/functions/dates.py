"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    unix_date,
    year,
)


def subtract_years(day: Column | str, years: Column | int) -> Column:
    """The same day some calendar years earlier; 29 February becomes the 28th."""
    return add_months(day, years * -12)


def month_start(day: Column | str) -> Column:
    """The first day of a date's month."""
    return trunc(day, "month")


def truncate_to_hour(moment: Column) -> Column:
    """The start of the clock hour. ``date_trunc`` would go through the session's time zone."""
    day = moment.cast("date")
    return make_timestamp_ntz(
        year(day), month(day), F.day(day), hour(moment), lit(0), lit(0)
    )


def seconds_between(earlier: Column, later: Column) -> Column:
    """The exact, signed number of seconds between two timestamps, as a decimal."""
    return (later - earlier).cast("decimal(18,6)")


def date_pair_sort_key(major: Column, minor: Column) -> Column:
    """One integer that sorts like the pair of dates, a null ``minor`` coming first.

    Aggregates ordered by it have fixed-width buffers and so stay hash aggregates; ordered by a
    struct they would sort their whole input.
    """
    minor_rank = coalesce(unix_date(minor).cast("long") + 2**31, lit(0))
    return unix_date(major).cast("long") * 2**32 + minor_rank
