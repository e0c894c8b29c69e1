"""Calendar expressions over a date column.

Each function maps a ``Column`` of dates to one calendar attribute; all
are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CALENDAR_END, CALENDAR_START


def date_id(d: Column) -> Column:
    """Calendar key: days since 1970-01-01, plus one (1970-01-01 is 1)."""
    return (F.unix_date(d) + F.lit(1)).cast("long")


def date_of_id(key: Column) -> Column:
    """Inverse of :func:`date_id`."""
    return F.date_from_unix_date((key - F.lit(1)).cast("int"))


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(d) + F.lit(1)


def is_monday(d: Column) -> Column:
    return F.weekday(d) == F.lit(0)


def in_calendar(d: Column) -> Column:
    """True when ``d`` lies inside the calendar's span (NULL stays NULL)."""
    return d.between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date"))


def day_suffix(d: Column) -> Column:
    """Day of month as an English ordinal: 1st, 2nd, 3rd, 4th ... 31st."""
    day = F.dayofmonth(d)
    suffix = (F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
              .when(day.isin(3, 23), "rd").otherwise("th"))
    return F.concat(day.cast("string"), suffix)


def calendar_columns(d: Column) -> list[Column]:
    """The 29 calendar attributes of ``d``, in table order."""
    doy = F.dayofyear(d)
    quarter_start = F.trunc(d, "quarter")
    return [
        date_id(d).cast("int").alias("date_id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("long") * F.lit(86400)).alias("epoch"),
        day_suffix(d).alias("day_suffix"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        iso_weekday(d).cast("int").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, quarter_start) + F.lit(1)).alias("day_of_quarter"),
        doy.alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        # Labelled ISO, but counts 7-day blocks from 1 January of the
        # calendar year, followed by the ISO weekday.
        F.format_string("%04d-W%02d-%d", F.year(d), F.floor((doy - 1) / 7) + 1,
                        iso_weekday(d)).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        F.element_at(F.array(F.lit("1st"), F.lit("2nd"), F.lit("3rd"), F.lit("4th")),
                     F.quarter(d)).alias("quarter_name"),
        F.year(d).alias("year_actual"),
        week_start(d).alias("first_day_of_week"),
        F.date_add(week_start(d), 6).alias("last_day_of_week"),
        month_start(d).alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        iso_weekday(d).isin(6, 7).alias("weekend_indr"),
    ]
