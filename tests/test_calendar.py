"""Every calendar cell against Python's datetime, under UTC and another session zone."""

import calendar as pycal
import datetime as dt

import pytest

from salesmart.operators.calendar import build_calendar

ORDINAL = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
QUARTER = ["1st", "2nd", "3rd", "4th"]


def expected(d: dt.date) -> tuple:
    q = (d.month - 1) // 3 + 1
    q_start = dt.date(d.year, 3 * (q - 1) + 1, 1)
    q_end_month = 3 * q
    monday = d - dt.timedelta(days=d.weekday())
    doy = d.timetuple().tm_yday
    return (
        (d - dt.date(1970, 1, 1)).days + 1, d, (d - dt.date(1970, 1, 1)).days * 86400,
        f"{d.day}{ORDINAL.get(d.day, 'th')}", d.strftime("%A").ljust(9), d.isoweekday(), d.day,
        (d - q_start).days + 1, doy, (d.day - 1) // 7 + 1, d.isocalendar()[1],
        f"{d.year:04d}-W{(doy - 1) // 7 + 1:02d}-{d.isoweekday()}", d.month, d.strftime("%B").ljust(9),
        d.strftime("%b"), q, QUARTER[q - 1], d.year, monday, monday + dt.timedelta(days=6),
        d.replace(day=1), d.replace(day=pycal.monthrange(d.year, d.month)[1]), q_start,
        dt.date(d.year, q_end_month, pycal.monthrange(d.year, q_end_month)[1]), dt.date(d.year, 1, 1),
        dt.date(d.year, 12, 31), d.strftime("%m%Y"), d.strftime("%m%d%Y"), d.isoweekday() in (6, 7),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_every_cell(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = build_calendar(spark).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(rows) == 29220
    assert len(rows[0]) == 29
    for row in rows:
        assert tuple(row) == expected(row.date_actual), row.date_actual


def test_example_row(spark):
    row = build_calendar(spark, "2022-01-01", "2022-01-01").collect()[0]
    assert (row.date_id, row.epoch, row.day_suffix, row.day_name, row.week_of_year_iso, row.mmddyyyy) == (
        18994, 1640995200, "1st", "Saturday ", "2022-W01-6", "01012022")
