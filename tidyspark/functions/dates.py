"""Date and time parsing with explicit layouts. Layouts are checked with a pattern first and
the fields assembled with ``try_make_*`` so invalid calendar values give null, not errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyspark.functions.text import strip

# Birth-date layouts, tried in this order: day/month/year, year-month-day, day-month-year,
# month/day/year; one- or two-digit day and month, four-digit year. Written as date-parser
# patterns; ``parse_day_first_date`` reads the same layouts by shape without a parser.
BIRTH_DATE_FORMATS = ["d/M/yyyy", "yyyy-M-d", "d-M-yyyy", "M/d/yyyy"]
BIRTH_DATE_SHAPE = (
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$|^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
    r"|^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
)

# The order-time layout: yyyy-MM-dd HH:mm:ss with every field zero-padded.
ORDER_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _date_or_null(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or null when the three numbers name no calendar day."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def parse_day_first_date(c: Column) -> Column:
    """Strip, then return the date given by the first layout that names a real date.

    One shape check rejects what the layouts must not accept (three-digit days, five-digit
    years). Each shape then fixes where day, month and year sit: a four-digit first part
    is ``yyyy-M-d``; a dash with the year last is ``d-M-yyyy``; a slash is ``d/M/yyyy``,
    else ``M/d/yyyy`` when that names no real date. The parts are cut out and assembled
    with ``try_make_*``, so no format parser runs and a failed layout costs no exception.
    Year 0 is rejected.
    """
    s = strip(c)
    parts = F.split(s, "[/-]")
    first, second, third = (F.get(parts, i).cast("int") for i in range(3))
    year_first = F.length(F.get(parts, 0)) == 4
    parsed = (
        F.when(year_first, _date_or_null(first, second, third))
        .when(s.contains("/"), F.coalesce(_date_or_null(third, second, first),
                                          _date_or_null(third, first, second)))
        .otherwise(_date_or_null(third, second, first))
    )
    year = F.when(year_first, first).otherwise(third)
    return F.when(s.rlike(BIRTH_DATE_SHAPE) & (year >= 1), parsed)


def parse_exact_timestamp(c: Column) -> Column:
    """A timestamp_ntz from text in exactly the ORDER_TIME layout naming a real time.

    Once the pattern matches, every field sits at a fixed position, so the fields are cut
    out with ``substring`` instead of further regular-expression calls.
    """
    y, mo, d, h, mi, s = (F.substring(c, pos, n).cast("int")
                          for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))
    valid = c.rlike(ORDER_TIME) & (y >= 1) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def hour_of(c: Column) -> Column:
    """The timestamp_ntz with minutes and seconds set to zero (no time zone involved)."""
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
