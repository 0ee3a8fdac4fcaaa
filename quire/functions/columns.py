"""Column expressions shared by the operators. All are Spark built-ins, so they stay in the JVM
and inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# Separators of the word tokenizer: space, tab, LF, CR and form feed. Vertical tab and
# no-break space are deliberately not among them.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A line ends at CRLF, a lone CR or LF; CRLF must be tried first.
LINE_BREAK = r"\r\n|\r|\n"


def digits_only(text: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return text.rlike(r"\A[0-9]+\z")


def valid_int(text: Column) -> Column:
    """Optional sign then ASCII digits, within 32 bits; anything else (spaces included) is null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def unsigned_long(text: Column) -> Column:
    """One or more ASCII digits within the signed 64-bit range, else null."""
    return F.when(digits_only(text), text.try_cast("bigint"))


def drop_one_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def days_since_epoch(year: Column, month: Column, day: Column) -> Column:
    """Days from 1970-01-01 to a date of the Gregorian calendar, for any whole numbers.

    Months and days out of range roll over. All arithmetic is on 64-bit numbers, so no year is out
    of range, as it would be for Spark's date functions.
    """
    # count years from March, so that a leap day is the last day of its year
    months = year * 12 + (month - 3)
    y, m = F.floor(months / 12), F.pmod(months, F.lit(12))
    before_month = F.floor((153 * m + 2) / 5)
    leap_days = F.floor(y / 4) - F.floor(y / 100) + F.floor(y / 400)
    return (365 * y + leap_days + before_month + day - 1 - 719_468).cast("bigint")


def lenient_date_millis(text: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of midnight in ``zone`` (UTC by default) for a lenient
    ``year-month-day`` reading.

    Leading ``digits-digits-digits`` are read and trailing text ignored. Months and days out of
    range roll into neighbouring months, so ``2011-13-32`` is 2012-02-01 and ``2011-0-0`` is
    2010-11-30; any year is read, year 0 included. Null when the text does not start that way, a
    part exceeds 32 bits or the result 64; callers treat null as a rejected value.
    """
    pattern = r"\A([0-9]+)-([0-9]+)-([0-9]+)"
    year, month, day = (F.regexp_extract(text, pattern, k).try_cast("int").cast("bigint") for k in (1, 2, 3))
    millis = F.try_multiply(days_since_epoch(year, month, day), F.lit(MILLIS_PER_DAY))
    if zone != "UTC":
        # instants that Spark's timestamps hold; time zones are not defined so far beyond them
        millis = F.when(F.abs(millis) < 9 * 10 ** 15, F.unix_millis(
            F.to_utc_timestamp(F.timestamp_millis(millis), zone))).otherwise(millis)
    return F.when(text.rlike(pattern), millis)


def utc_year(millis: Column) -> Column:
    """Calendar year (UTC) of epoch milliseconds, also beyond the years that Spark's dates hold.

    The calendar repeats every 400 years, which are 146,097 days.
    """
    days = F.floor(millis / F.lit(MILLIS_PER_DAY)).cast("bigint")
    in_cycle = F.date_from_unix_date(F.pmod(days, F.lit(146_097)).cast("int"))
    return (F.year(in_cycle) + 400 * F.floor(days / 146_097)).try_cast("int")


def clock_micros(time: Column) -> Column:
    """Microseconds from 1970-01-01 to a time as the clock shows it, with or without a time zone."""
    second = F.extract(F.lit("SECOND"), time) * 1_000_000
    minutes = F.unix_date(F.to_date(time)).cast("bigint") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60_000_000 + second.cast("bigint")


def partial_date(year: Column, month: Column, day: Column) -> Column:
    """A strict calendar date from year, month and day texts.

    Missing month or day count as 1, and a day without a month is ignored. Null when the year is
    missing, a present part is not ASCII digits only, or no such date exists.
    """
    has_month = month.isNotNull()
    parts_ok = (year.isNotNull() & digits_only(year)
                & (~has_month | digits_only(month))
                & (~has_month | day.isNull() | digits_only(day)))
    y = year.try_cast("int")
    m = F.coalesce(month.try_cast("int"), F.lit(1))
    d = F.when(has_month, F.coalesce(day.try_cast("int"), F.lit(1))).otherwise(F.lit(1))
    in_range = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    month_start = F.make_date(y, m, F.lit(1))
    return F.when(parts_ok, F.when(in_range, F.when(
        d <= F.dayofmonth(F.last_day(month_start)), F.make_date(y, m, d))))


def folder_name(path: Column) -> Column:
    """Name of the folder that holds a file: the path's second-to-last '/'-separated segment."""
    return F.try_element_at(F.split(path, "/", -1), F.lit(-2))


def uri_host(path: Column) -> Column:
    """Text between the first '://' and the next '/', port included; null without '://'."""
    start = F.instr(path, "://")
    after = F.substring_index(F.substr(path, start + F.lit(3)), "/", 1)
    return F.when(start > 0, after)
