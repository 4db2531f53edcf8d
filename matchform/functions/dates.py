"""Date parsing for result files and fixture pages. Unparseable dates become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.functions.text import strip_space

# Weekday abbreviations in date headers. Longer spellings come first so the regex prefers them.
WEEKDAYS = (
    "Mon",
    "Tues",
    "Tue",
    "Weds",
    "Wed",
    "Thurs",
    "Thur",
    "Thu",
    "Fri",
    "Sat",
    "Sun",
)
SEASON_START_MONTH = 8
DATE_RULES = ("standard", "fixed_width", "nearest")

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|(?!0000)[0-9]{4})\z"


def fixture_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, returning null if it is invalid."""
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def day_first_date(text: Column) -> Column:
    """Parse ``d/m/yyyy`` or ``d/m/yy``, interpreting two-digit years as 20yy."""
    four_digit_year = F.regexp_replace(text, r"/([0-9]{2})\z", "/20$1")
    year_first = F.regexp_replace(four_digit_year, "(.+)/(.+)/(.+)", "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST), year_first.try_cast("date"))


def format_date(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return F.date_format(date_col, "yyyy-MM-dd")


def week_start(date_col: str) -> Column:
    """Truncate the named date column to the Monday of its week."""
    return F.expr(f"date_sub({date_col}, weekday({date_col}))")


def strip_weekday(header: Column) -> Column:
    """Remove the weekday abbreviation from a date header."""
    return strip_space(F.regexp_replace(header, "|".join(WEEKDAYS), ""))


def day_month(header: Column, fixed_width: bool = False) -> tuple[Column, Column]:
    """Extract the day and month from a header such as ``Tues 18/02``.

    By default, the day is the first one or two digits and the month is the trailing one or two.
    With ``fixed_width``, the weekday is stripped and the rest is parsed by position as ``dd/mm``.
    """
    if fixed_width:
        text = strip_weekday(header)
        parts = F.substring(text, 1, 2), F.substr(text, F.lit(4))
        day, month = (
            F.regexp_extract(strip_space(part), r"^[0-9]+\z", 0) for part in parts
        )
    else:
        day = F.regexp_extract(header, "[0-9]{1,2}", 0)
        month = F.regexp_extract(header, r"[0-9]{1,2}\z", 0)
    return day.try_cast("int"), month.try_cast("int")


def infer_year(month: Column, as_of: Column) -> Column:
    """Return the year of ``as_of`` for months before August, otherwise the previous year.

    This is correct for pages fetched from January to July; autumn pages are dated a year too early.
    """
    return F.year(as_of) - (month >= SEASON_START_MONTH).cast("int")


def nearest_date(month: Column, day: Column, as_of: Column) -> Column:
    """Return the valid date with this day and month closest to ``as_of``; ties go to the later."""
    ref_date = as_of.cast("date")
    dates = F.array(
        *[fixture_date(F.year(ref_date) + offset, month, day) for offset in (-1, 0, 1)]
    )
    days_ago = F.transform(
        F.array_compact(dates), lambda date: F.datediff(ref_date, date)
    )
    closest = F.array_min(
        F.transform(days_ago, lambda x: F.struct(F.abs(x), x.alias("ago")))
    )
    return F.date_sub(ref_date, closest["ago"])


def header_date(header: Column, as_of: Column, rule: str = "standard") -> Column:
    """Parse a date header using one of ``DATE_RULES``, inferring the year from ``as_of``."""
    if rule not in DATE_RULES:
        raise ValueError(f"Unknown date rule {rule!r}; choose from {DATE_RULES}")
    day, month = day_month(header, fixed_width=rule == "fixed_width")
    if rule == "nearest":
        return nearest_date(month, day, as_of)
    return fixture_date(infer_year(month, as_of), month, day)
