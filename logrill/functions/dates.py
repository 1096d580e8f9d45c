"""Date-time expressions: compact export dates, week numbers, percent formats.

All results are wall-clock values (``timestamp_ntz``, ``date``, strings), so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_export_datetime(created: Column) -> Column:
    """Read an export's creation date as ``timestamp_ntz``.

    Accepted forms: ``YYYY-MM-DD HH:MM:SS``, 14 digits ``YYYYMMDDhhmmss``, and
    12 digits ``YYMMDDhhmmss`` where YY 70-99 means 19YY and 00-69 means 20YY.
    Any other text (a trailing carriage return included) or an impossible date
    or time gives NULL.
    """
    dashed = created.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    long_form = created.rlike(r"^[0-9]{14}\z")
    short_form = created.rlike(r"^[0-9]{12}\z")
    digits = F.when(dashed, F.regexp_replace(created, "[- :]", "")).when(long_form, created)
    two_digit_year = _digits(created, 1, 2)
    year = (F.when(short_form, F.when(two_digit_year >= 70, two_digit_year + 1900)
                   .otherwise(two_digit_year + 2000))
            .otherwise(_digits(digits, 1, 4)))
    rest = F.when(short_form, F.substring(created, 3, 10)).otherwise(F.substring(digits, 5, 10))
    month, day = _digits(rest, 1, 2), _digits(rest, 3, 2)
    hour, minute, second = _digits(rest, 5, 2), _digits(rest, 7, 2), _digits(rest, 9, 2)
    in_range = (
        (dashed | long_form | short_form)
        & (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    )
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def format_wall_clock(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a wall-clock time."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def _pad2(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def _sunday_on_or_before(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_sunday_first(d: Column) -> Column:
    """Week 00-53, weeks start Sunday; days before the first Sunday are week 00."""
    return _pad2(F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7))


def week_monday_four_days(d: Column) -> Column:
    """Week 00-53, weeks start Monday; week 01 is the first with four days in the year."""
    return _pad2(F.floor((F.dayofyear(d) + 9 - F.weekday(d)) / 7))


def week_sunday_rolling(d: Column) -> Column:
    """Week 01-53, weeks start Sunday; week 01 holds the first Sunday of its year."""
    return _pad2(F.floor((F.dayofyear(_sunday_on_or_before(d)) + 6) / 7))


def year_of_sunday_week(d: Column) -> Column:
    """Four-digit year of the Sunday-first week that holds ``d``."""
    return F.lpad(F.year(_sunday_on_or_before(d)).cast("string"), 4, "0")


def iso_week(d: Column) -> Column:
    return _pad2(F.weekofyear(d))


def iso_week_year(d: Column) -> Column:
    return F.lpad(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), 4, "0")


def week_fields(ts: Column) -> dict[str, Column]:
    """The six week-number and week-year fields of a date-time."""
    d = F.to_date(ts)
    return {
        "week_sun": week_sunday_first(d),
        "week_mon": week_monday_four_days(d),
        "week_sun2": week_sunday_rolling(d),
        "year_sun2": year_of_sunday_week(d),
        "week_iso": iso_week(d),
        "year_iso": iso_week_year(d),
    }


def _day_with_suffix(ts: Column) -> Column:
    day = F.dayofmonth(ts)
    suffix = (F.when(day.isin(11, 12, 13), "th")
              .when(day % 10 == 1, "st").when(day % 10 == 2, "nd").when(day % 10 == 3, "rd")
              .otherwise("th"))
    return F.concat(day.cast("string"), suffix)


def _specifier(ts: Column, letter: str) -> Column | None:
    """The column for one percent specifier, or None when it is not one."""
    d = F.to_date(ts)
    pattern = {
        "a": "EEE", "b": "MMM", "c": "M", "d": "dd", "e": "d", "f": "SSSSSS",
        "H": "HH", "h": "hh", "I": "hh", "i": "mm", "j": "DDD", "k": "H", "l": "h",
        "M": "MMMM", "m": "MM", "p": "a", "r": "hh:mm:ss a", "S": "ss", "s": "ss",
        "T": "HH:mm:ss", "W": "EEEE", "Y": "yyyy", "y": "yy",
    }.get(letter)
    if pattern is not None:
        return F.date_format(ts, pattern)
    computed = {
        "D": lambda: _day_with_suffix(ts),
        "U": lambda: week_sunday_first(d),
        "u": lambda: week_monday_four_days(d),
        "V": lambda: week_sunday_rolling(d),
        "v": lambda: iso_week(d),
        "X": lambda: year_of_sunday_week(d),
        "x": lambda: iso_week_year(d),
        "w": lambda: (F.dayofweek(d) - 1).cast("string"),
    }.get(letter)
    return computed() if computed else None


# The 31 percent specifiers of the export date format, in alphabetical groups.
FORMAT_SPECIFIERS = "a b c D d e f H h I i j k l M m p r S s T U u V v W w X x Y y".split()


def format_datetime(ts: Column, fmt: str) -> Column:
    """Format ``ts`` with a percent format such as ``'%Y-%m-%d %T'``.

    Each ``%`` letter from :data:`FORMAT_SPECIFIERS` becomes its field; ``%%``
    is a percent sign; any other character, or an unknown letter after ``%``,
    is copied as written.  The format is a literal, compiled once into a
    ``concat`` of built-in expressions.
    """
    parts: list[Column] = []
    literal = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            letter = fmt[i + 1]
            column = _specifier(ts, letter) if letter != "%" else None
            if column is not None:
                if literal:
                    parts.append(F.lit("".join(literal)))
                    literal = []
                parts.append(column)
            else:
                literal.append("%" if letter == "%" else letter)
            i += 2
            continue
        literal.append(ch)
        i += 1
    if literal:
        parts.append(F.lit("".join(literal)))
    if not parts:
        return F.when(ts.isNotNull(), F.lit(""))
    return F.concat(*parts)
