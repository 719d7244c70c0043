"""Native Column expressions.

Each returns a ``Column`` built from built-in functions, so it stays inside
whole-stage code generation.  ``try_*`` forms are used wherever bad input
must become NULL, because the session may run with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside import model

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_from_href(href: ColumnOrName) -> Column:
    """Last path segment of a link as a long id; NULL when it is not an integer."""
    return F.substring_index(_c(href), "/", -1).try_cast("long")


def height_inches(text: ColumnOrName) -> Column:
    """``6-8`` → 80.  Extra parts are ignored; a single part or a non-integer part gives NULL."""
    parts = F.split(_c(text), "-")
    feet = F.get(parts, 0).try_cast("int")
    inches = F.get(parts, 1).try_cast("int")
    return (feet * 12 + inches).cast("int")


# Month abbreviations as written on roster pages.
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def parse_birth_date(text: ColumnOrName) -> Column:
    """``Mar 5, 1990`` → 1990-03-05.  Invalid dates and other formats give NULL.

    The text is split by a pattern and rebuilt with ``date_from_parts``
    semantics so that a calendar overflow such as ``Feb 30`` is NULL rather
    than an error or a rolled-over date.
    """
    pattern = r"^\s*([A-Za-z]{3})\s+(\d{1,2}),\s*(\d{4})\s*$"
    t = _c(text)
    mon = F.lower(F.regexp_extract(t, pattern, 1))
    day = F.regexp_extract(t, pattern, 2).try_cast("int")
    year = F.regexp_extract(t, pattern, 3).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), mon).cast("int")
    month = F.when(month > 0, month)
    return date_from_parts(year, month, day)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from integer parts; NULL when a part is NULL or the date does not exist.

    ``make_date`` raises under ANSI mode, so the parts are formatted and read
    back with ``try_to_date``, which returns NULL for ``1990-02-30``.
    """
    ok = year.isNotNull() & month.isNotNull() & day.isNotNull() & (year >= 1) & (year <= 9999)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def birth_from_draft(status: ColumnOrName) -> Column:
    """1 January of the draft year minus 20 when the text says ``Pick``, else minus 22."""
    s = _c(status)
    year = F.substring(s, 1, 4).try_cast("int")
    offset = F.when(s.contains("Pick"), F.lit(20)).otherwise(F.lit(22))
    return date_from_parts(year - offset, F.lit(1), F.lit(1))


def birth_from_age(age: ColumnOrName, year: int) -> Column:
    """1 January of ``year - 1 - age`` when the age is an integer."""
    a = F.trim(_c(age)).try_cast("int")
    return date_from_parts(F.lit(year - 1) - a, F.lit(1), F.lit(1))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``; 0 when the divisor is 0 or either input is NULL."""
    return F.coalesce(F.try_divide(_c(num), _c(den)), F.lit(0.0)).cast("double")


def impute_weight(weight: ColumnOrName, height: ColumnOrName) -> Column:
    """Stored weight, else 2.7 x height (not rounded)."""
    return F.coalesce(_c(weight).cast("double"), F.lit(2.7) * _c(height).cast("double"))


def season_age(season: ColumnOrName, birth_date: ColumnOrName) -> Column:
    """Season minus one minus the birth year."""
    return (_c(season) - 1 - F.year(_c(birth_date))).cast("int")


def clamp_rating(x: ColumnOrName) -> Column:
    """Round half to even, then limit to 0..100.  NULL stays NULL (not 0)."""
    v = _c(x)
    r = F.least(F.greatest(F.bround(v, 0), F.lit(0.0)), F.lit(100.0))
    return F.when(v.isNotNull() & ~F.isnan(v), r.cast("int"))


def birth_location(city: ColumnOrName, country: ColumnOrName) -> Column:
    """``city, country``; the non-NULL one alone; NULL when both are NULL."""
    return F.coalesce(F.concat(_c(city), F.lit(", "), _c(country)), _c(city), _c(country))


def college_or_blank(college: ColumnOrName) -> Column:
    """NULL college becomes the empty string."""
    return F.coalesce(_c(college), F.lit(""))


def season_label(year: ColumnOrName) -> Column:
    """2021 → ``2020-21``; unpadded, so 2009 → ``2008-9``."""
    y = _c(year)
    return F.format_string("%d-%d", y - 1, F.pmod(y, F.lit(100)))


def flag_url(iso2: ColumnOrName, prefix: str = model.FLAG_PREFIX,
             suffix: str = model.FLAG_SUFFIX) -> Column:
    """Team image URL from the ISO2 code; NULL when the code is NULL."""
    return F.concat(F.lit(prefix), _c(iso2), F.lit(suffix))
