"""Column expressions shared by the jobs.  All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator the ownership report puts between company numbers in a path.
PATH_SEPARATOR = " > "
# Separator used when joining address lines into one text.
ADDRESS_SEPARATOR = ", "
# Marker class a register document carries when the company is deleted.
DELETED_CLASS = "SlettetEnhet"

# Share of an edge as a percentage, and the running product of shares as a
# fraction.  decimal(33,20) x decimal(12,8) is typed decimal(38,20) by Spark,
# so every product is exact to 20 places before it is rounded for reporting.
PCT_TYPE = T.DecimalType(12, 6)
FACTOR_TYPE = T.DecimalType(12, 8)
FRACTION_TYPE = T.DecimalType(33, 20)
REPORT_PCT_TYPE = T.DecimalType(13, 2)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(c: str | Column) -> Column:
    """NULL text compares equal to ''."""
    return F.coalesce(col_of(c), F.lit(""))


def fold_flag(c: str | Column) -> Column:
    """NULL flags compare equal to false."""
    return F.coalesce(col_of(c), F.lit(False))


def folded_differs(a: str | Column, b: str | Column, is_flag: bool) -> Column:
    """True when two tracked values differ after NULL folding; never NULL."""
    fold = fold_flag if is_flag else fold_text
    return fold(a) != fold(b)


def json_flag(text: str | Column) -> Column:
    """A JSON boolean read as text back to a boolean; anything else is NULL."""
    t = col_of(text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def strict_date(text: str | Column) -> Column:
    """Text written exactly YYYY-MM-DD that names a real calendar day, else NULL."""
    t = col_of(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast(T.DateType()))


def bad_date(text: str | Column) -> Column:
    """True when a date is present but not a valid YYYY-MM-DD calendar date."""
    t = col_of(text)
    return t.isNotNull() & strict_date(t).isNull()


def join_address(lines: str | Column) -> Column:
    """Non-NULL address lines joined in order; '' when there are none."""
    return F.concat_ws(ADDRESS_SEPARATOR, col_of(lines))


def share_digits(basis: str | Column) -> Column:
    """The ownership basis reduced to ASCII digits and dots ('100' when NULL)."""
    return F.regexp_replace(F.coalesce(col_of(basis), F.lit("100")), r"[^0-9.]", "")


def share_is_number(digits: Column) -> Column:
    return digits.rlike(r"^[0-9]*\.?[0-9]*$") & digits.rlike(r"[0-9]")


def share_pct(basis: str | Column) -> Column:
    """Percentage read from a free-text basis, or NULL when none can be read.

    Everything but digits and dots is dropped, so '33,5%' reads as 335 and
    'ca. 50%' as 0.5.  Text left with no digit, with several dots, or too
    large for decimal(12,6) gives NULL.
    """
    d = share_digits(basis)
    return F.when(share_is_number(d), d.try_cast(PCT_TYPE))


def share_malformed(basis: str | Column) -> Column:
    """True when the reduced text is non-empty but not a readable decimal number."""
    d = share_digits(basis)
    return (d != "") & (~share_is_number(d) | d.try_cast(PCT_TYPE).isNull())


def share_factor(basis: str | Column) -> Column:
    """The basis as a fraction (pct / 100), exact in decimal(12,8)."""
    return (share_pct(basis) * F.lit(0.01).cast(T.DecimalType(2, 2))).try_cast(FACTOR_TYPE)


def compound(fraction: Column, factor: Column) -> Column:
    """Running product of fractions; NULL once any factor on the way was NULL."""
    return (fraction * factor).try_cast(FRACTION_TYPE)


def fraction_to_report_pct(fraction: Column) -> Column:
    """Fraction as a percentage rounded once, half away from zero, to 2 places."""
    return F.round(fraction * F.lit(100).cast(T.DecimalType(3, 0)), 2).try_cast(REPORT_PCT_TYPE)


def path_text(ids: str | Column) -> Column:
    return F.array_join(col_of(ids), PATH_SEPARATOR)
