"""Column expressions for codes, years and rounding.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so all of them stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls TAB..CR, NEL and every separator
# (space, no-break space, the U+2000 block, line/paragraph separators).
# The same class works in Java regular expressions and in RE2.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
_TRIM_PATTERN = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

SINGLE_SHIFT = 6.0
"""Shift code of the single (full-day) shift."""

MUNICIPALITY_LENGTH = 5
SITE_CODE_LENGTH = 12


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_year(file_name: Column | str) -> Column:
    """Year carried by a file name: its first 4 characters when they are 4 digits, else null."""
    head = F.substring(col_or(file_name), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (space, tab, no-break space...)."""
    return F.regexp_replace(col_or(c), _TRIM_PATTERN, "")


def pad_code(c: Column | str, width: int = MUNICIPALITY_LENGTH) -> Column:
    """Left-pad with '0' to ``width`` characters; longer values are never cut."""
    c = col_or(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def clean_code(c: Column | str, width: int = MUNICIPALITY_LENGTH) -> Column:
    """Trim Unicode white space, turn empty into null, then left-pad to ``width``."""
    return pad_code(F.nullif(trim_unicode(c), F.lit("")), width)


def is_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits (no trailing newline allowed)."""
    return col_or(c).rlike(rf"^[0-9]{{{n}}}\z")


def number_to_code(c: Column | str) -> Column:
    """A code delivered as a number, written as whole digits without exponent or decimal point.

    ``cast(double as string)`` gives ``1.05001E11``; going through an integral
    decimal gives ``105001000000``. Null (and values that do not fit) stay null.
    """
    return col_or(c).try_cast("decimal(38,0)").cast("string")


def site_code(text: Column | str, number: Column | str) -> Column:
    """Site code as text: the text column when present, else the number written as digits."""
    return F.coalesce(col_or(text), number_to_code(number))


def embedded_municipality(code: Column | str) -> Column:
    """Characters 2-6 of a site code: the municipality the code was issued in."""
    return F.substring(col_or(code), 2, MUNICIPALITY_LENGTH)


def embedded_department(code: Column | str) -> Column:
    """Characters 2-3 of a site code: the department the code was issued in."""
    return F.substring(col_or(code), 2, 2)


def department_of(municipality: Column | str) -> Column:
    """First 2 characters of a municipality code."""
    return F.substring(col_or(municipality), 1, 2)


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round halves away from zero, stable across engines.

    A double is first fixed to 10 decimals, then rounded: the result no longer
    depends on the last bits of a floating-point sum, and 4.9949996 does not
    double-round to 5.00.
    """
    return F.round(col_or(c).cast("decimal(28,10)"), digits).cast("double")


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole, rounded to 2 decimals; null when whole is 0 or null."""
    ratio = F.try_divide(F.lit(100.0) * col_or(part), col_or(whole))
    return round_half_up(ratio, 2)


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col_or(c)), F.lit(0.0))


def joined_years(c: Column | str) -> Column:
    """Distinct integer years of a group, ascending, joined by single spaces."""
    return F.array_join(F.sort_array(F.collect_set(col_or(c).cast("string"))), " ")
