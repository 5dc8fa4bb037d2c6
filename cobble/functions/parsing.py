"""Lenient parsing of numbers held as text, and numbers as readable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming spaces: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A whole number after trimming spaces.
WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_count(c) -> Column:
    """Count from text such as ``'1,000+ sold'``.

    Commas are removed, then the first run of ASCII digits is read as a long.
    NULL text, text without an ASCII digit and runs too long for a long give 0.
    So ``'1.5k sold'`` is 1 and full-width digits give 0.
    """
    digits = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), "([0-9]+)", 1)
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def lenient_double(c) -> Column:
    """Text trimmed of spaces and read as a decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def lenient_int(c) -> Column:
    """Text trimmed of spaces and read as a whole number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("int"))


def all_digits(c) -> Column:
    """True when the trimmed text is one or more ASCII digits, however many."""
    return F.trim(_col(c)).rlike(r"^[0-9]+\z")


def ascii_digits_long(c) -> Column:
    """A long when the trimmed text is one or more ASCII digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))


def percent_half_up(count: str, total: int, digits: int = 2) -> Column:
    """100 * count / total rounded half up to ``digits`` decimals, exactly.

    Computed with integral division, (2 * 10^(digits+2) * count + total)
    div (2 * total), so no floating-point step can push a value across a
    rounding boundary however large the counts grow.
    """
    scale = 10 ** digits
    num = F.col(count).cast("long") * F.lit(2 * 100 * scale) + F.lit(int(total))
    quotient = F.call_function("div", num, F.lit(2 * int(total)))
    return quotient / F.lit(float(scale))


def change_percent(now: Column, before: Column) -> Column:
    """The change from ``before`` to ``now`` in percent of ``before``, rounded half away
    from zero to one decimal; NULL when ``before`` is 0. Whole numbers only, computed exactly."""
    wide, change = before.cast("decimal(38,0)"), (now - before).cast("decimal(20,0)")
    tenths = F.call_function("div", 2000 * F.abs(change) + F.abs(wide), F.nullif(2 * F.abs(wide), F.lit(0)))
    return F.signum(change * F.signum(wide)) * tenths / F.lit(10.0)


def counted_label(count, change) -> Column:
    """``'12,345 (+3.2%)'``: a whole number in groups of three digits and its change; without the bracket where that is NULL."""
    return F.concat(F.format_string("%,d", _col(count)), F.when(_col(change).isNull(), "").otherwise(F.format_string(" (%+.1f%%)", _col(change))))
