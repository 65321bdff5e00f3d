"""Scalar and window column helpers shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

EPS = 1e-10


def nan_to_null(col: str | Column) -> Column:
    """NULL for NaN, the value otherwise (NaN would compare greater than any number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def trailing(spec: WindowSpec, n: int) -> WindowSpec:
    """Frame over the last ``n`` rows up to the current one."""
    return spec.rowsBetween(1 - n, Window.currentRow)


def roll(agg, col: str | Column, spec: WindowSpec, n: int) -> Column:
    """Trailing ``n``-row aggregate that is NULL unless all ``n`` inputs are present."""
    c = F.col(col) if isinstance(col, str) else col
    frame = trailing(spec, n)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def running(spec: WindowSpec) -> WindowSpec:
    """Frame from the first row up to the current one."""
    return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ratio_change(num: Column, den: Column) -> Column:
    """``num / den - 1``; NULL when ``den`` is missing or zero (never infinite)."""
    return F.try_divide(num, den) - F.lit(1.0)


def no_negative_zero(c: Column) -> Column:
    """Report a zero as +0.0 rather than -0.0."""
    return F.when(c == 0.0, F.lit(0.0)).otherwise(c)


def shortest_decimal(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, always with a fractional digit.

    ``120.0``, ``12.5``.  Where Spark prints an exponent, the decimal point is
    moved within the digits instead, so no digit is lost at any magnitude.
    """
    text = c.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"^-|\.0$", "")
    digits = F.regexp_replace(mantissa, r"\.", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))) \
        .otherwise(text)


def two_decimals(c: Column) -> Column:
    """Text with exactly two decimals, rounded half-even from the exact binary value."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def _decimal_digit_tables() -> tuple[str, str]:
    """All Unicode decimal digits (category Nd) and their ASCII values."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()

# First run of decimal digits, a dot and more decimal digits, in any script.
PRICE_PATTERN = r"(?U)(\d+\.\d+)"


def price_from_text(c: Column) -> Column:
    """Price read from free text: the leftmost digits-dot-digits run, as a double.

    Signs, currency words, exponents and thousands separators are ignored;
    text without such a run gives NULL.
    """
    run = F.regexp_extract(c, PRICE_PATTERN, 1)
    ascii_run = F.translate(run, _DIGITS_FROM, _DIGITS_TO)
    return F.when(run != "", ascii_run.try_cast("double"))


def safe_div0(num: Column, den: Column) -> Column:
    """``num / den``, or 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
