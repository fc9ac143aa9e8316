"""Validation rules for raw feed text, as JVM-side column expressions.

A currency code is compared after trimming surrounding white space and
upper-casing. A date must be exactly ``yyyy-MM-dd`` and name a real day. A
rate must be a plain decimal number (optional sign, digits, optional point,
optional exponent) whose double value is finite and above zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month, two-digit day; no surrounding text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Optional sign, digits with an optional point (or a point then digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Digits with an optional point, one of them not zero: always finite and above zero.
PLAIN_RATE_PATTERN = r"^(?=[0.]*[1-9])[0-9]{1,20}(\.[0-9]{1,20})?\z"
# Spellings of not-a-number and infinity that count as non-finite, any letter case.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|infinity)$"

VERDICTS = ("missing", "non_numeric", "non_finite", "non_positive", "valid")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed (spaces, tabs, line breaks).

    Most texts hold none, and telling so is much cheaper than trimming them.
    """
    c = _col(c)
    return F.when(c.rlike(r"^\S*\z"), c).otherwise(F.btrim(c, F.lit(" \t\n\x0b\f\r")))


def normalize_code(c: Column | str) -> Column:
    """Currency code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(trimmed(c))


def parse_iso_date(c: Column | str) -> Column:
    """DATE for exact ``yyyy-MM-dd`` text naming a real day, else NULL. No trimming."""
    c = _col(c)
    # The length leaves out a text that ends in a line break, which the pattern lets through and the cast would trim.
    return F.when((F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def rate_value(c: Column | str) -> Column:
    """Double value of a valid rate text, else NULL.

    The value is the double nearest the decimal text, so ``1.50`` and ``1.5e0``
    agree. Non-finite values and values at or below zero give NULL. Most texts
    are plain digits, which need no trimming and no look at their value.
    """
    c = _col(c)
    t = trimmed(c)
    v = t.try_cast("double")
    checked = F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & (v > 0), v)
    return F.when(c.rlike(PLAIN_RATE_PATTERN), c.try_cast("double")).otherwise(checked)


def rate_verdict(c: Column | str) -> Column:
    """Class of a rate text: missing, non_finite, non_numeric, non_positive or valid."""
    t = trimmed(c)
    v = t.try_cast("double")
    plain = t.rlike(DECIMAL_PATTERN)
    infinite = F.abs(v) == F.lit(float("inf"))
    return (
        F.when(_col(c).rlike(PLAIN_RATE_PATTERN), F.lit("valid"))
        .when(t.isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(NON_FINITE_PATTERN), F.lit("non_finite"))
        .when(~plain, F.lit("non_numeric"))
        .when(infinite | F.isnan(v), F.lit("non_finite"))
        .when(v <= 0, F.lit("non_positive"))
        .otherwise(F.lit("valid"))
    )
