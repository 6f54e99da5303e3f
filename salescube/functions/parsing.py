"""Lenient parsing of landed text into numbers.

Sales files arrive as text with stray spaces, empty strings, ``NaN``, decimal
commas and similar noise. The report treats anything it cannot read as a
missing value instead of failing the whole job, so these helpers turn text into
numbers with Spark's built-in expressions only (no Python UDF) and map every
malformed value to NULL, under ANSI mode as well as without it.

Integer rule: trim spaces; an optional sign, digits and an optional fraction
give the integer part ('5.7' -> 5, '-5.7' -> -5, '.5' -> 0, '0412' -> 412);
anything else, or a value outside the target type's range, is NULL.

Decimal rule: trim spaces; an optional sign, digits with an optional fraction
and an optional exponent give a DOUBLE; 'NaN', decimal commas and other text
are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted by the integer rule: sign, digits, optional fraction.
INTEGER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Text accepted by the decimal rule: as above plus an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    """True when the trimmed text follows the integer rule; NULL for NULL."""
    return F.trim(_col(c)).rlike(INTEGER_TEXT)


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text follows the decimal rule; NULL for NULL."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def integer_part_text(c: str | Column) -> Column:
    """The signed integer digits of integer-rule text ('-.5' -> '-0')."""
    whole = F.regexp_replace(F.trim(_col(c)), r"\.[0-9]*$", "")
    return F.regexp_replace(whole, r"^([+-]?)$", "$10")


def _only_chars(c: str | Column, allowed: str) -> Column:
    """True when the text holds nothing but ``allowed`` characters (a cheap pre-check)."""
    return F.length(F.translate(_col(c), allowed, "")) == 0


def lenient_integer(c: str | Column, type_name: str = "int") -> Column:
    """Integer rule as ``type_name`` ('int' or 'bigint'); NULL when it fails.

    Most landed values are plain integers: text made only of digits, signs and
    spaces is cast directly, and only what that cast rejects goes through the
    full pattern (fractions are truncated, anything else is NULL).
    """
    plain = F.when(_only_chars(c, "0123456789+- "), F.trim(_col(c)).try_cast(type_name))
    return F.coalesce(plain, F.when(is_integer_text(c), integer_part_text(c).try_cast(type_name)))


def lenient_int(c: str | Column) -> Column:
    return lenient_integer(c, "int")


def lenient_bigint(c: str | Column) -> Column:
    return lenient_integer(c, "bigint")


def lenient_double(c: str | Column) -> Column:
    """Decimal rule as DOUBLE; NULL when it fails or exceeds the type's range.

    Only text made of digits, signs, points, exponent marks and spaces can pass,
    which keeps out 'NaN', 'Infinity' and type suffixes that a plain cast would
    accept; the pattern check then runs on that text alone.
    """
    candidate = _only_chars(c, "0123456789+-.eE ")
    value = F.when(candidate & is_decimal_text(c), F.trim(_col(c)).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)
