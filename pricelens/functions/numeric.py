"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space dropped around numeric text before it is parsed.
EDGE_SPACE = " \t\n\r\f\u000b"

# A plain decimal: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent. Hex, suffixes (5d), separators
# (1,200 or 1_000), currency signs, NaN and infinity words do not match.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The only characters a plain decimal can contain.
DECIMAL_CHARS = "0123456789+-.eE"

_INF = float("inf")


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.btrim(text, F.lit(EDGE_SPACE))


def parse_decimal(text: Column) -> Column:
    """Parse numeric text into a finite double, or null.

    The text must be a plain decimal (``PLAIN_DECIMAL``) once white space
    around it is dropped; anything else (null, missing-value tokens, NaN,
    infinity, junk) gives null, and so does a decimal too large for a double.

    No regular expression runs per value: the text is first required to
    consist only of the characters a plain decimal can hold, then cast. The
    cast's grammar restricted to those characters (sign, digits, one point,
    exponent) is exactly the plain-decimal grammar; everything it would
    additionally accept (hex, NaN and infinity words, type suffixes) needs
    other characters, and malformed sequences such as ``1e`` or ``+-1`` fail
    the cast.
    """
    s = strip_space(text)
    value = F.when(F.translate(s, DECIMAL_CHARS, "") == "", s.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even.

    The value is first rounded at six decimals past the target so that
    floating-point noise from summation order (12.344999999 against
    12.345000001) cannot decide the digit; the remaining exact tie is broken
    to even by ``rint``. Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**digits)
    return F.rint(F.round(x * F.lit(scale), 6)) / F.lit(scale) + F.lit(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero or null.

    Guarding each division keeps ANSI mode from failing a whole job on one
    degenerate group.
    """
    return F.when(denominator != 0, numerator / denominator)
