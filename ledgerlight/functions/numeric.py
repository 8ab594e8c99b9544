"""Parsing numbers out of delivered text, with junk becoming null, and writing them as such text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.functions.text import WHITESPACE_CLASS

# A decimal number with optional sign and exponent, optionally surrounded by white space.
DECIMAL_TEXT = (
    rf"\A{WHITESPACE_CLASS}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){WHITESPACE_CLASS}*+\z"
)
# Characters removed from currency text before parsing: all but digits, '.' and '-'.
CURRENCY_DROP = r"[^0-9.\-]"
# What must remain: optional leading '-', digits, at most one '.' with a digit beside it.
CURRENCY_NUMBER = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"

_INF = float("inf")


def finite(d: Column) -> Column:
    """The value when finite, else null."""
    return F.when(F.abs(d) < F.lit(_INF), d)


# Text made only of these characters needs no further pattern: a plain cast accepts
# exactly the decimal numbers among such strings.
NUMBER_CHARS = r"\A[0-9.eE+\-]*+\z"


def decimal_digits(c: Column) -> Column:
    """The number inside text that holds exactly one decimal number, else text that holds none."""
    return F.when(c.rlike(NUMBER_CHARS), c).otherwise(F.regexp_extract(c, DECIMAL_TEXT, 1))


def decimal_value(digits: Column) -> Column:
    return digits.try_cast("double")


def parse_decimal(c: Column) -> Column:
    """Text holding a decimal number (sign, exponent, surrounding space allowed) as a
    double.  Anything else -- ``n/a``, empty text, ``nan``, infinities -- is null."""
    return finite(decimal_value(decimal_digits(c)))


def to_whole_int(d: Column) -> Column:
    """A double holding a whole number as an int; a fraction, infinity or overflow gives null."""
    return F.when(d == F.floor(d), d).try_cast("int")


def currency_digits(c: Column) -> Column:
    """Currency text with every character other than digits, '.' and '-' removed."""
    return F.regexp_replace(c, CURRENCY_DROP, "")


def currency_value(kept: Column) -> Column:
    """Parse what is left; among strings of digits, '.' and '-', a cast accepts exactly
    the plain decimal numbers (``CURRENCY_NUMBER``)."""
    return kept.try_cast("double")


def parse_currency(c: Column) -> Column:
    """Currency text such as ``$12,345.60`` as a double.

    Every character other than digits, '.' and '-' is dropped first, so ``1e5``
    reads as 15; what is left must be a plain decimal number or the result is null
    (``$nan``, ``-``, ``.``, ``1.2.3``)."""
    return finite(currency_value(currency_digits(c)))


def plain_text(x: Column) -> Column:
    """A number from 0 up in plain digits that read back as the same number.

    Very large and very small ones print with an exponent, which parsing would take for digits.
    """
    parts = F.split(x.cast("string"), "E")
    digits, exponent = F.translate(parts[0], ".", ""), F.try_element_at(parts, F.lit(2)).cast("int")
    large = F.concat(F.rpad(digits, exponent + 1, F.lit("0")), F.lit("."), F.substr(digits, exponent + 2), F.lit("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), parts[0]).when(exponent > 0, large).otherwise(small)
