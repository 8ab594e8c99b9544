"""Column builders: every one returns a ``pyspark.sql.Column`` made of built-in
expressions, so it runs inside whole-stage code generation."""

from ledgerlight.functions.bins import bucketize
from ledgerlight.functions.money import exact_mean, exact_sum
from ledgerlight.functions.numeric import parse_currency, parse_decimal, to_whole_int
from ledgerlight.functions.rounding import round_half_away, round_half_even
from ledgerlight.functions.text import strip_space, title_case

__all__ = [
    "bucketize",
    "exact_mean",
    "exact_sum",
    "parse_currency",
    "parse_decimal",
    "round_half_away",
    "round_half_even",
    "strip_space",
    "title_case",
    "to_whole_int",
]
