"""Two rounding rules, both computed on the binary double value.

* half to even (the rule of Python and NumPy reports): nearest integer of
  ``x * 10**n``, ties to even, divided by ``10**n``;
* half away from zero (the rule of SQL ``ROUND``).

Spark's own ``round`` rounds the decimal text of a double, which differs on
values such as 1.005, so neither rule uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    scale = float(10**places)
    return F.rint(x * scale) / scale


def round_half_away(x: Column, places: int) -> Column:
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale
