"""Sums and means that do not depend on partitioning or row order.

Floating-point addition is not associative, so a plain ``sum`` of doubles can
change in its last bits with the number of partitions.  These aggregates add the
part of each value that a fixed number of decimals holds exactly, as
DECIMAL(38,0), and what is left of it as a double.  Money in this domain has at
most two decimals and filled medians at most three, so nothing is left and the
result is the exact sum; finer or huge values are still counted in full.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole(x: Column, places: int) -> Column:
    """``x`` in units of ``10**-places``; null beyond what a double counts exactly."""
    scale = float(10**places)
    return F.when(F.abs(x) <= F.lit(2.0**53 / scale), F.rint(x * scale))


def scaled_total(x: Column, places: int = 4) -> Column:
    """Exact sum of the parts of ``x`` that ``places`` decimals hold, scaled by ``10**places``."""
    return F.sum(F.coalesce(_whole(x, places), F.when(x.isNotNull(), 0.0)).cast("decimal(38,0)"))


def rest_total(x: Column, places: int = 4) -> Column:
    """Sum of what :func:`scaled_total` leaves of each value."""
    return F.sum(x - F.coalesce(_whole(x, places) / float(10**places), F.lit(0.0)))


def exact_sum(x: Column, places: int = 4) -> Column:
    """Sum of the non-null values; null when there are none."""
    return scaled_total(x, places).cast("double") / float(10**places) + rest_total(x, places)


def exact_mean(x: Column, places: int = 4) -> Column:
    """Mean of the non-null values built on :func:`exact_sum`; null when there are none."""
    return F.try_divide(exact_sum(x, places), F.count(x).cast("double"))
