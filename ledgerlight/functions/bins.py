"""Right-closed binning of a numeric column into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.rules import Bins


def bucketize(c: Column, bins: Bins) -> Column:
    """Label of the bin ``(lo, hi]`` holding the value; outside every bin, or null, gives null."""
    out = None
    for lo, hi, label in zip(bins.edges[:-1], bins.edges[1:], bins.labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
