"""Exact quantiles at any data size, by distributed radix selection.

Spark's ``percentile`` is exact but merges every distinct value into one buffer
in a single task, and ``percentile_approx`` does not interpolate.  Here each
value is mapped to an order-preserving 64-bit key and the wanted ranks are
located a digit of about 21 bits at a time: every pass is a partially
aggregated ``groupBy`` over (group, key prefix, next digit) restricted to the
prefixes still in play, so a task holds at most the distinct digits present
under one prefix (never more than 2**22 cells per wanted rank), and hot values
(such as the many zero balances) collapse into one count.  Three passes pin
each rank to a single value; the result interpolates linearly at position
``q * (n - 1)`` of the ascending values, the textbook "linear" method.

The input is read twice: to count first digits, and to count the values whose first
digit holds a wanted rank.  Later passes read only those counts.  They and the small
per-pass state (a handful of rows per group) are written to the run's work folder, so
every pass starts from a durable table; the counts are removed after the last pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.session import StageTables

# Key bits fixed by each pass: three passes pin a 64-bit key.
DIGIT_WIDTHS = (22, 21, 21)
# Largest candidate table shipped to every task as a broadcast; bigger ones are shuffled.
BROADCAST_CANDIDATES = 200_000
_SIGN_BIT = -(1 << 63)


def with_sortable_key(df: DataFrame, value_col: str, out_col: str = "_u") -> DataFrame:
    """Add an order-preserving 64-bit key of a finite double column.

    ``a < b`` exactly when ``key(a) < key(b)`` compared as unsigned 64-bit
    integers; equal values (including -0.0 and 0.0) share a key.  The key is
    the IEEE-754 bit pattern rebuilt from the exact binary exponent and
    mantissa with built-in expressions, in staged projections so that no
    sub-expression is evaluated twice per row.
    """
    v = F.col(value_col)
    steps = [
        {"_ka": F.abs(v)},
        {"_ks": F.when(F.col("_ka") > 0.0, F.col("_ka")).otherwise(F.lit(1.0))},
        {"_ke0": F.floor(F.log2(F.col("_ks")))},
        {"_km0": F.col("_ks") / F.pow(F.lit(2.0), F.col("_ke0"))},
        {
            "_ke": F.col("_ke0")
            + F.when(F.col("_km0") >= 2.0, 1).when(F.col("_km0") < 1.0, -1).otherwise(0)
        },
        {
            "_kmag": F.when(F.col("_ka") == 0.0, F.lit(0).cast("long"))
            .when(
                F.col("_ka") < 2.0**-1022,
                ((F.col("_ka") * 2.0**1022) * 2.0**52).cast("long"),
            )
            .otherwise(
                F.shiftleft((F.col("_ke") + 1023).cast("long"), 52)
                + ((F.col("_ks") / F.pow(F.lit(2.0), F.col("_ke")) - 1.0) * float(2**52)).cast("long")
            )
        },
        {
            out_col: F.when(v < 0.0, -F.col("_kmag"))
            .otherwise(F.col("_kmag"))
            .bitwiseXOR(F.lit(_SIGN_BIT))
        },
    ]
    out = df
    for step in steps:
        out = out.withColumns(step)
    return out.drop("_ka", "_ks", "_ke0", "_km0", "_ke", "_kmag")


def _level_names(levels: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is not None:
        if len(names) != len(levels):
            raise ValueError("one name per level")
        return list(names)
    return [f"p{round(q * 100):02d}" for q in levels]


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    Nulls and NaN are ignored; groups whose key is null are left out, as are
    groups with no value.  Returns one row per group with one column per level.
    The passes run eagerly (each writes a small table); the returned frame reads
    those tables.
    """
    for q in levels:
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile level out of [0, 1]: {q}")
    spark = df.sparkSession
    tables = StageTables(spark, "quantiles")
    g = list(by)
    out_names = _level_names(levels, names)

    present = F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double"))
    for c in g:
        present = present & F.col(c).isNotNull()
    values = df.where(present).select(*[F.col(c) for c in g], F.col(value_col).cast("double").alias("_v"))
    keyed = with_sortable_key(values, "_v")
    top = F.shiftrightunsigned(F.col("_u"), 64 - DIGIT_WIDTHS[0])
    tops = tables.keep(keyed.groupBy(*g, top.alias("_d")).agg(F.count(F.lit(1)).alias("_c")), "tops")

    level_array = F.array(
        *[F.struct(F.lit(i).alias("_t"), F.lit(float(q)).alias("_q")) for i, q in enumerate(levels)]
    )
    targets = (
        tops.groupBy(*g)
        .agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_n"))
        .select(*g, "_n", F.explode(level_array).alias("_l"))
        .select(*g, "_n", F.col("_l._t").alias("_t"), F.col("_l._q").alias("_q"))
        .withColumn("_h", F.col("_q") * (F.col("_n") - 1).cast("double"))
        .withColumn("_lo", F.floor("_h"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
        .withColumn("_frac", F.col("_h") - F.col("_lo").cast("double"))
    )
    targets = tables.keep(targets, "targets")
    # at most two wanted ranks per target, so this bounds every candidate table below
    broadcast_candidates = 2 * targets.count() <= BROADCAST_CANDIDATES

    def in_play(rows: DataFrame, state: DataFrame) -> DataFrame:
        """The rows whose prefix holds a wanted rank.

        Spark would move a semi join, or a null check of ``==``, below the steps that make the
        key, and so repeat them many times for each row.
        """
        wanted = state.select(*[F.col(c).alias(f"_in{c}") for c in [*g, "_p"]]).distinct()
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_in{c}")) for c in [*g, "_p"]])
        return rows.join(F.broadcast(wanted) if broadcast_candidates else wanted, same).select(*rows.columns)

    state = (
        targets.select(*g, F.explode(F.array("_lo", "_hi")).alias("_k"))
        .distinct()
        .select(*g, "_k", F.lit(0).cast("long").alias("_p"), F.col("_k").alias("_r"))
    )
    hist = tops.withColumn("_p", F.lit(0).cast("long"))
    fixed = 0
    for i, width in enumerate(DIGIT_WIDTHS):
        last = i == len(DIGIT_WIDTHS) - 1
        if i == 1:
            # equal values become one row, and few values share their first digit with a wanted rank
            found = in_play(keyed.withColumn("_p", top), state).groupBy(*g, "_u")
            counted = tables.keep(found.agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_v")), "values")
        if i > 0:
            digit = F.shiftrightunsigned(F.col("_u"), 64 - fixed - width).bitwiseAND((1 << width) - 1)
            prefix = F.shiftrightunsigned(F.col("_u"), 64 - fixed)
            rows = in_play(counted.select(*g, "_c", "_v", prefix.alias("_p"), digit.alias("_d")), state)
            hist = rows.groupBy(*g, "_p", "_d").agg(F.sum("_c").alias("_c"), F.min("_v").alias("_val"))
        running = (
            Window.partitionBy(*g, "_p")
            .orderBy("_d")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        hist = hist.withColumn("_cum", F.sum("_c").over(running))
        picked = state.join(hist, on=g + ["_p"]).where(
            (F.col("_cum") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_cum"))
        )
        cols = [
            *g,
            "_k",
            F.shiftleft(F.col("_p"), width).bitwiseOR(F.col("_d")).alias("_p"),
            (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
        ]
        if last:
            cols.append("_val")
        state = tables.keep(picked.select(*cols), f"pass{i}")
        fixed += width
    tables.drop("values")

    values = state.select(*g, "_k", "_val")
    low = values.select(*g, F.col("_k").alias("_lo"), F.col("_val").alias("_vlo"))
    high = values.select(*g, F.col("_k").alias("_hi"), F.col("_val").alias("_vhi"))
    interpolated = (
        targets.join(low, on=g + ["_lo"])
        .join(high, on=g + ["_hi"])
        .select(
            *g,
            "_t",
            (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_x"),
        )
    )
    return interpolated.groupBy(*g).agg(
        *[F.max(F.when(F.col("_t") == i, F.col("_x"))).alias(name) for i, name in enumerate(out_names)]
    )


def exact_quantile_values(
    df: DataFrame, value_col: str, levels: Sequence[float]
) -> list[float | None]:
    """Portfolio-wide quantiles as Python numbers (None when there is no value).

    The result is one row, so bringing it to the driver is bounded; callers use
    the numbers as literals, which Catalyst folds into the plan.
    """
    rows = exact_quantiles(df, value_col, levels, names=[f"q{i}" for i in range(len(levels))]).collect()
    if not rows:
        return [None] * len(levels)
    return [rows[0][f"q{i}"] for i in range(len(levels))]


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Sequence[float],
    relative_rank_error: float = 0.001,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Opt-in approximate quantiles from a mergeable sketch.

    Each reported value is one of the data values and its rank lies within
    ``relative_rank_error * n`` of the wanted rank.  One partially aggregated
    pass; suited to very large portfolios when exact thresholds are not needed.
    """
    accuracy = int(round(1.0 / relative_rank_error)) * 10
    out_names = _level_names(levels, names)
    qs = F.percentile_approx(F.col(value_col).cast("double"), [float(q) for q in levels], accuracy)
    return df.where(F.col(value_col).isNotNull()).agg(qs.alias("_qs")).select(
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(out_names)]
    )
