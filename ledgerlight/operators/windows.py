"""Rank-style windows over very large groups without one task per group.

A window partitioned by country sends every customer of a country to one task;
with three countries (one holding half the rows) that cannot scale.  Instead
the rows are range-partitioned on (group, value, tie-break), which splits even
a block of equal values across many tasks, and each partition's rows are
numbered by themselves.  Per-partition summaries (a few numbers per partition and group) are
turned into offsets with small windows, and the offsets are added back with a
join on (partition, group).  Results equal those of the textbook windows:

* ``pct_rank``  -- ``(r - 1) / (n - 1)`` where ``r`` is one plus the rows of the
  group with a smaller value (ties share it; nulls sort lowest), 0 when n = 1;
* ``quartile``  -- NTILE(4) over (value, tie-break).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import rest_total, scaled_total
from ledgerlight.session import StageTables, new_run_folder, write_and_reload

# Rows per range partition.
ROWS_PER_PARTITION = 1_000_000
BROADCAST_OFFSETS = 200_000


def rank_within_groups(
    df: DataFrame,
    group: str,
    value: str,
    tie_break: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``pct_rank``, ``quartile`` and the 0-based ``position`` by (value,
    tie-break) of every row within ``group`` (see module doc).

    ``tie_break`` must be unique per row; a null group is a group of its own.
    ``keep`` names further columns of the result.  The group and the value are at hand if
    they are text and double; others are fetched by a join on ``tie_break``.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "ranks")
    n_rows = df.count()
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_PARTITION))
    gkey = F.when(F.col(group).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(group).cast("string")))
    base = df.select(gkey.alias("_g"), F.col(value).cast("double").alias("_b"), F.col(tie_break).cast("long").alias("_t"))
    order = [F.col("_g").asc(), F.col("_b").asc_nulls_first(), F.col("_t").asc()]
    ranged = base.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = write_and_reload(ranged.withColumn("_pid", F.spark_partition_id()), f"{folder}/placed")
    # a window sees the rows of one group in one range partition; nulls sort lowest and are equal
    within = Window.partitionBy("_pid", "_g")
    numbered = placed.withColumn("_bk", F.coalesce("_b", F.lit(float("-inf")))).withColumns(
        {
            "_pos": F.row_number().over(within.orderBy("_bk", "_t")) - 1,
            "_less": F.rank().over(within.orderBy("_bk")) - 1,
        }
    )
    runs = placed.groupBy("_pid", "_g", F.coalesce("_b", F.lit(float("-inf"))).alias("_bk")).agg(F.count("*").alias("_run"))
    summaries = runs.groupBy("_pid", "_g").agg(
        F.sum("_run").alias("_count"), F.min("_bk").alias("_first"), F.max("_bk").alias("_last"), F.max_by("_run", "_bk").alias("_last_run")
    )
    by_pid = Window.partitionBy("_g").orderBy("_pid")
    prior = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    same_end = Window.partitionBy("_g", "_last").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (
        summaries.withColumn("_before", F.coalesce(F.sum("_count").over(prior), F.lit(0)))
        .withColumn("_total", F.sum("_count").over(Window.partitionBy("_g")))
        .withColumn("_chain", F.sum("_last_run").over(same_end))
        .withColumn("_prev_last", F.lag("_last").over(by_pid))
        .withColumn("_prev_chain", F.lag("_chain").over(by_pid))
        .select(
            "_pid",
            "_g",
            "_before",
            "_total",
            "_first",
            F.when(F.col("_prev_last") == F.col("_first"), F.col("_prev_chain")).otherwise(F.lit(0)).alias("_eq_before"),
        )
    )
    offsets = write_and_reload(offsets, f"{folder}/offsets")
    if offsets.count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    rows = numbered.select("_pid", "_g", "_b", "_t", "_pos", "_less")
    joined = rows.join(offsets, ["_pid", "_g"])
    b_key = F.coalesce(F.col("_b"), F.lit(float("-inf")))
    less = F.col("_before") - F.when(b_key == F.col("_first"), F.col("_eq_before")).otherwise(F.lit(0)) + F.col("_less")
    position = F.col("_before") + F.col("_pos")
    n = F.col("_total")
    q, m = F.floor(n / 4), n % 4
    s1 = q + F.when(m >= 1, 1).otherwise(0)
    s2 = s1 + q + F.when(m >= 2, 1).otherwise(0)
    s3 = s2 + q + F.when(m >= 3, 1).otherwise(0)
    quartile = F.when(position < s1, 1).when(position < s2, 2).when(position < s3, 3).otherwise(4)
    ranked = joined.select(
        F.col("_t").alias(tie_break),
        position.alias("position"),
        F.when(n > 1, less.cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0)).alias("pct_rank"),
        quartile.cast("int").alias("quartile"),
        F.when(F.col("_g") != "0", F.substr("_g", F.lit(2))).alias("_group"),
        F.col("_b").alias("_value"),
    )
    at_hand = {name: own for name, kind, own in ((group, "string", "_group"), (value, "double", "_value")) if dict(df.dtypes)[name] == kind}
    if set(keep) <= {tie_break, *at_hand}:
        return ranked.select(tie_break, *[F.col(at_hand[c]).alias(c) for c in keep if c != tie_break], "position", "pct_rank", "quartile")
    ranked = ranked.drop("_group", "_value")
    carried = df.select(tie_break, *[c for c in keep if c != tie_break])
    return carried.join(ranked, tie_break)


def with_position(df: DataFrame, order: list[Column], tables: StageTables, label: str) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2, ... in the given order.

    Rows are dealt out by range and sorted per partition; the rows of earlier
    partitions are then added.  That table has one row per partition, so it is
    broadcast.  Rows that tie in the whole order take their positions in any order.
    A column of ``df`` named ``position`` is replaced.
    """
    placed = tables.keep(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()),
        label,
    )
    part = F.shiftright("position", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.col("position").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("position", within + F.col("_start"))
        .drop("_part", "_start")
    )


def totals_below(df: DataFrame, group: str, value: str, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_below``: the measure's total over the group's rows with a smaller value.

    A group holds each value once.  Rows are range-partitioned, so a group of any size is
    spread over tasks; each partition adds the totals of those before it.
    """
    ranged = df.repartitionByRange(group, value).withColumn("_pid", F.spark_partition_id())
    placed = write_and_reload(ranged, f"{new_run_folder(df.sparkSession, 'totals')}/placed")
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition and group
    sums = placed.groupBy("_pid", group).agg(*[F.sum(m).alias(m) for m in measures])
    offsets = sums.select("_pid", group, *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_{m}") for m in measures])
    running = placed.withColumns({f"{m}_below": F.coalesce(F.sum(m).over(within), F.lit(0)) for m in measures})
    joined = running.join(offsets, ["_pid", group])
    return joined.select(*df.columns, *[(F.col(f"{m}_below") + F.col(f"_{m}")).alias(f"{m}_below") for m in measures])


def running_total_head(
    df: DataFrame, group: str, order: str, value: str, n: int, places: int = 2
) -> DataFrame:
    """The first ``n`` rows by (group nulls first, order) with the running sum of
    ``value`` within the group.

    Those rows hold every earlier row of their own group, so the window only
    needs the ``n`` rows a distributed top-k returns.  What ``places`` decimals hold is
    summed exactly, so it does not depend on summation order; values of any size count in full.
    """
    head = df.orderBy(F.col(group).asc_nulls_first(), F.col(order).asc()).limit(n)
    w = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = scaled_total(F.col(value), places).over(w).cast("double") / float(10**places)
    running = exact + rest_total(F.col(value), places).over(w)
    return head.select(group, order, value, running.alias("running_total")).orderBy(
        F.col(group).asc_nulls_first(), F.col(order).asc()
    )
