"""Profiles of the customer table: the data behind the exploratory charts.

Small per-column statistics (minimum, maximum, row count) come to the driver
as one aggregate row and enter the plans as literals; everything per customer
stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import exact_mean
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.operators.churn import stacked_levels
from ledgerlight.operators.quantiles import exact_quantiles
from ledgerlight.rules import HISTOGRAM_BINS

NUMERIC_PROFILE = ("Age", "Balance", "CreditScore", "EstimatedSalary")


def value_counts(df: DataFrame, by_count: Sequence[str] = ("Gender", "Geography"),
                 by_value: Sequence[str] = ("NumOfProducts",)) -> DataFrame:
    """Frequency of each non-null value; ``by_count`` columns list the most frequent
    first, ``by_value`` columns list values in ascending order."""
    cols = list(by_count) + list(by_value)
    counts = (
        stacked_levels(df, cols)
        .withColumn("_num", F.col("segment").try_cast("long"))
        .groupBy("dimension", "segment")
        .agg(F.count(F.lit(1)).alias("rows"), F.first("_num").alias("_num"))
    )
    order_kind = F.when(F.col("dimension").isin(list(by_value)), 1).otherwise(0)
    return counts.orderBy(
        F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("dimension")),
        F.when(order_kind == 0, -F.col("rows")),
        F.col("_num"),
        F.col("segment"),
    ).select(F.col("dimension").alias("column_name"), F.col("segment").alias("value"), "rows")


def value_shares(df: DataFrame, columns: Sequence[str] = ("Gender", "IsActiveMember")) -> DataFrame:
    """Percentage per non-null value: 100 * (share rounded half to even to 3 places)."""
    counts = stacked_levels(df, columns).groupBy("dimension", "segment").agg(F.count(F.lit(1)).alias("n"))
    totals = stacked_levels(df, columns).groupBy("dimension").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(F.broadcast(totals), "dimension").select(
        F.col("dimension").alias("column_name"),
        F.col("segment").alias("value"),
        (round_half_even(F.col("n") / F.col("total"), 3) * 100.0).alias("pct"),
    )


STATUS_LABELS = (
    ("IsActiveMember", ((1, "Active"), (0, "Inactive"))),
    ("Exited", ((1, "Churned"), (0, "Retained"))),
)


def status_label(column: str) -> Column:
    """The label of a flag's value; null for an unlisted one."""
    return F.coalesce(*[F.when(F.col(column) == value, F.lit(text)) for value, text in dict(STATUS_LABELS)[column]])


def status_split(df: DataFrame) -> DataFrame:
    """Counts and unrounded shares of the labelled values of two flags."""
    parts = [F.struct(F.lit(column).alias("column_name"), status_label(column).alias("label")) for column, _ in STATUS_LABELS]
    stacked = df.select(F.explode(F.array(*parts)).alias("_s")).select("_s.*").where(F.col("label").isNotNull())
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = stacked.groupBy("column_name").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "label", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def _stack_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_s")
    ).select("_s.column_name", "_s.value")


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column; a column without values counts 0."""
    stacked = _stack_numeric(df, columns)
    moments = stacked.groupBy("column_name").agg(
        F.count("value").alias("count"),
        exact_mean(F.col("value")).alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(stacked.where(F.col("value").isNotNull()), "value", [0.25, 0.5, 0.75], by=["column_name"], names=["p25", "p50", "p75"])
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(moments, "column_name", "left").join(quartiles, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def zero_balance_share(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(F.col("Balance") == 0).alias("zero_balance_rows"),
        round_half_even(
            F.try_divide(F.count_if(F.col("Balance") == 0).cast("double"), F.count(F.lit(1)).cast("double")), 3
        ).alias("share"),
    )


def bounds_of(columns: Sequence[str]) -> list[Column]:
    """Aggregates ``<column>_min`` and ``<column>_max`` of each column."""
    return [f(F.col(c).cast("double")).alias(f"{c}_{name}") for c in columns for name, f in (("min", F.min), ("max", F.max))]


def histograms(df: DataFrame, spec: Sequence[tuple[str, int]] = HISTOGRAM_BINS, bounds: Row | None = None) -> DataFrame:
    """Equal-width bins per column from its minimum to its maximum.

    The maximum lands in the last bin, empty bins are listed, a constant column has one
    bin and a column without values none.  All columns are counted in one pass, after
    one for ``bounds`` where they are not given.
    """
    bounds = bounds or df.agg(*bounds_of([c for c, _ in spec])).first()
    edges, places = [], []
    for column, bins in spec:
        low, high = bounds[f"{column}_min"], bounds[f"{column}_max"]
        if low is None:
            continue
        bins, width, x = (bins if high > low else 1), high - low, F.col(column).cast("double")
        place = F.least(F.floor((x - low) * bins / width), F.lit(bins - 1)) if width else F.lit(0)
        places.append(F.struct(F.lit(column).alias("column_name"), F.when(x.isNotNull(), place).cast("int").alias("bin")))
        edges += [(column, b, low + b * width / bins, low + (b + 1) * width / bins) for b in range(bins)]
    listed = df.sparkSession.createDataFrame(edges, "column_name string, bin int, lower double, upper double")
    if not edges:
        return listed.withColumn("rows", F.lit(0).cast("long"))
    counts = df.select(F.inline(F.array(*places))).where("bin is not null").groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    # no more rows than the bins asked for
    return listed.join(F.broadcast(counts), ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def box_stats(df: DataFrame, group: str = "Geography", value: str = "CreditScore") -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of ``value`` per group.

    Rows are first counted by group and value.  Scores take about a thousand values, so what
    follows works on a small table however many customers there are; for a column with
    values without number use :func:`~ledgerlight.operators.quantiles.exact_quantiles`.
    """
    data = df.select(group, F.col(value).cast("double").alias("v")).dropna()
    counts = data.groupBy(group, "v").agg(F.count("*").alias("rows"))
    in_group = Window.partitionBy(group)
    counts = counts.withColumns({"_upto": F.sum("rows").over(in_group.orderBy("v")), "_n": F.sum("rows").over(in_group)})

    def quartile(level: float) -> Column:
        at = F.lit(level) * (F.col("_n") - 1).cast("double")
        low, high = (F.min(F.when(F.col("_upto") > rank, F.col("v"))).over(in_group) for rank in (F.floor(at), F.ceil(at)))
        return low + (at - F.floor(at).cast("double")) * (high - low)

    boxed = counts.withColumns({name: quartile(level) for name, level in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("v").between(F.col("q1") - reach, F.col("q3") + reach)
    return boxed.groupBy(group, "q1", "median", "q3").agg(
        F.sum("rows").alias("customers"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("rows"))).alias("outliers"),
    ).select(group, "customers", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def scatter_sample(df: DataFrame, n: int = 2000, seed: int = 1, key: str = "CustomerId") -> DataFrame:
    """A repeatable sample of exactly ``min(n, rows)`` customers.

    Customers are ordered by a 64-bit hash of (key, seed): the choice ignores
    their values, gives each an equal chance, and does not depend on how the
    data is split.  The top ``n`` is taken with a distributed top-k.
    """
    return (
        df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))
        .limit(n)
        .select(key, "EstimatedSalary", "Balance", "Exited")
    )


def table_preview(clean_with_order: DataFrame, columns: Sequence[str], n: int = 5, order: str = "SourceLine") -> DataFrame:
    """Shape of the table plus its first ``n`` rows in delivered order."""
    rows = clean_with_order.count()
    head = clean_with_order.orderBy(order).limit(n)
    # the window numbers the n rows left after the limit
    return head.select(
        F.row_number().over(Window.orderBy(order)).alias("position"),
        F.lit(rows).cast("long").alias("row_count"),
        F.lit(len(columns)).cast("int").alias("column_count"),
        *columns,
    )


def filter_domains(df: DataFrame, columns: Sequence[str] = ("Geography", "Gender", "ValueSegment", "NumOfProducts"),
                   age: str = "Age") -> DataFrame:
    """Distinct non-null values of the filter columns, then the age range."""
    values = stacked_levels(df, columns).distinct().select(
        F.col("dimension").alias("column_name"), F.col("segment").alias("value")
    )
    bounds = df.agg(F.min(age).alias("lo"), F.max(age).alias("hi")).select(
        F.explode(F.array(
            F.struct(F.lit("AgeMin").alias("column_name"), F.col("lo").cast("string").alias("value")),
            F.struct(F.lit("AgeMax").alias("column_name"), F.col("hi").cast("string").alias("value")),
        )).alias("_b")
    ).select("_b.*")
    return values.unionByName(bounds)
