"""Revenue breakdowns of priced customers.

Totals use exact scaled sums (see :mod:`ledgerlight.functions.money`), so they
do not change with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import exact_sum
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.operators.segments import churn_probability

REVENUE = "EstimatedAnnualRevenue"


def revenue_sum(c: str = REVENUE) -> Column:
    """Exact sum of revenue values (already whole cents), nulls skipped."""
    return exact_sum(F.col(c), 2)


def revenue_total(df: DataFrame) -> DataFrame:
    return df.agg(
        F.coalesce(round_half_even(revenue_sum(), 2), F.lit(0.0)).alias("total_estimated_revenue")
    )


def revenue_by(df: DataFrame, dimension: str | Column, name: str | None = None, order: bool = True) -> DataFrame:
    """Customers, total and mean revenue per non-null value (both rounded half to
    even to 2 places), largest total first."""
    key = F.col(dimension) if isinstance(dimension, str) else dimension
    out_name = name or (dimension if isinstance(dimension, str) else "segment")
    grouped = (
        df.select(key.alias(out_name), REVENUE)
        .where(F.col(out_name).isNotNull())
        .groupBy(out_name)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            revenue_sum().alias("_total"),
            F.count(REVENUE).alias("_priced"),
        )
    )
    out = grouped.select(
        out_name,
        "customers",
        round_half_even(F.col("_total"), 2).alias("total_revenue"),
        round_half_even(F.try_divide(F.col("_total"), F.col("_priced").cast("double")), 2).alias(
            "avg_revenue_per_customer"
        ),
    )
    if order:
        out = out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col(out_name).asc())
    return out


def top_revenue_segments(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (ValueSegment, LifeStageSegment) pairs with the largest total revenue."""
    pairs = (
        df.where(F.col("ValueSegment").isNotNull() & F.col("LifeStageSegment").isNotNull())
        .groupBy("ValueSegment", "LifeStageSegment")
        .agg(F.count(F.lit(1)).alias("customers"), round_half_even(revenue_sum(), 2).alias("total_revenue"))
    )
    order = [F.col("total_revenue").desc_nulls_last(), F.col("ValueSegment"), F.col("LifeStageSegment")]
    top = pairs.orderBy(*order).limit(n)
    # the window runs over the n rows left after the limit
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ValueSegment",
        "LifeStageSegment",
        "customers",
        "total_revenue",
    )


def revenue_hierarchy(df: DataFrame) -> DataFrame:
    """Revenue per value segment and, inside it, per life stage, with segment
    subtotals and no grand total (a rollup in one shuffle)."""
    both = df.where(F.col("ValueSegment").isNotNull() & F.col("LifeStageSegment").isNotNull())
    rolled = both.rollup("ValueSegment", "LifeStageSegment").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("customers"),
        revenue_sum().alias("total_revenue"),
    )
    return rolled.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, 2).otherwise(1).cast("int").alias("level"),
        "ValueSegment",
        "LifeStageSegment",
        "customers",
        "total_revenue",
    )


def revenue_at_risk(customers: DataFrame) -> DataFrame:
    """Revenue of the customers who stayed, and what of it churn is expected to take, per value segment and life stage.

    Each customer's revenue counts by the probability of the fixed churn model.  Customers
    without segment, life stage, revenue or probability are left out.
    """
    stayed = customers.filter(F.col("Exited") == 0).withColumn("_p", churn_probability())
    known = stayed.dropna(subset=["ValueSegment", "LifeStageSegment", REVENUE, "_p"])
    return known.groupBy("ValueSegment", "LifeStageSegment").agg(
        F.count("*").alias("customers"),
        revenue_sum().alias("total_revenue"),
        F.sum(F.col("_p") * F.col(REVENUE)).alias("revenue_at_risk"),
    )


def revenue_by_life_stage(customers: DataFrame) -> DataFrame:
    """Revenue of each value segment by life stage, and its share of the whole portfolio's revenue.

    The whole includes customers without a segment or life stage.  Shares are null when it is 0.
    """
    parts = customers.groupBy("ValueSegment", "LifeStageSegment").agg(
        F.count("*").alias("customers"), F.coalesce(revenue_sum(), F.lit(0.0)).alias("_revenue")
    )
    # a dozen parts at most, so the window over all of them is small
    shared = parts.withColumn("_whole", F.sum("_revenue").over(Window.partitionBy()))
    total = round_half_even(F.col("_revenue"), 2).alias("total_revenue")
    share = F.try_divide(F.col("_revenue"), F.col("_whole")).alias("portfolio_share")
    found = shared.dropna(subset=["ValueSegment", "LifeStageSegment"]).select("ValueSegment", "LifeStageSegment", "customers", total, share)
    return found.orderBy("ValueSegment", F.desc("total_revenue"), "LifeStageSegment")
