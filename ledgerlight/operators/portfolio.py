"""Segment-level portfolio summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import exact_mean, exact_sum
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.operators.churn import stacked_levels


def _mean_int(c: str):
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def segment_summary(customers: DataFrame) -> DataFrame:
    """Size, mean balance, score, churn and products per value segment (2 places)."""
    grouped = customers.where(F.col("ValueSegment").isNotNull()).groupBy("ValueSegment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(exact_mean(F.col("Balance")), 2).alias("avg_balance"),
        round_half_even(exact_mean(F.col("CreditScore")), 2).alias("avg_credit_score"),
        round_half_even(_mean_int("Exited"), 2).alias("churn_rate"),
        round_half_even(_mean_int("NumOfProducts"), 2).alias("avg_products"),
    )
    return grouped.orderBy(F.col("avg_balance").desc_nulls_last(), "ValueSegment")


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers per value segment and per life stage, in one pass."""
    return (
        stacked_levels(customers, ["ValueSegment", "LifeStageSegment"])
        .groupBy("dimension", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(F.col("dimension").alias("segment_type"), "segment", "customers")
    )


def flag_prevalence(customers: DataFrame) -> DataFrame:
    n = F.count(F.lit(1)).cast("double")
    flags = F.array(
        *[
            F.struct(
                F.lit(flag).alias("flag"),
                F.count_if(F.col(flag)).alias("flagged"),
                (round_half_even(F.try_divide(F.count_if(F.col(flag)).cast("double"), n), 3) * 100.0).alias("pct"),
            )
            for flag in ("HighRiskChurn", "PremiumCustomer")
        ]
    )
    return customers.agg(flags.alias("_f")).select(F.explode("_f").alias("_f")).select("_f.*")


def segment_deep_dive(customers: DataFrame) -> DataFrame:
    both = customers.where(F.col("ValueSegment").isNotNull() & F.col("LifeStageSegment").isNotNull())
    return both.groupBy("ValueSegment", "LifeStageSegment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(_mean_int("Exited"), 3).alias("churn_rate"),
        round_half_even(exact_mean(F.col("Balance")), 3).alias("avg_balance"),
        round_half_even(exact_sum(F.col("EstimatedAnnualRevenue"), 2), 3).alias("total_revenue"),
    )
