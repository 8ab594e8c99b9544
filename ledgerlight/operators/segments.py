"""Segments, flags, bands, revenue and risk scores of clean customers.

Thresholds are portfolio-wide balance quantiles passed in as numbers, so a
later filter never changes anyone's segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.bins import bucketize
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.operators.quantiles import exact_quantile_values
from ledgerlight.rules import (
    AGE_BANDS,
    BALANCE_BANDS,
    CHURN_RISK,
    HIGH_VALUE,
    LIFE_STAGES,
    LOW_VALUE,
    MEDIUM_VALUE,
    PROPENSITY,
    REVENUE_RATES,
    SEGMENT_RULE,
    TENURE_BANDS,
    PropensityModel,
    RevenueRates,
    RiskWeights,
    SegmentRule,
)


@dataclass(frozen=True)
class BalanceThresholds:
    """Balance quantiles behind the value segments and the premium flag."""

    low: float | None
    high: float | None
    premium: float | None


def balance_thresholds(clean: DataFrame, rule: SegmentRule = SEGMENT_RULE) -> BalanceThresholds:
    """Exact portfolio quantiles of Balance over all clean rows."""
    low, high, premium = exact_quantile_values(
        clean, "Balance", [rule.low_level, rule.high_level, rule.premium_level]
    )
    return BalanceThresholds(low, high, premium)


def _threshold(value: float | None) -> Column:
    return F.lit(value).cast("double")


def value_segment(t: BalanceThresholds, rule: SegmentRule = SEGMENT_RULE) -> Column:
    """High-Value at or above the high quantile, or at or above the low quantile with
    several products; else Medium-Value at or above the low quantile; else Low-Value.
    A null input makes its comparison false."""
    balance = F.col("Balance")
    low, high = _threshold(t.low), _threshold(t.high)
    at_low = F.coalesce(balance >= low, F.lit(False))
    at_high = F.coalesce(balance >= high, F.lit(False))
    multi = F.coalesce(F.col("NumOfProducts") >= rule.multi_product_min, F.lit(False))
    return (
        F.when(at_high | (at_low & multi), F.lit(HIGH_VALUE))
        .when(at_low, F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(LOW_VALUE))
    )


def life_stage() -> Column:
    return bucketize(F.col("Age"), LIFE_STAGES)


def high_risk_flag() -> Column:
    """Inactive and holding exactly one product; never null."""
    return F.coalesce((F.col("IsActiveMember") == 0) & (F.col("NumOfProducts") == 1), F.lit(False))


def premium_flag(t: BalanceThresholds) -> Column:
    """Balance at or above the premium quantile, holding a card and active; never null."""
    return F.coalesce(
        (F.col("Balance") >= _threshold(t.premium))
        & (F.col("HasCrCard") == 1)
        & (F.col("IsActiveMember") == 1),
        F.lit(False),
    )


def add_segments(clean: DataFrame, t: BalanceThresholds, rule: SegmentRule = SEGMENT_RULE) -> DataFrame:
    return clean.withColumns(
        {
            "ValueSegment": value_segment(t, rule),
            "LifeStageSegment": life_stage(),
            "HighRiskChurn": high_risk_flag(),
            "PremiumCustomer": premium_flag(t),
        }
    )


def band_columns() -> dict[str, Column]:
    return {
        "AgeBand": bucketize(F.col("Age"), AGE_BANDS),
        "BalanceBand": bucketize(F.col("Balance"), BALANCE_BANDS),
        "TenureBand": bucketize(F.col("Tenure"), TENURE_BANDS),
    }


def estimated_revenue(rates: RevenueRates = REVENUE_RATES) -> Column:
    """(margin * Balance + fee * products + card income * card) * activity multiplier,
    rounded to cents (ties to even).  Any null input, or an unlisted activity flag,
    gives null."""
    multiplier = None
    for flag, m in rates.activity_multiplier:
        cond = F.col("IsActiveMember") == flag
        multiplier = F.when(cond, F.lit(m)) if multiplier is None else multiplier.when(cond, F.lit(m))
    gross = (
        F.lit(rates.balance_margin) * F.col("Balance")
        + F.lit(rates.fee_per_product) * F.col("NumOfProducts")
        + F.lit(rates.card_income) * F.col("HasCrCard")
    )
    return round_half_even(gross * multiplier, 2)


def add_revenue(df: DataFrame, rates: RevenueRates = REVENUE_RATES) -> DataFrame:
    return df.withColumn("EstimatedAnnualRevenue", estimated_revenue(rates))


def risk_score(weights: RiskWeights = CHURN_RISK) -> Column:
    """Additive churn-risk score; a term whose input is null adds nothing."""

    def term(cond: Column, w: int) -> Column:
        return F.when(cond, F.lit(w)).otherwise(F.lit(0))

    score = (
        term(F.col("IsActiveMember") == 0, weights.inactive)
        + term(F.col("NumOfProducts") == 1, weights.single_product)
        + term(F.col("Age") >= weights.senior_age_from, weights.senior_age)
    )
    if weights.include_zero_balance:
        score = score + term(F.col("Balance") == 0, weights.zero_balance)
    return score.cast("int")


def propensity_terms(model: PropensityModel = PROPENSITY) -> dict[str, tuple[float, Column]]:
    """Weight and value of each term of the fixed churn model; the log-odds are the sum of their products."""

    def ind(cond: Column) -> Column:
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    return {
        "intercept": (model.intercept, F.lit(1.0)),
        "age": (model.age_coef, F.col("Age") - F.lit(model.age_center)),
        "inactive": (model.inactive, ind(F.col("IsActiveMember") == 0)),
        "single_product": (model.single_product, ind(F.col("NumOfProducts") == 1)),
        "three_plus_products": (model.many_products, ind(F.col("NumOfProducts") >= 3)),
        "germany": (model.germany, ind(F.col("Geography") == "Germany")),
        "female": (model.female, ind(F.col("Gender") == "Female")),
        "balance": (model.balance_coef, F.col("Balance") - F.lit(model.balance_center)),
    }


def churn_probability(model: PropensityModel = PROPENSITY) -> Column:
    """Logistic churn probability from the fixed model; null when Age or Balance is null."""
    z = reduce(Column.__add__, [F.lit(weight) * value for weight, value in propensity_terms(model).values()])
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
