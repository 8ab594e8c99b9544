"""The seventeen business questions and the four reporting views.

Each takes the priced customer table (and a dimension where it joins one) and
returns a DataFrame.  Percentages and averages use SQL-style rounding, half
away from zero; money sums are exact (see :mod:`ledgerlight.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import exact_mean, exact_sum
from ledgerlight.functions.rounding import round_half_away
from ledgerlight.operators.segments import risk_score
from ledgerlight.operators.windows import rank_within_groups, running_total_head
from ledgerlight.rules import CHURN_RISK, HIGH_VALUE, RETENTION_RISK, TENURE_BANDS, WEALTH_TIERS

REVENUE = "EstimatedAnnualRevenue"


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def _money_total(c: str = REVENUE) -> Column:
    return exact_sum(F.col(c), 2)


def total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


def avg_balance(customers: DataFrame) -> DataFrame:
    return customers.agg(round_half_away(exact_mean(F.col("Balance")), 2).alias("avg_balance"))


def avg_salary(customers: DataFrame) -> DataFrame:
    return customers.agg(round_half_away(exact_mean(F.col("EstimatedSalary")), 2).alias("avg_salary"))


def customers_by_country(customers: DataFrame) -> DataFrame:
    return (
        customers.groupBy(F.col("Geography").alias("country"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("country").asc_nulls_first())
    )


def customers_by_gender(customers: DataFrame) -> DataFrame:
    counts = customers.groupBy(F.col("Gender").alias("gender")).agg(F.count(F.lit(1)).alias("customer_count"))
    total = customers.count()
    return counts.select(
        "gender", "customer_count", round_half_away(_pct(F.col("customer_count"), F.lit(total)), 2).alias("pct_of_total")
    ).orderBy(F.col("customer_count").desc(), F.col("gender").asc_nulls_first())


def churn_rate_pct(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.sum("Exited").cast("long").alias("churned_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).select(
        "churned_customers",
        "total_customers",
        round_half_away(_pct(F.col("churned_customers"), F.col("total_customers")), 2).alias("churn_rate_pct"),
    )


def active_share(customers: DataFrame) -> DataFrame:
    s = customers.agg(F.coalesce(F.sum("IsActiveMember"), F.lit(0)).alias("a"), F.count(F.lit(1)).alias("n"))
    return s.select(
        round_half_away(_pct(F.col("a"), F.col("n")), 2).alias("active_pct"),
        round_half_away(_pct(F.col("n") - F.col("a"), F.col("n")), 2).alias("inactive_pct"),
    )


def wealth_tier() -> Column:
    out = None
    for threshold, label in WEALTH_TIERS.tiers:
        cond = F.col("Balance") >= threshold
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(WEALTH_TIERS.default))


def top_balances(customers: DataFrame, n: int = 10) -> DataFrame:
    return (
        customers.orderBy(F.col("Balance").desc_nulls_last(), F.col("CustomerId").asc())
        .limit(n)
        .select("CustomerId", "Surname", "Geography", "Balance", REVENUE, wealth_tier().alias("wealth_tier"))
    )


def low_credit_countries(customers: DataFrame, threshold: float = 660.0) -> DataFrame:
    grouped = customers.groupBy(F.col("Geography").alias("country")).agg(
        exact_mean(F.col("CreditScore")).alias("_mean"), F.count(F.lit(1)).alias("customers")
    )
    return (
        grouped.where(F.col("_mean") < threshold)
        .select("country", round_half_away(F.col("_mean"), 1).alias("avg_credit_score"), "customers")
        .orderBy(F.col("avg_credit_score").asc(), F.col("country").asc_nulls_first())
    )


def revenue_by_bundle(customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the product catalog (a fixed handful of rows, broadcast)."""
    joined = customers.join(F.broadcast(catalog.select("NumOfProducts", "ProductBundleName")), "NumOfProducts")
    grouped = joined.groupBy("ValueSegment", "ProductBundleName").agg(
        F.count(F.lit(1)).alias("customers"), _money_total().alias("_total"), F.count(REVENUE).alias("_priced")
    )
    return grouped.select(
        "ValueSegment",
        "ProductBundleName",
        "customers",
        round_half_away(F.col("_total"), 2).alias("total_revenue"),
        round_half_away(F.try_divide(F.col("_total"), F.col("_priced").cast("double")), 2).alias(
            "avg_revenue_per_customer"
        ),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "ValueSegment", "ProductBundleName")


def multi_product(customers: DataFrame) -> DataFrame:
    return (
        customers.where(F.col("NumOfProducts") >= 2)
        .select(
            "CustomerId",
            "Surname",
            "NumOfProducts",
            F.when(F.col("NumOfProducts") >= 3, F.lit("Deeply Cross-Sold")).otherwise(F.lit("Multi-Product")).alias(
                "multi_product_tier"
            ),
        )
        .orderBy(F.col("NumOfProducts").desc(), F.col("CustomerId").asc())
    )


def top_churn_risk(customers: DataFrame, n: int = 25) -> DataFrame:
    scored = customers.where(F.col("Exited") == 0).withColumn("churn_risk_score", risk_score(CHURN_RISK))
    return scored.orderBy(F.col("churn_risk_score").desc(), F.col("CustomerId").asc()).limit(n).select(
        "CustomerId", "Surname", "Geography", "Age", "NumOfProducts", "IsActiveMember", "churn_risk_score"
    )


def country_kpis(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate per country first; the revenue rank then runs over a few rows."""
    joined = customers.join(F.broadcast(countries.select("Geography", "Region")), "Geography")
    grouped = joined.groupBy("Geography", "Region").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.col("Balance")).alias("_bal"),
        F.sum("Exited").alias("_churned"),
        _money_total().alias("_rev"),
    ).select(
        "Geography",
        "Region",
        "customers",
        round_half_away(F.col("_bal"), 2).alias("avg_balance"),
        round_half_away(_pct(F.col("_churned"), F.col("customers")), 2).alias("churn_rate_pct"),
        round_half_away(F.col("_rev"), 2).alias("total_revenue"),
    )
    # one row per listed country: the unpartitioned rank window sees only those rows
    rank = F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last()))
    return grouped.withColumn("revenue_rank", rank.cast("int")).orderBy("revenue_rank", "Geography")


def balance_rank_in_country(customers: DataFrame) -> DataFrame:
    ranked = rank_within_groups(customers, "Geography", "Balance", "CustomerId", keep=("Geography", "Balance"))
    return ranked.select(
        "CustomerId",
        "Geography",
        "Balance",
        round_half_away(F.col("pct_rank"), 3).alias("balance_percentile_in_country"),
        F.col("quartile").alias("balance_quartile_in_country"),
    ).orderBy(F.col("Geography").asc_nulls_first(), F.col("Balance").desc_nulls_last(), F.col("CustomerId"))


def running_revenue(customers: DataFrame, n: int = 50) -> DataFrame:
    out = running_total_head(customers, "Geography", "CustomerId", REVENUE, n)
    return out.withColumnRenamed("running_total", "running_revenue_in_country")


def tenure_band_sql_rule() -> Column:
    """SQL tenure bands: a missing tenure falls to the last band."""
    labels = TENURE_BANDS.labels
    t = F.col("Tenure")
    return (
        F.when(t <= 2, F.lit(labels[0])).when(t <= 5, F.lit(labels[1])).when(t <= 8, F.lit(labels[2])).otherwise(
            F.lit(labels[3])
        )
    )


def churn_by_tenure_band_pct(customers: DataFrame) -> DataFrame:
    grouped = customers.groupBy(tenure_band_sql_rule().alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("Exited").alias("_churned")
    )
    return grouped.select(
        "tenure_band", "customers", round_half_away(_pct(F.col("_churned"), F.col("customers")), 2).alias("churn_rate_pct")
    ).orderBy(F.col("churn_rate_pct").desc_nulls_last(), "tenure_band")


def retention_priority(customers: DataFrame, n: int = 20, min_score: int = 3) -> DataFrame:
    scored = customers.where((F.col("Exited") == 0) & (F.col("ValueSegment") == HIGH_VALUE)).withColumn(
        "churn_risk_score", risk_score(RETENTION_RISK)
    )
    return (
        scored.where(F.col("churn_risk_score") >= min_score)
        .orderBy(F.col(REVENUE).desc_nulls_last(), F.col("CustomerId").asc())
        .limit(n)
        .select("CustomerId", "Surname", "Geography", "Balance", REVENUE, "churn_risk_score")
    )


def country_summary_view(customers: DataFrame) -> DataFrame:
    grouped = customers.groupBy(F.col("Geography").alias("country")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("Exited").cast("long").alias("churned_customers"),
        exact_mean(F.col("Balance")).alias("_bal"),
        exact_mean(F.col("CreditScore")).alias("_score"),
        _money_total().alias("_rev"),
    )
    return grouped.select(
        "country",
        "total_customers",
        "churned_customers",
        round_half_away(_pct(F.col("churned_customers"), F.col("total_customers")), 2).alias("churn_rate_pct"),
        round_half_away(F.col("_bal"), 2).alias("avg_balance"),
        round_half_away(F.col("_score"), 1).alias("avg_credit_score"),
        round_half_away(F.col("_rev"), 2).alias("total_estimated_revenue"),
    )


def segment_summary_view(customers: DataFrame) -> DataFrame:
    grouped = customers.groupBy(
        F.col("ValueSegment").alias("value_segment"), F.col("LifeStageSegment").alias("life_stage_segment")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.col("Balance")).alias("_bal"),
        F.sum("Exited").alias("_churned"),
        _money_total().alias("_rev"),
    )
    return grouped.select(
        "value_segment",
        "life_stage_segment",
        "customers",
        round_half_away(F.col("_bal"), 2).alias("avg_balance"),
        round_half_away(_pct(F.col("_churned"), F.col("customers")), 2).alias("churn_rate_pct"),
        round_half_away(F.col("_rev"), 2).alias("total_estimated_revenue"),
    )


def churn_risk_watchlist_view(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("Exited") == 0).select(
        "CustomerId", "Surname", "Geography", "Age", "Balance", "NumOfProducts", "IsActiveMember", REVENUE,
        risk_score(CHURN_RISK).alias("churn_risk_score"),
    )


def premium_customers_view(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("PremiumCustomer")).select(
        "CustomerId", "Surname", "Geography", "Balance", "NumOfProducts", REVENUE
    )


# Question name -> builder over the customers table; the catalogue and the report pack
# answer all of them.
QUESTIONS = {
    "q01_total_customers": total_customers,
    "q02_avg_balance": avg_balance,
    "q03_avg_salary": avg_salary,
    "q04_customers_by_country": customers_by_country,
    "q05_customers_by_gender": customers_by_gender,
    "q06_churn_rate": churn_rate_pct,
    "q07_active_share": active_share,
    "q08_top_balances": top_balances,
    "q09_low_credit_countries": low_credit_countries,
    "q11_multi_product": multi_product,
    "q12_top_churn_risk": top_churn_risk,
    "q14_balance_rank_in_country": balance_rank_in_country,
    "q15_running_revenue": running_revenue,
    "q16_churn_by_tenure_band": churn_by_tenure_band_pct,
    "q17_retention_priority": retention_priority,
}
DIMENSION_QUESTIONS = {
    "q10_revenue_by_bundle": (revenue_by_bundle, "product_catalog"),
    "q13_country_kpis": (country_kpis, "country_metadata"),
}
VIEWS = {
    "vw_country_summary": country_summary_view,
    "vw_segment_summary": segment_summary_view,
    "vw_churn_risk_watchlist": churn_risk_watchlist_view,
    "vw_premium_customers": premium_customers_view,
}
