"""Retention campaigns: who to reach under each churn driver, what acting on it would gain, and how well risk scores pick them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.segments import churn_probability, estimated_revenue, risk_score
from ledgerlight.operators.windows import totals_below
from ledgerlight.rules import CHURN_RISK, RETENTION_RISK


def campaign_drivers() -> dict[str, Column]:
    """Condition of each churn driver that has an outreach list."""
    return {
        "Inactive membership": F.col("IsActiveMember") == 0,
        "Single product ownership": F.col("NumOfProducts") == 1,
        "Germany geography": F.col("Geography") == "Germany",
        f"Age {CHURN_RISK.senior_age_from}+": F.col("Age") >= CHURN_RISK.senior_age_from,
        "Zero-balance accounts": F.col("Balance") == 0,
    }


def retention_lists(customers: DataFrame) -> DataFrame:
    """One row per customer with Exited = 0 and driver: CustomerId, driver, driver_count, EstimatedAnnualRevenue.

    A driver whose input is null does not apply.  ``driver_count`` is the number of lists
    that the customer is on.
    """
    applying = F.filter(F.array(*[F.when(holds, F.lit(name)) for name, holds in campaign_drivers().items()]), lambda d: d.isNotNull())
    stayed = customers.filter(F.col("Exited") == 0).withColumn("_drivers", applying)
    return stayed.select(
        "CustomerId", F.explode("_drivers").alias("driver"), F.size("_drivers").alias("driver_count"), "EstimatedAnnualRevenue"
    )


def retention_what_if(customers: DataFrame) -> DataFrame:
    """Expected churn and revenue per action and value segment, today and after the action.

    ``cross_sell`` sells a second product to holders of one, ``reactivate`` makes inactive
    customers active, and ``both`` does both for those who are both.  Revenue is expected
    revenue: what the customer brings, times the probability of staying.  Customers who left,
    or whose revenue or churn probability is unknown, are left out.
    """
    single, inactive = F.col("NumOfProducts") == 1, F.col("IsActiveMember") == 0

    def action(name: str, applies: Column, products: Column, active: Column) -> Column:
        return F.when(applies, F.struct(F.lit(name).alias("action"), products.alias("products"), active.alias("active")))

    actions = F.array(
        action("cross_sell", single, F.lit(2), F.col("IsActiveMember")),
        action("reactivate", inactive, F.col("NumOfProducts"), F.lit(1)),
        action("both", single & inactive, F.lit(2), F.lit(1)),
    )
    stayed = customers.filter("Exited = 0").withColumns({"_churn": churn_probability(), "_revenue": F.col("EstimatedAnnualRevenue")})
    known = stayed.dropna(subset=["_churn", "_revenue"])
    acted = known.withColumn("_action", F.explode(F.filter(actions, lambda a: a.isNotNull())))
    changed = acted.withColumns({"NumOfProducts": F.col("_action.products"), "IsActiveMember": F.col("_action.active")})
    after = changed.withColumns({"_churn_after": churn_probability(), "_revenue_after": estimated_revenue()})
    return after.groupBy("_action.action", "ValueSegment").agg(
        F.count("*").alias("customers"),
        F.sum("_churn").alias("churn_before"),
        F.sum("_churn_after").alias("churn_after"),
        F.sum((1 - F.col("_churn")) * F.col("_revenue")).alias("revenue_before"),
        F.sum((1 - F.col("_churn_after")) * F.col("_revenue_after")).alias("revenue_after"),
    )


def tested_scores() -> dict[str, Column]:
    """The scores that outreach may rank customers by."""
    return {
        "churn_risk_score": risk_score(CHURN_RISK),
        "retention_risk_score": risk_score(RETENTION_RISK),
        "churn_probability": churn_probability(),
        "HighRiskChurn": F.col("HighRiskChurn").cast("int"),
    }


def risk_score_backtest(customers: DataFrame) -> DataFrame:
    """How well each score tells customers who left from those who stayed: one row per score.

    ``auc`` is the share of pairs of one who left and one who stayed in which the former
    scores higher, ties counting half.  ``top_tenth_capture`` is the share of those who left
    found in the highest-scoring tenth, which takes customers tied at its edge in proportion.
    Both come from counts per distinct score, so no pair is ever formed.
    """
    scores = tested_scores()
    stacked = F.array(*[F.struct(F.lit(name).alias("score"), value.cast("double").alias("value")) for name, value in scores.items()])
    rows = customers.filter("Exited IN (0, 1)").select(F.explode(stacked).alias("_s"), "Exited").select("_s.*", "Exited").dropna()
    counts = rows.groupBy("score", "value").agg(F.count("*").alias("rows"), F.sum("Exited").alias("left"))
    placed = totals_below(counts.withColumn("stayed", F.col("rows") - F.col("left")), "score", "value", ["rows", "stayed"])
    totals = counts.groupBy("score").agg(F.sum("rows").alias("customers"), F.sum("left").alias("churned"))
    # twice the pairs won, as whole numbers of any size
    won = F.col("left").cast("decimal(18,0)") * (2 * F.col("stayed_below") + F.col("stayed")).cast("decimal(19,0)")
    # ten times the rows of this score that the tenth still has room for
    room = F.col("customers") - 10 * (F.col("customers") - F.col("rows_below") - F.col("rows"))
    taken = F.least(F.greatest(room, F.lit(0)), 10 * F.col("rows")) / (10 * F.col("rows"))
    found = (
        placed.join(F.broadcast(totals), "score")
        .groupBy("score", "customers", "churned")
        .agg(F.sum(won).cast("double").alias("won"), F.sum(taken * F.col("left")).alias("captured"))
    )
    pairs = 2.0 * F.col("churned") * (F.col("customers") - F.col("churned"))
    names = customers.sparkSession.createDataFrame([(name,) for name in scores], "score string")
    return names.join(found, "score", "left").select(
        "score",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("churned", F.lit(0)).alias("churned"),
        F.try_divide("won", pairs).alias("auc"),
        F.try_divide("captured", F.col("churned").cast("double")).alias("top_tenth_capture"),
    )
