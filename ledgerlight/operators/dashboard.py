"""Saved dashboard selections ("slices") over the priced customer table.

A slice holds the customers whose country, gender, value segment and product
count are each in the slice's lists and whose age lies in its bounds.  Instead
of pairing every customer with every slice, customers are first aggregated
into cells of (country, gender, segment, products, age) -- a few thousand rows
at any portfolio size -- and the slices, exploded into the same cell keys, are
joined to those cells with an equi-join.  Every figure is a sum of per-cell
sums, so the work grows with the customers once, not once per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.bins import bucketize
from ledgerlight.functions.money import rest_total, scaled_total
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.operators.churn import churn_rate
from ledgerlight.operators.segments import risk_score
from ledgerlight.rules import AGE_BANDS, CHURN_RISK

CELL_KEYS = ("Geography", "Gender", "ValueSegment", "NumOfProducts")
# Slice-to-cell pairs shipped to every task as a broadcast; more are shuffled.
BROADCAST_SLICE_CELLS = 1_000_000


def slice_cells(slices: DataFrame) -> DataFrame:
    """One row per (slice, country, gender, segment, product count) the slice admits.

    Lists are de-duplicated first, so a repeated element changes nothing; an
    empty list admits nothing.
    """
    return (
        slices.select(
            "slice_id", "age_min", "age_max",
            F.explode(F.array_distinct("countries")).alias("Geography"),
            "genders", "value_segments", "product_counts",
        )
        .select("slice_id", "age_min", "age_max", "Geography",
                F.explode(F.array_distinct("genders")).alias("Gender"), "value_segments", "product_counts")
        .select("slice_id", "age_min", "age_max", "Geography", "Gender",
                F.explode(F.array_distinct("value_segments")).alias("ValueSegment"), "product_counts")
        .select("slice_id", "age_min", "age_max", "Geography", "Gender", "ValueSegment",
                F.explode(F.array_distinct("product_counts")).alias("NumOfProducts"))
    )


def _sized(df: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def in_slice(customers_or_cells: DataFrame, slices: DataFrame) -> DataFrame:
    """Equi-join rows keyed by the cell columns and Age to the slices admitting them."""
    cells = _sized(slice_cells(slices), BROADCAST_SLICE_CELLS)
    joined = customers_or_cells.join(cells, list(CELL_KEYS))
    return joined.where(F.col("Age").between(F.col("age_min"), F.col("age_max")))


def filter_customers(enriched: DataFrame, slice_row) -> DataFrame:
    """Customers in one saved selection (a row of the slices table)."""
    cond = (
        F.col("Geography").isin(list(slice_row["countries"]) or [None])
        & F.col("Gender").isin(list(slice_row["genders"]) or [None])
        & F.col("ValueSegment").isin(list(slice_row["value_segments"]) or [None])
        & F.col("NumOfProducts").isin(list(slice_row["product_counts"]) or [None])
        & F.col("Age").between(int(slice_row["age_min"]), int(slice_row["age_max"]))
    )
    return enriched.where(F.coalesce(cond, F.lit(False)))


def _cell_sums(enriched: DataFrame, extra_keys: dict[str, Column] | None = None) -> DataFrame:
    keys = [F.col(k) for k in CELL_KEYS] + [F.col("Age")]
    extra = extra_keys or {}
    base = enriched.select(*keys, *[v.alias(k) for k, v in extra.items()],
                           "IsActiveMember", "Exited", "Balance", "CreditScore", "EstimatedAnnualRevenue")
    return base.groupBy(*CELL_KEYS, "Age", *extra.keys()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("IsActiveMember").alias("active"),
        F.sum("Exited").alias("churned"),
        F.count("Exited").alias("exited_known"),
        scaled_total(F.col("Balance")).alias("balance_e4"),
        rest_total(F.col("Balance")).alias("balance_rest"),
        F.count("Balance").alias("balance_known"),
        scaled_total(F.col("CreditScore")).alias("score_e4"),
        rest_total(F.col("CreditScore")).alias("score_rest"),
        F.count("CreditScore").alias("score_known"),
        scaled_total(F.col("EstimatedAnnualRevenue"), 2).alias("revenue_e2"),
        rest_total(F.col("EstimatedAnnualRevenue"), 2).alias("revenue_rest"),
        F.count("EstimatedAnnualRevenue").alias("revenue_known"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def slice_kpis(enriched: DataFrame, slices: DataFrame) -> DataFrame:
    """Headline figures per saved selection; every figure is 0 for an empty slice."""
    per_slice = in_slice(_cell_sums(enriched), slices).groupBy("slice_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("active").alias("active"),
        F.sum("churned").alias("churned"),
        F.sum("exited_known").alias("exited_known"),
        F.sum("balance_e4").alias("balance_e4"),
        F.sum("balance_rest").alias("balance_rest"),
        F.sum("balance_known").alias("balance_known"),
        F.sum("score_e4").alias("score_e4"),
        F.sum("score_rest").alias("score_rest"),
        F.sum("score_known").alias("score_known"),
        F.sum("revenue_e2").alias("revenue_e2"),
        F.sum("revenue_rest").alias("revenue_rest"),
    )
    all_slices = slices.select("slice_id")
    joined = all_slices.join(per_slice, "slice_id", "left")
    return joined.select(
        "slice_id",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active_customers"),
        _ratio(100.0 * F.col("active"), F.col("rows")).alias("active_pct"),
        (100.0 * _ratio(F.col("churned"), F.col("exited_known"))).alias("churn_rate_pct"),
        _ratio(F.col("balance_e4").cast("double") / 1e4 + F.col("balance_rest"), F.col("balance_known")).alias("avg_balance"),
        _ratio(F.col("score_e4").cast("double") / 1e4 + F.col("score_rest"), F.col("score_known")).alias("avg_credit_score"),
        F.coalesce(F.col("revenue_e2").cast("double") / 1e2 + F.col("revenue_rest"), F.lit(0.0)).alias("total_revenue"),
    )


def slice_churn_breakdown(enriched: DataFrame, slices: DataFrame) -> DataFrame:
    """Churn per slice by country, age band and product count."""
    cells = in_slice(_cell_sums(enriched), slices)
    levels = F.array(
        F.struct(F.lit("Geography").alias("dimension"), F.col("Geography").alias("segment")),
        F.struct(F.lit("AgeBand").alias("dimension"), bucketize(F.col("Age"), AGE_BANDS).alias("segment")),
        F.struct(F.lit("NumOfProducts").alias("dimension"), F.col("NumOfProducts").cast("string").alias("segment")),
    )
    stacked = cells.select("slice_id", "rows", "churned", F.explode(levels).alias("_l")).select(
        "slice_id", "_l.dimension", "_l.segment", "rows", "churned"
    ).where(F.col("segment").isNotNull())
    grouped = stacked.groupBy("slice_id", "dimension", "segment").agg(
        F.sum("rows").alias("customers"), F.sum("churned").alias("churned")
    )
    return grouped.select(
        "slice_id", "dimension", "segment", "customers",
        F.col("churned").cast("long").alias("churned"),
        churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate"),
    )


def slice_revenue_breakdown(enriched: DataFrame, slices: DataFrame) -> DataFrame:
    """Revenue per slice by country (unrounded total) and by value segment
    (total and mean rounded half to even to 2 places)."""
    cells = in_slice(_cell_sums(enriched), slices)
    levels = F.array(
        F.struct(F.lit("Geography").alias("dimension"), F.col("Geography").alias("segment")),
        F.struct(F.lit("ValueSegment").alias("dimension"), F.col("ValueSegment").alias("segment")),
    )
    stacked = cells.select("slice_id", "rows", "revenue_e2", "revenue_rest", "revenue_known", F.explode(levels).alias("_l")).select(
        "slice_id", "_l.dimension", "_l.segment", "rows", "revenue_e2", "revenue_rest", "revenue_known"
    ).where(F.col("segment").isNotNull())
    grouped = stacked.groupBy("slice_id", "dimension", "segment").agg(
        F.sum("rows").alias("customers"),
        F.sum("revenue_e2").alias("revenue_e2"),
        F.sum("revenue_rest").alias("revenue_rest"),
        F.sum("revenue_known").alias("revenue_known"),
    )
    total = grouped["revenue_e2"].cast("double") / 100.0 + grouped["revenue_rest"]
    mean = F.try_divide(total, F.col("revenue_known").cast("double"))
    is_segment = F.col("dimension") == "ValueSegment"
    return grouped.select(
        "slice_id", "dimension", "segment", "customers",
        F.when(is_segment, round_half_even(total, 2)).otherwise(total).alias("total_revenue"),
        F.when(is_segment, round_half_even(mean, 2)).alias("avg_revenue"),
    )


def top_risk_in_slice(enriched: DataFrame, slices: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` retained customers with the highest four-term risk score per slice.

    Cells partition every slice, so a slice's top ``n`` is among the top ``n`` of
    its cells: each cell is trimmed first (a partial group limit runs before the
    shuffle), then the survivors are ranked per slice.
    """
    retained = enriched.where(F.col("Exited") == 0).select(
        *CELL_KEYS, "Age", "CustomerId", "Surname", "Balance", risk_score(CHURN_RISK).alias("ChurnRiskScore")
    )
    order = [F.col("ChurnRiskScore").desc(), F.col("CustomerId").asc()]
    cell_rank = Window.partitionBy(*CELL_KEYS, "Age").orderBy(*order)
    candidates = retained.withColumn("_r", F.row_number().over(cell_rank)).where(F.col("_r") <= n).drop("_r")
    placed = in_slice(candidates, slices)
    slice_rank = Window.partitionBy("slice_id").orderBy(*order)
    ranked = placed.withColumn("rank_in_slice", F.row_number().over(slice_rank)).where(F.col("rank_in_slice") <= n)
    return ranked.select(
        "slice_id", "rank_in_slice", "CustomerId", "Surname", "Geography", "Age", "NumOfProducts", "Balance",
        "ChurnRiskScore",
    )
