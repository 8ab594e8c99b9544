"""Report bundles in long form: churn, revenue, exploratory charts, cleaning audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.bins import bucketize
from ledgerlight.functions.money import rest_total, scaled_total
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.operators import churn, profiling, quality, revenue
from ledgerlight.operators.cleaning import drop_null_keys, impute
from ledgerlight.rules import AGE_BANDS, BALANCE_BANDS, HISTOGRAM_BINS, TENURE_BANDS
from ledgerlight.schema import RECORD_COLUMNS
from ledgerlight.session import StageTables

CHURN_PARTS = (
    ("by_geography", "Geography", None),
    ("by_gender", "Gender", None),
    ("by_age_band", "AgeBand", AGE_BANDS),
    ("by_balance_band", "BalanceBand", BALANCE_BANDS),
    ("by_products", "NumOfProducts", None),
    ("by_tenure", "TenureBand", TENURE_BANDS),
    ("by_activity", "IsActiveMember", None),
)
_SOURCE = {"AgeBand": "Age", "BalanceBand": "Balance", "TenureBand": "Tenure"}


def _levels(cells: DataFrame, parts: list[tuple[str, str]], measures: list[str]) -> DataFrame:
    """Sums of the measures per (part, dimension, segment), from cells that hold one column per dimension.

    Cells are few, so stacking them once per part costs little.
    """
    levels = F.array(*[
        F.struct(
            F.lit(part).alias("part"),
            F.lit(dimension).alias("dimension"),
            F.col(dimension).cast("string").alias("segment"),
        )
        for part, dimension in parts
    ])
    stacked = cells.select(F.explode(levels).alias("_level"), *measures).select("_level.*", *measures)
    return stacked.where(F.col("segment").isNotNull()).groupBy("part", "dimension", "segment").agg(*[F.sum(m).alias(m) for m in measures])


def churn_report(customers: DataFrame) -> DataFrame:
    """Overall rate, seven breakdowns and the driver ranking, stacked."""
    columns = {d: bucketize(F.col(_SOURCE[d]), bins) if bins else F.col(d) for _, d, bins in CHURN_PARTS}
    columns |= {d: F.col(d) for d in churn.DRIVER_DIMENSIONS}
    cells = customers.groupBy(*[c.alias(d) for d, c in columns.items()]).agg(
        F.count(F.lit(1)).alias("rows"), F.count("Exited").alias("known"), F.sum("Exited").alias("churned")
    )
    parts = [(part, d) for part, d, _ in CHURN_PARTS] + [("driver_ranking", d) for d in churn.DRIVER_DIMENSIONS]
    levels = _levels(cells, parts, ["rows", "known", "churned"])
    # a global aggregate keeps its row when there are no customers
    overall = cells.agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"), F.sum("churned").alias("churned"))
    overall = overall.select(
        F.lit("overall_rate").alias("part"), F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("segment"), "*"
    )
    ranked = F.col("part") == "driver_ranking"
    rate = F.try_divide(F.col("churned").cast("double"), F.when(F.col("part").isin("overall_rate", "driver_ranking"), F.col("known")).otherwise(F.col("rows")).cast("double"))
    # the window sees one row per level
    base = F.max(F.when(F.col("part") == "overall_rate", round_half_even(rate, 4))).over(Window.partitionBy(F.lit(1)))
    return (
        levels.unionByName(overall)
        .where(~ranked | (F.col("known") > 0))
        .select(
            "part",
            "dimension",
            "segment",
            F.when(F.col("part").isin("overall_rate", "driver_ranking"), F.col("known")).otherwise(F.col("rows")).alias("customers"),
            F.when(~ranked, F.col("churned")).cast("long").alias("churned"),
            round_half_even(rate, 4).alias("churn_rate"),
            F.when(ranked, round_half_even(F.try_divide(rate, base), 2)).alias("lift_vs_overall"),
        )
    )


REVENUE_PARTS = (
    ("by_country", "Geography"),
    ("by_value_segment", "ValueSegment"),
    ("by_age_group", "AgeGroup"),
    ("by_product_count", "NumOfProducts"),
)
TOP_SEGMENTS = "ValueSegment/LifeStageSegment"


def revenue_by_age_group(customers: DataFrame) -> DataFrame:
    return revenue.revenue_by(customers, bucketize(F.col("Age"), AGE_BANDS), "AgeGroup")


def revenue_report(customers: DataFrame, top_n: int = 5) -> DataFrame:
    """Total revenue, four breakdowns and the segment pairs that earn most, stacked."""
    price = F.col(revenue.REVENUE)
    pair = F.when(
        F.col("ValueSegment").isNotNull() & F.col("LifeStageSegment").isNotNull(), F.concat_ws("/", "ValueSegment", "LifeStageSegment")
    )
    cells = customers.groupBy(
        "Geography", "ValueSegment", "NumOfProducts", bucketize(F.col("Age"), AGE_BANDS).alias("AgeGroup"), pair.alias(TOP_SEGMENTS)
    ).agg(F.count(F.lit(1)).alias("customers"), F.count(price).alias("priced"), scaled_total(price, 2).alias("cents"), rest_total(price, 2).alias("rest"))
    measures = ["customers", "priced", "cents", "rest"]
    levels = _levels(cells, [*REVENUE_PARTS, ("top_segments", TOP_SEGMENTS)], measures)
    whole = cells.agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), *[F.sum(m).alias(m) for m in measures[1:]]).select(
        F.lit("total").alias("part"), F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("segment"), "*"
    )
    total = F.col("cents").cast("double") / 100.0 + F.col("rest")
    is_total, is_top = F.col("part") == "total", F.col("part") == "top_segments"
    found = levels.unionByName(whole).select(
        "part",
        "dimension",
        "segment",
        "customers",
        F.when(is_total, F.coalesce(round_half_even(total, 2), F.lit(0.0))).otherwise(round_half_even(total, 2)).alias("total_revenue"),
        F.when(~is_total & ~is_top, round_half_even(F.try_divide(total, F.col("priced").cast("double")), 2)).alias("avg_revenue_per_customer"),
    )
    # the window sees one row per level
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("total_revenue").desc_nulls_last(), "segment"))
    return found.withColumn("_place", place).where(~is_top | (F.col("_place") <= top_n)).drop("_place")


EDA_COUNTS = (
    ("gender_distribution", "Gender"),
    ("geography_distribution", "Geography"),
    ("products_owned", "NumOfProducts"),
    ("active_vs_inactive", "Activity"),
    ("churn_by_geography", "Geography"),
)
EDA_HISTOGRAMS = {"Age": "age_distribution", "Balance": "balance_distribution", "CreditScore": "credit_score_distribution"}


def eda_profile(customers: DataFrame, tables: StageTables) -> DataFrame:
    """The data of the eight standard exploratory charts as (chart, label, value).

    One pass over the customers counts small cells and finds the histograms' bounds,
    a second one fills the histograms.
    """
    columns = [c for c, _ in HISTOGRAM_BINS]
    cells = tables.keep(
        customers.groupBy("Gender", "Geography", "NumOfProducts", profiling.status_label("IsActiveMember").alias("Activity")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("Exited").alias("churned"), *profiling.bounds_of(columns)
        ),
        "cells",
    )
    bounds = cells.agg(*[F.min(f"{c}_min").alias(f"{c}_min") for c in columns], *[F.max(f"{c}_max").alias(f"{c}_max") for c in columns]).first()
    rate = churn.churn_rate(F.col("churned"), F.col("rows"))
    counts = _levels(cells, list(EDA_COUNTS), ["rows", "churned"]).select(
        F.col("part").alias("chart"),
        F.col("segment").alias("label"),
        F.when(F.col("part") == "churn_by_geography", rate).otherwise(F.col("rows").cast("double")).alias("value"),
    )
    charts = F.create_map(*[F.lit(x) for pair in EDA_HISTOGRAMS.items() for x in pair])
    filled = profiling.histograms(customers, bounds=bounds).select(
        charts[F.col("column_name")].alias("chart"), F.col("bin").cast("string").alias("label"), F.col("rows").cast("double").alias("value")
    )
    return counts.unionByName(filled)


def cleaning_report(stages) -> DataFrame:
    """What cleaning did, as (metric, subject, value) rows.

    ``stages`` is a :class:`~ledgerlight.plans.pipeline.CustomerStages`.
    """
    typed = stages.typed
    filled = drop_null_keys(impute(typed, stages.fills))
    counts = typed.agg(
        F.count(F.lit(1)).alias("initial"),
        F.count_if(F.col("CustomerId").isNotNull()).alias("keyed"),
    ).first()
    final_rows = stages.clean.count()
    failed = stages.validation.where(~F.col("passed")).count()
    spark = typed.sparkSession
    scalars = spark.createDataFrame(
        [
            ("initial_rows", None, int(counts["initial"])),
            ("final_rows", None, int(final_rows)),
            ("duplicates_removed", None, int(counts["keyed"]) - int(final_rows)),
            ("failed_rules", None, int(failed)),
        ],
        "metric string, subject string, value bigint",
    )
    before = quality.null_counts(typed, RECORD_COLUMNS, "nulls_before")
    after = quality.null_counts(filled, RECORD_COLUMNS, "nulls_after")
    nulls = before.unionByName(after).select(
        F.col("stage").alias("metric"), F.col("column_name").alias("subject"), F.col("nulls").alias("value")
    )
    outliers = stages.outliers.select(
        F.lit("outliers").alias("metric"), F.col("rule").alias("subject"), F.col("rows").alias("value")
    )
    return scalars.unionByName(nulls).unionByName(outliers)
