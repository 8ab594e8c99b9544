"""Churn breakdowns and the ranking of churn drivers.

Every breakdown is one partially aggregated ``groupBy``; the driver ranking
stacks the six attributes with ``explode`` so all levels are counted in a
single pass and a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.bins import bucketize
from ledgerlight.functions.rounding import round_half_even
from ledgerlight.rules import AGE_BANDS

DRIVER_DIMENSIONS = (
    "Geography",
    "Gender",
    "IsActiveMember",
    "NumOfProducts",
    "HasCrCard",
    "LifeStageSegment",
)


def churn_rate(churned: Column, customers: Column) -> Column:
    """churned / customers as a fraction, rounded half to even to 4 places."""
    return round_half_even(F.try_divide(churned.cast("double"), customers.cast("double")), 4)


def overall_churn_rate(df: DataFrame) -> float | None:
    """Rounded mean of Exited over rows where it is known.

    A one-row aggregate, so bringing it to the driver is bounded; it enters the
    lift computation as a literal.
    """
    return churn_overall(df).first()["churn_rate"]


def churn_overall(df: DataFrame) -> DataFrame:
    """Mean of Exited as a fraction (rounded half to even to 4 places)."""
    return df.agg(churn_rate(F.sum("Exited"), F.count("Exited")).alias("churn_rate"))


def churn_by(df: DataFrame, dimension: str | Column, name: str | None = None) -> DataFrame:
    """Customers, churned and churn rate per non-null value, highest rate first.

    ``dimension`` may be a column name or an expression (a band); ``name`` is the
    output column then.
    """
    key = F.col(dimension) if isinstance(dimension, str) else dimension
    out_name = name or (dimension if isinstance(dimension, str) else "segment")
    grouped = (
        df.select(key.alias(out_name), "Exited")
        .where(F.col(out_name).isNotNull())
        .groupBy(out_name)
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("Exited").alias("churned"))
    )
    return grouped.select(
        out_name,
        "customers",
        F.col("churned").cast("long").alias("churned"),
        churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate"),
    ).orderBy(F.col("churn_rate").desc_nulls_last(), F.col(out_name).asc())


def stacked_levels(df: DataFrame, dimensions: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, dimension) with the level as text: the input of a
    single-pass breakdown over several attributes."""
    levels = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
            for d in dimensions
        ]
    )
    return (
        df.select(F.explode(levels).alias("_l"), *extra)
        .select("_l.dimension", "_l.segment", *extra)
        .where(F.col("segment").isNotNull())
    )


def churn_driver_ranking(df: DataFrame, dimensions: Sequence[str] = DRIVER_DIMENSIONS) -> DataFrame:
    """Every level of the attributes ranked by churn lift over the overall rate.

    Lift divides the unrounded level rate by the overall rate rounded to four
    places; it is null when that base is 0 or unknown.
    """
    present = [d for d in dimensions if d in df.columns]
    base = overall_churn_rate(df)
    per_level = (
        stacked_levels(df, present, extra=["Exited"])
        .groupBy("dimension", "segment")
        .agg(F.count("Exited").alias("customers"), F.sum("Exited").alias("churned"))
        .where(F.col("customers") > 0)
    )
    raw_rate = F.col("churned").cast("double") / F.col("customers").cast("double")
    lift = (
        round_half_even(raw_rate / F.lit(base), 2) if base else F.lit(None).cast("double")
    )
    return per_level.select(
        "dimension",
        "segment",
        "customers",
        round_half_even(raw_rate, 4).alias("churn_rate"),
        lift.alias("lift_vs_overall"),
    ).orderBy(F.col("lift_vs_overall").desc_nulls_last(), "dimension", "segment")


def top_churn_drivers(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` levels of the driver ranking, with their 1-based rank."""
    ranking = churn_driver_ranking(df).limit(n)
    from pyspark.sql import Window

    order = Window.orderBy(F.col("lift_vs_overall").desc_nulls_last(), "dimension", "segment")
    # the window sees at most n rows: the limit has already been applied
    return ranking.select(F.row_number().over(order).alias("rank"), *ranking.columns)


STRATUM = ("Gender", "IsActiveMember", "NumOfProducts", "AgeBand")


def adjusted_country_churn(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Churn per country as it would be if all countries had the same mix of customers.

    Customers are counted in strata of gender, activity, product count and age band.  Only
    strata with customers from every listed country that has any are compared.
    ``adjusted_churn_rate`` weights a country's rate in each stratum by the stratum's share
    of the customers of all countries.  Customers with a null in any of these columns or in
    Exited are left out.  Everything after the first count works on a few cells.
    """
    known = customers.withColumn("AgeBand", bucketize(F.col("Age"), AGE_BANDS)).dropna(subset=["Exited", *STRATUM])
    listed = known.join(F.broadcast(countries.select("Geography").distinct()), "Geography", "left_semi")
    cells = listed.groupBy("Geography", *STRATUM).agg(F.count("*").alias("rows"), F.sum("Exited").alias("churned"))
    strata = cells.groupBy(*STRATUM).agg(F.count("*").alias("_present"), F.sum("rows").alias("_stratum"))
    present = cells.select("Geography").distinct().count()
    shared = cells.join(strata.filter(F.col("_present") == present), list(STRATUM))
    rate = F.col("churned") / F.col("rows")
    # the shared strata are the same for every country, so their rows add up to all remaining ones
    return shared.groupBy("Geography").agg(
        F.sum("rows").alias("customers"),
        (F.sum("churned") / F.sum("rows")).alias("churn_rate"),
        (F.sum(rate * F.col("_stratum")) / F.sum("_stratum")).alias("adjusted_churn_rate"),
    )


def churn_risk_profiles(customers: DataFrame, senior_from: int = 60) -> DataFrame:
    """Churn of every combination of senior, inactive and single-product customers, and its lift over the overall rate.

    Customers for whom one of the three or Exited is unknown are left out.
    """
    traits = {
        "senior": F.col("Age") >= senior_from,
        "inactive": F.col("IsActiveMember") == 0,
        "single_product": F.col("NumOfProducts") == 1,
    }
    known = customers.select(*[held.alias(name) for name, held in traits.items()], "Exited").dropna()
    profiles = known.groupBy(*traits).agg(F.count("*").alias("customers"), F.sum("Exited").alias("churned"))
    rate = F.col("churned") / F.col("customers")
    overall = F.lit(overall_churn_rate(customers)).cast("double")
    return profiles.withColumns({"churn_rate": rate, "lift_vs_overall": F.try_divide(rate, overall)})
