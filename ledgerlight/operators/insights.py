"""The business insights report: its headline figures, and the text that states them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import exact_mean, exact_sum
from ledgerlight.operators.segments import band_columns
from ledgerlight.rules import HIGH_VALUE, MEDIUM_VALUE, TENURE_BANDS

REVENUE = "EstimatedAnnualRevenue"


@dataclass(frozen=True)
class Insight:
    """One statement: its figure, the figure it is compared with, and the sentence around them."""

    sentence: str
    figure: Column
    compared_with: Column | None = None
    money: bool = False


def _churn(group: Column) -> Column:
    exited = F.when(group, F.col("Exited"))
    return F.try_divide(F.sum(exited).cast("double"), F.count(exited).cast("double"))


def _mean_revenue(group: Column) -> Column:
    return exact_mean(F.when(group, F.col(REVENUE)), 2)


def _revenue(group: Column) -> Column:
    return exact_sum(F.when(group, F.col(REVENUE)), 2)


def _share(group: Column) -> Column:
    return F.try_divide(F.count_if(group).cast("double"), F.count(F.lit(1)).cast("double"))


def insights() -> list[Insight]:
    """The report's statements in order, as aggregates over priced customers with their bands."""
    everyone, age, balance = F.lit(True), F.col("AgeBand"), F.col("BalanceBand")
    country, products, active = F.col("Geography"), F.col("NumOfProducts"), F.col("IsActiveMember")
    segment, stage, card = F.col("ValueSegment"), F.col("LifeStageSegment"), F.col("HasCrCard")
    by_tenure = [_churn(F.col("TenureBand") == band) for band in TENURE_BANDS.labels]

    def high_value(life_stage: str) -> Column:
        return _revenue((segment == HIGH_VALUE) & (stage == life_stage))

    return [
        Insight("{} of all customers have left.", _churn(everyone)),
        Insight("{} of customers aged 60 or more have left, against {} of those under 30.", _churn(age == "60+"), _churn(age == "18-29")),
        Insight("{} of inactive members have left, against {} of active ones.", _churn(active == 0), _churn(active == 1)),
        Insight("{} of customers with one product have left, against {} of those with three.", _churn(products == 1), _churn(products == 3)),
        Insight("{} of customers in Germany have left, against {} in France and Spain.", _churn(country == "Germany"), _churn(country.isin("France", "Spain"))),
        Insight("{} of customers without a balance have left, against {} of those above 150,000.", _churn(balance == "Zero"), _churn(balance == "150K+")),
        Insight("{} of women have left, against {} of men.", _churn(F.col("Gender") == "Female"), _churn(F.col("Gender") == "Male")),
        Insight("{} of customers without a credit card have left, against {} of card holders.", _churn(card == 0), _churn(card == 1)),
        Insight("By tenure, churn lies between {} at most and {} at least.", F.greatest(*by_tenure), F.least(*by_tenure)),
        Insight("{} of inactive customers aged 60 or more with one product have left.", _churn((age == "60+") & (active == 0) & (products == 1))),
        Insight("The portfolio earns an estimated {} a year.", _revenue(everyone), money=True),
        Insight("A High-Value customer earns {} a year, a Medium-Value one {}.", _mean_revenue(segment == HIGH_VALUE), _mean_revenue(segment == MEDIUM_VALUE), True),
        Insight("Customers in France earn {} a year.", _revenue(country == "France"), money=True),
        Insight("A customer with four products earns {} a year, one with a single product {}.", _mean_revenue(products == 4), _mean_revenue(products == 1), True),
        Insight("High-Value customers in the Established stage earn {} a year.", high_value("Established"), money=True),
        Insight("High-Value customers in the Senior stage earn {} a year.", high_value("Senior"), money=True),
        Insight("High-Value Young Professionals earn {} a year.", high_value("Young Professional"), money=True),
        Insight("{} of customers are at high risk: inactive, with one product.", _share(F.col("HighRiskChurn"))),
        Insight("{} of customers are premium customers.", _share(F.col("PremiumCustomer"))),
        Insight("{} of High-Value customers have left, against {} of Medium-Value ones.", _churn(segment == HIGH_VALUE), _churn(segment == MEDIUM_VALUE)),
        Insight("{} of customers are in the Established stage.", _share(stage == "Established")),
        Insight("{} of customers hold one product.", _share(products == 1)),
    ]


def _printed(x: Column, money: bool) -> Column:
    text = F.concat(F.lit("$"), F.format_number(x, 2)) if money else F.concat(F.format_number(x * 100, 1), F.lit("%"))
    return F.coalesce(text, F.lit("(no data)"))


def insight_figures(customers: DataFrame) -> DataFrame:
    """``insight, figure, compared_with, statement`` for each insight, all from one pass over the customers.

    Means and sums skip nulls.  A figure without any value behind it is null, and its
    statement says so.
    """
    stated = insights()
    none = F.lit(None).cast("double")
    figures = customers.withColumns(band_columns()).agg(*[
        F.struct(i.figure.cast("double").alias("figure"), (none if i.compared_with is None else i.compared_with.cast("double")).alias("compared_with")).alias(f"_{n}")
        for n, i in enumerate(stated, 1)
    ])

    def statement(n: int, insight: Insight) -> Column:
        first, *rest = insight.sentence.split("{}")
        values = [_printed(F.col(f"_{n}.{name}"), insight.money) for name in ("figure", "compared_with")]
        return reduce(lambda text, part: F.concat(text, part[0], F.lit(part[1])), zip(values, rest, strict=False), F.lit(first))

    rows = F.array(*[
        F.struct(F.lit(n).alias("insight"), F.col(f"_{n}.figure"), F.col(f"_{n}.compared_with"), statement(n, i).alias("statement"))
        for n, i in enumerate(stated, 1)
    ])
    return figures.select(F.inline(rows))


def report_text(figures: DataFrame) -> DataFrame:
    """The written report: one line of text, in a single partition, for each of the few insights."""
    return figures.coalesce(1).sortWithinPartitions("insight").select(F.format_string("%d. %s", "insight", "statement").alias("value"))
