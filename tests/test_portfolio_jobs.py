"""New customers, the declared table, batch outputs, corrections, adjusted churn and outreach lists.

All customers here are made up for the tests.
"""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import customer, priced, raw_frame
from ledgerlight.operators import churn, profiling, quality, revenue
from ledgerlight.operators.segments import churn_probability
from ledgerlight.operators.windows import running_total_head
from ledgerlight.plans import jobs, pipeline
from ledgerlight.schema import CLEAN_COLUMNS, ENRICHED_SCHEMA
from ledgerlight.session import new_run_folder
from ledgerlight.sources.outputs import outputs_of


def extract(spark, rows):
    """A data folder whose extract holds the rows."""
    folder = new_run_folder(spark, "test")
    raw_frame(spark, rows).write.parquet(f"{folder}/bank_customers_raw.parquet")
    return folder


# ---- new customers --------------------------------------------------------------------------


# ---- the declared table ---------------------------------------------------------------------

def test_the_declared_schema_rounds_half_away_and_refuses_what_does_not_fit(spark):
    rows = [
        priced(CustomerId=1, CreditScore=650.5, Balance=97123.455, EstimatedAnnualRevenue=1.005),
        priced(CustomerId=2, Balance=2.5e12), priced(CustomerId=3, Balance=1e35),
        priced(CustomerId=4, CreditScore=850.4), priced(CustomerId=5, Surname="é" * 51), priced(CustomerId=6, Surname="é" * 50),
        priced(CustomerId=None), priced(CustomerId=7, Geography="Italy", NumOfProducts=70_000),
        priced(CustomerId=8, CreditScore=None, Surname=None, Balance=None, Exited=None, HighRiskChurn=None),
    ]
    accepted, refused = quality.split_by_declared_schema(spark.createDataFrame(rows, ENRICHED_SCHEMA))
    found = {r["CustomerId"]: r for r in accepted.collect()}
    assert set(found) == {1, 6, 8}
    assert (found[1]["CreditScore"], found[1]["Balance"], found[1]["EstimatedAnnualRevenue"]) == (651, Decimal("97123.46"), Decimal("1.01"))
    assert {r["CustomerId"]: r["failed_checks"] for r in refused.collect()} == {
        2: ["type Balance"], 3: ["type Balance"], 4: ["check CreditScore"], 5: ["max_length Surname"], None: ["primary_key CustomerId"],
        7: ["check Geography", "check NumOfProducts", "type NumOfProducts"],
    }


def test_jobs_take_balances_of_any_size(spark):
    folder = extract(spark, [customer(i, Balance=b) for i, b in enumerate(["1" + "0" * 35, "2500000000000", "10.5", "0.0"], 1)])
    assert jobs.load_declared_table(spark, folder).count() == 2
    assert outputs_of(spark, folder).read("customers_refused").count() == 2
    assert sum(r["violations"] for r in jobs.schema_contract(spark, folder).collect()) == 0
    totals = [r["running_revenue_in_country"] for r in jobs.running_revenue(spark, folder).collect()]
    assert totals == sorted(totals) and totals[-1] == pytest.approx(2.3e33)
    balances = jobs.inject_defects(spark, folder).filter("Balance not like '$%'").select(F.col("Balance").cast("double"))
    assert {r[0] for r in balances.collect()} <= {1e35, 2.5e12, 10.5, 0.0, None}


def test_a_running_total_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 0.1), ("a", 3, 0.2), ("b", 4, 1e40)], "g string, k long, v double")
    assert [r["running_total"] for r in running_total_head(df, "g", "k", "v", 9).collect()] == [None, 0.1, 0.3, 1e40]


# ---- batch outputs --------------------------------------------------------------------------

def test_a_second_batch_leaves_one_copy_of_each_output_with_the_new_lines(spark):
    folder = extract(spark, [customer(1), customer(1, Age="41"), customer(None), customer(2)])
    outputs = outputs_of(spark, folder)
    counts = {r["output"]: r["row_count"] for r in jobs.batch_outputs(spark, folder).collect()}
    assert set(counts) == set(pipeline.BATCH_OUTPUTS)
    assert [counts[name] for name in pipeline.BATCH_OUTPUTS[:5]] == [2, 2, 2, 2, 2]
    first = outputs.newest("customers")
    raw_frame(spark, [customer(7)]).write.mode("overwrite").parquet(f"{folder}/bank_customers_raw.parquet")
    counts = {r["output"]: r["row_count"] for r in jobs.batch_outputs(spark, folder).collect()}
    assert (counts["customers"], counts["rejected_rows"]) == (1, 0)
    assert [r["CustomerId"] for r in spark.newSession().read.parquet(outputs.newest("customers")).collect()] == [7]
    assert outputs.newest("customers") != first
    assert all(outputs.superseded(name) == [] for name in pipeline.BATCH_OUTPUTS)
    assert outputs.read("bank_customers_clean").columns == CLEAN_COLUMNS


# ---- late corrections -----------------------------------------------------------------------

def test_corrections_are_told_from_other_spellings(spark):
    raw = raw_frame(spark, [
        customer(1, Geography="France", Balance="1000.0", Surname="Ann"),
        customer(2),
        customer(1, Geography=" FRANCE ", Balance="$1,000.00", Age="41", Surname="Ann "),
        customer(1, Surname="ann", Exited=None, Age="41.0"),
        customer(None), customer(None, Age="9"), customer(2, CreditScore="6.5e2"), customer(3, Age="n/a"), customer(3, Age=None),
    ])
    found = sorted(map(tuple, quality.late_corrections(raw).collect()))
    assert found == [
        (3, "Age", 1, "40", "41"), (4, "Age", 1, "40", "41.0"), (4, "Exited", 1, "0", None), (4, "Surname", 1, "Ann", "ann"),
    ]
    assert quality.late_corrections(raw.limit(0)).count() == 0


# ---- adjusted churn -------------------------------------------------------------------------

def test_equal_rates_per_stratum_give_equal_adjusted_rates(spark):
    def group(country, age, rows, churned):
        return [(country, "Male", 1, 1, age, int(i < churned)) for i in range(rows)]

    # young customers churn at 0.1, old ones at 0.5; only the mix differs
    rows = group("France", 25, 90, 9) + group("France", 65, 10, 5) + group("Spain", 25, 10, 1) + group("Spain", 65, 50, 25)
    rows += group("France", 45, 5, 5)  # Spain has no customers of this age
    rows += group("Italy", 25, 9, 9) + [("Spain", None, 1, 1, 25, 1), ("Spain", "Male", 1, 1, 25, None)]
    customers = spark.createDataFrame(rows, "Geography string, Gender string, IsActiveMember int, NumOfProducts int, Age int, Exited int")
    countries = spark.createDataFrame([("France",), ("Spain",), ("Germany",)], "Geography string")
    found = {r["Geography"]: tuple(r)[1:] for r in churn.adjusted_country_churn(customers, countries).collect()}
    wanted = 100 / 160 * 0.1 + 60 / 160 * 0.5
    assert found["France"] == pytest.approx((100, 0.14, wanted)) and found["Spain"] == pytest.approx((60, 26 / 60, wanted))
    apart = customers.filter("(Geography = 'France') = (Age = 25)")
    assert churn.adjusted_country_churn(apart, countries).count() == 0


# ---- outreach lists -------------------------------------------------------------------------

def test_each_customer_who_stayed_is_on_every_list_that_applies(spark):
    folder = extract(spark, [
        customer(1, IsActiveMember="0", NumOfProducts="1", Geography="germany", Age="50", Balance="0"),
        customer(2, NumOfProducts="2", Age="49"), customer(3, Exited="1", Age="70"), customer(4, Exited=None), customer(5, NumOfProducts=None, Age="80"),
    ])
    for _ in range(2):
        found = jobs.retention_campaigns(spark, folder)
        assert sorted(map(tuple, found.select("CustomerId", "driver", "driver_count").collect())) == [
            (1, "Age 50+", 5), (1, "Germany geography", 5), (1, "Inactive membership", 5), (1, "Single product ownership", 5),
            (1, "Zero-balance accounts", 5), (5, "Age 50+", 1),
        ]
    assert outputs_of(spark, folder).superseded("retention_lists") == []


# ---- what churn costs -----------------------------------------------------------------------

def test_risk_profiles_and_revenue_by_hand(spark):
    rows = [
        priced(CustomerId=1, Age=60, Exited=1), priced(CustomerId=2, Age=60, Exited=0), priced(CustomerId=3, Age=59, Exited=0),
        priced(CustomerId=4, Age=None, Exited=1), priced(CustomerId=5, Age=30, IsActiveMember=0, NumOfProducts=2, EstimatedAnnualRevenue=None),
        priced(CustomerId=6, Age=30, LifeStageSegment=None, EstimatedAnnualRevenue=27.0, Exited=None),
    ]
    customers = spark.createDataFrame(rows, ENRICHED_SCHEMA)
    profiles = {tuple(r)[:3]: tuple(r)[3:] for r in churn.churn_risk_profiles(customers).collect()}
    assert profiles == {  # 2 of 5 churned
        (True, False, True): (2, 1, 0.5, 1.25), (False, False, True): (1, 0, 0.0, 0.0), (False, True, False): (1, 0, 0.0, 0.0),
    }
    (stage,) = revenue.revenue_by_life_stage(customers).collect()
    assert tuple(stage) == ("Low-Value", "Established", 5, 36.0, 36 / 63)
    (risk,) = revenue.revenue_at_risk(customers).collect()

    def p(age):
        return 1 / (1 + math.exp(2.6 - 0.045 * (age - 38) - 0.55 + 0.0000035 * (1 - 97_000)))

    assert tuple(risk)[:4] == ("Low-Value", "Established", 2, 18.0) and risk["revenue_at_risk"] == pytest.approx(9 * (p(60) + p(59)))
    nobody = customers.limit(0)
    assert churn.churn_risk_profiles(nobody).count() == revenue.revenue_at_risk(nobody).count() == revenue.revenue_by_life_stage(nobody).count() == 0


# ---- an empty portfolio ---------------------------------------------------------------------

def test_an_empty_portfolio_has_figures_but_no_scores(spark):
    folder = extract(spark, [])
    assert sorted((r["column_name"], r["count"]) for r in jobs.describe_numeric(spark, folder).collect()) == [
        (name, 0) for name in sorted(profiling.NUMERIC_PROFILE)
    ]
    assert jobs.churn_model_fit(spark, folder).count() == jobs.box_stats(spark, folder).count() == 0
    assert {r["row_count"] for r in jobs.batch_outputs(spark, folder).filter("output != 'cleaning_report'").collect()} == {0}
