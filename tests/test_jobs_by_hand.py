"""Jobs over a portfolio of six made-up lines, against values worked out by hand."""

import math

import pytest

from helpers import customer, raw_frame
from ledgerlight.operators import churn
from ledgerlight.operators.model import load_churn_model, score_customers
from ledgerlight.plans import jobs
from ledgerlight.plans.pipeline import fan_out
from ledgerlight.rules import CHURN_RISK
from ledgerlight.session import new_run_folder
from ledgerlight.sources.outputs import outputs_of


@pytest.fixture(scope="module")
def folder(spark):
    """Customers 1 to 4 survive; line 5 repeats customer 1 and line 6 has no number."""
    path = new_run_folder(spark, "test")
    raw_frame(spark, [
        customer(1, Age="30", Balance="0.0", Exited="1", Geography=" france "),
        customer(2, Age="65", Balance="100.0", NumOfProducts="2", Gender="female"),
        customer(3, Age="150", Balance="200.0", Geography="Spain", IsActiveMember="0", Exited="1"),
        customer(4, CreditScore="200.0", Balance="300.0", Geography="Atlantis"),
        customer(1, Age="31", Balance="0.0", Exited="1"),
        customer(None),
    ]).write.parquet(f"{path}/bank_customers_raw.parquet")
    spark.createDataFrame([(1, "One", 10.0), (2, "Two", 20.0)], "NumOfProducts int, ProductBundleName string, AnnualFeeUSD double").write.parquet(
        f"{path}/product_catalog.parquet")
    spark.createDataFrame([("France", "West", "EUR"), ("Spain", "South", "EUR")], "Geography string, Region string, CurrencyCode string").write.parquet(
        f"{path}/country_metadata.parquet")
    spark.createDataFrame(
        [(1, "all", ["France", "Spain", "Atlantis"], ["Male", "Female"], ["High-Value", "Medium-Value", "Low-Value"], [1, 2], 18, 100)],
        "slice_id bigint, slice_name string, countries array<string>, genders array<string>, value_segments array<string>, "
        "product_counts array<int>, age_min int, age_max int",
    ).write.parquet(f"{path}/dashboard_slices.parquet")
    return path


def rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_batch_job_publishes_every_output(spark, folder):
    for _ in range(2):
        assert jobs.enrich_customers(spark, folder).count() == 4
    outputs = outputs_of(spark, folder)
    assert outputs.read("bank_customers_clean").count() == outputs.read("bank_customers_segmented").count() == 4
    assert rows(outputs.read("customers").select("CustomerId", "ValueSegment", "LifeStageSegment", "HighRiskChurn", "PremiumCustomer", "EstimatedAnnualRevenue")) == {
        (1, "Low-Value", "Young Professional", False, False, 368.0),
        (2, "High-Value", "Senior", False, False, 600.3),
        (3, "Medium-Value", "Senior", True, False, 324.0),
        (4, "High-Value", "Established", False, True, 374.9),
    }
    assert rows(outputs.read("quality_rules")) == rows(jobs.validate_quality(spark, folder))
    assert rows(outputs.read("cleaning_report")) == rows(jobs.cleaning_report(spark, folder))
    assert spark.table("customers").count() == jobs.load_customers_table(spark, folder).count() == 4
    assert "ValueSegment" in jobs.segment_customers(spark, folder).columns


def test_readers_see_the_newest_finished_version(spark, folder):
    outputs = outputs_of(spark, folder + "/versions")
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.publish(spark.range(3), "numbers")
    outputs.publish(spark.range(5), "numbers")
    spark.range(9).write.parquet(outputs.new_version("numbers"))  # a run that stopped before the end
    assert outputs.read("numbers").count() == 5


def test_quality_audits(spark, folder):
    found = {r["rule"]: (r["violations"], r["passed"], r["unexpected_values"]) for r in jobs.validate_quality(spark, folder).collect()}
    assert found.pop("allowed_geography") == (1, False, ["Atlantis"])
    assert len(found) == 5 and set(map(str, found.values())) == {"(0, True, [])"}

    report = {(r["metric"], r["subject"]): r["value"] for r in jobs.cleaning_report(spark, folder).collect()}
    told = {k: v for k, v in report.items() if v}
    assert told == {
        ("initial_rows", None): 6, ("final_rows", None): 4, ("duplicates_removed", None): 1, ("failed_rules", None): 1,
        ("nulls_before", "CustomerId"): 1, ("outliers", "Age_out_of_range"): 1, ("outliers", "CreditScore_out_of_range"): 1,
    }
    assert len(report) == 4 + 14 + 14 + 4

    broken = {(r["check"], r["column_name"]): r["violations"] for r in jobs.schema_contract(spark, folder).collect()}
    assert len(broken) == 17 and {k: v for k, v in broken.items() if v} == {("check", "Geography"): 1}
    assert dict(outputs_of(spark, folder).read("customers_declared_types").dtypes)["Balance"] == "decimal(14,2)"

    assert rows(jobs.rejected_rows(spark, folder)) == {(5, 1, "duplicate"), (6, None, "null_key")}
    assert outputs_of(spark, folder).read("rejected_rows").count() == 2
    nulls = {(r["stage"], r["column_name"]): r["nulls"] for r in jobs.null_profile(spark, folder).collect()}
    assert {k for k, v in nulls.items() if v} == {("raw", "CustomerId"), ("before_fill", "CustomerId")}


def test_churn_report(spark, folder):
    report = rows(jobs.churn_report(spark, folder))
    assert ("overall_rate", None, None, 4, 2, 0.5, None) in report
    assert {r for r in report if r[0] == "by_geography"} == {
        ("by_geography", "Geography", "France", 2, 1, 0.5, None),
        ("by_geography", "Geography", "Spain", 1, 1, 1.0, None),
        ("by_geography", "Geography", "Atlantis", 1, 0, 0.0, None),
    }
    ranking = churn.churn_driver_ranking(jobs.load_customers_table(spark, folder))
    assert {(r[1], r[2], r[3], r[5], r[6]) for r in report if r[0] == "driver_ranking"} == rows(ranking)
    assert tuple(jobs.top_churn_drivers(spark, folder).first()) == (1, "Geography", "Spain", 1, 1.0, 2.0)


def test_reports_of_an_empty_portfolio_keep_their_totals(spark, folder):
    nobody = jobs.load_customers_table(spark, folder).limit(0)
    assert rows(jobs.reports.churn_report(nobody)) == {("overall_rate", None, None, 0, None, None, None)}
    assert rows(jobs.reports.revenue_report(nobody)) == {("total", None, None, 0, 0.0, None)}


def test_revenue_report(spark, folder):
    report = rows(jobs.revenue_report(spark, folder))
    assert ("total", None, None, 4, 1667.2, None) in report
    assert ("by_country", "Geography", "France", 2, 968.3, 484.15) in report
    assert ("by_product_count", "NumOfProducts", "1", 3, 1066.9, 355.63) in report
    pairs = "ValueSegment/LifeStageSegment"
    assert {r for r in report if r[0] == "top_segments"} == {
        ("top_segments", pairs, "High-Value/Senior", 1, 600.3, None),
        ("top_segments", pairs, "High-Value/Established", 1, 374.9, None),
        ("top_segments", pairs, "Low-Value/Young Professional", 1, 368.0, None),
        ("top_segments", pairs, "Medium-Value/Senior", 1, 324.0, None),
    }


def test_profiles(spark, folder):
    assert [tuple(r) for r in jobs.value_counts(spark, folder).collect()] == [
        ("Gender", "Male", 3), ("Gender", "Female", 1), ("Geography", "France", 2), ("Geography", "Atlantis", 1),
        ("Geography", "Spain", 1), ("NumOfProducts", "1", 3), ("NumOfProducts", "2", 1),
    ]
    assert rows(jobs.value_shares(spark, folder)) == {
        ("Gender", "Male", 75.0), ("Gender", "Female", 25.0), ("IsActiveMember", "1", 75.0), ("IsActiveMember", "0", 25.0)}
    assert rows(jobs.status_split(spark, folder)) == {
        ("IsActiveMember", "Active", 3, 0.75), ("IsActiveMember", "Inactive", 1, 0.25), ("Exited", "Churned", 2, 0.5), ("Exited", "Retained", 2, 0.5)}
    domains = rows(jobs.filter_domains(spark, folder))
    assert {("AgeMin", "30"), ("AgeMax", "100"), ("Geography", "Atlantis"), ("NumOfProducts", "2")} <= domains and len(domains) == 12
    preview = jobs.table_preview(spark, folder).orderBy("position").collect()
    assert [(r["position"], r["row_count"], r["column_count"], r["CustomerId"]) for r in preview] == [(i, 4, 13, i) for i in (1, 2, 3, 4)]
    assert rows(jobs.scatter_sample(spark, folder)) == {(i, 50000.0, (i - 1) * 100.0, i % 2) for i in (1, 2, 3, 4)}
    approx = jobs.balance_quantiles_approx(spark, folder).first()
    assert approx["p50"] in (100.0, 200.0) and approx["p90"] == 300.0

    charts = rows(jobs.eda_profile(spark, folder))
    assert {("gender_distribution", "Male", 3.0), ("active_vs_inactive", "Active", 3.0), ("churn_by_geography", "Spain", 1.0), ("balance_distribution", "39", 1.0)} <= charts
    assert sum(value for chart, _, value in charts if chart == "age_distribution") == 4
    assert len({chart for chart, _, _ in charts}) == 8


def test_slices(spark, folder):
    assert rows(jobs.top_risk_in_slice(spark, folder).select("CustomerId", "ChurnRiskScore")) == {(2, CHURN_RISK.senior_age), (4, CHURN_RISK.single_product)}
    assert (1, "Geography", "France", 2, 1, 0.5) in rows(jobs.slice_churn_breakdown(spark, folder))
    revenue = rows(jobs.slice_revenue_breakdown(spark, folder))
    assert (1, "ValueSegment", "High-Value", 2, 975.2, 487.6) in revenue and (1, "Geography", "Spain", 1, 324.0, None) in revenue


def test_sql_and_model(spark, folder):
    raw = rows(jobs.read_raw(spark, folder).select("SourceLine", "Geography", "Age"))
    assert len(raw) == 6 and (1, " france ", "30") in raw
    assert rows(jobs.dim_product_catalog(spark, folder)) == {(1, "One", 10.0), (2, "Two", 20.0)}
    assert rows(jobs.dim_country_metadata(spark, folder)) == {("France", "West", "EUR"), ("Spain", "South", "EUR")}
    assert rows(jobs.adhoc_sql(spark, folder)) == {("West", "One", 1, 1.0, 368.0), ("West", "Two", 1, 0.0, 600.3), ("South", "One", 1, 1.0, 324.0)}
    pack = {r["name"]: r["row_count"] for r in jobs.business_report_pack(spark, folder).collect()}
    assert len(pack) == 21 and sum(v for k, v in pack.items() if "premium" in k) == 1
    assert rows(jobs.export_stage_csv(spark, folder)) == rows(jobs.clean_customers(spark, folder))

    one = {r["CustomerId"]: r["churn_probability"] for r in jobs.churn_propensity(spark, folder).collect()}[1]
    assert math.isclose(one, 1 / (1 + math.exp(2.6 + 0.045 * 8 - 0.55 - 0.3395)))
    scored = rows(jobs.churn_model_fit(spark, folder))
    again = load_churn_model(outputs_of(spark, folder).newest("churn_model"))
    assert rows(score_customers(again, jobs.load_customers_table(spark, folder))) == scored and len(scored) == 4


def test_a_file_with_one_row_group_is_spread(spark, sf0001):
    raw = jobs.read_raw(spark, sf0001)
    spread = fan_out(raw)
    sizes = spread.groupBy(jobs.F.spark_partition_id()).count().collect()
    assert len(sizes) >= spark.sparkContext.defaultParallelism and sum(r["count"] for r in sizes) == raw.count()


def test_spreading_an_extract_sorts_nothing(spark, sf0001, capsys):
    raw = jobs.read_raw(spark, sf0001)
    fan_out(raw).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(SourceLine" in plan and "RoundRobin" not in plan
    # most cores have lines already
    busy = raw.repartition(spark.sparkContext.defaultParallelism - 1, "SourceLine")
    assert fan_out(busy) is busy
