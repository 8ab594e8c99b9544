"""Segments, pricing, quantiles, windows and dashboard selections on inputs built here."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlight.functions.bins import bucketize
from ledgerlight.operators import dashboard, segments, windows
from ledgerlight.operators.quantiles import exact_quantiles, exact_quantile_values
from ledgerlight.rules import BALANCE_BANDS, CHURN_RISK, LIFE_STAGES, RETENTION_RISK
from ledgerlight.session import StageTables

CLEAN_ROWS = [
    # CustomerId, Balance, NumOfProducts, Age, HasCrCard, IsActiveMember, Geography, Exited
    (21, 0.0, 2, 30, 0, 1, "Spain", 0),
    (22, 20000.0, 1, 58, 1, 0, "France", 1),
    (23, 40000.0, 1, 35, 0, 1, "Germany", 0),
    (24, 100000.0, 3, 60, 1, 1, "France", 1),
    (25, 180000.0, 1, 34, 1, 1, "Spain", 0),
    (26, 300000.0, 1, 77, 1, 1, "Germany", 0),
]
EXPECTED = {
    21: ("Low-Value", "Young Professional", False, False, 460.0),
    22: ("Low-Value", "Established", True, False, 720.0),
    23: ("Medium-Value", "Established", False, False, 1150.0),
    24: ("High-Value", "Senior", False, False, 3128.0),
    25: ("High-Value", "Young Professional", False, False, 4508.0),
    26: ("High-Value", "Senior", False, True, 7268.0),
}


@pytest.fixture(scope="module")
def clean_fixture(spark):
    cols = "CustomerId bigint, Balance double, NumOfProducts int, Age int, HasCrCard int, IsActiveMember int, Geography string, Exited int"
    return spark.createDataFrame(CLEAN_ROWS, cols)


def test_clean_fixture_segments_and_revenue(clean_fixture):
    t = segments.balance_thresholds(clean_fixture)
    assert (t.low, t.high, t.premium) == pytest.approx((25000.0, 160000.0, 240000.0))
    out = segments.add_revenue(segments.add_segments(clean_fixture, t)).collect()
    got = {r.CustomerId: (r.ValueSegment, r.LifeStageSegment, r.HighRiskChurn, r.PremiumCustomer, r.EstimatedAnnualRevenue)
           for r in out}
    assert got == EXPECTED


def test_everyone_high_value_when_balances_equal(spark):
    df = spark.createDataFrame([(i, 5.0, 1) for i in range(7)], "CustomerId bigint, Balance double, NumOfProducts int")
    t = segments.balance_thresholds(df)
    labels = {r[0] for r in df.select(segments.value_segment(t)).collect()}
    assert labels == {"High-Value"}


def test_bins_and_life_stages(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (50000.0,), (1000000.01,), (None,)], "b double")
    assert [r[0] for r in df.select(bucketize(F.col("b"), BALANCE_BANDS)).collect()] == ["Zero", "1-50K", "1-50K", None, None]
    ages = spark.createDataFrame([(34,), (35,), (59,), (60,), (None,), (151,)], "a int")
    assert [r[0] for r in ages.select(bucketize(F.col("a"), LIFE_STAGES)).collect()] == [
        "Young Professional", "Established", "Established", "Senior", None, None]


def test_revenue_needs_a_known_activity_flag_and_scores(spark):
    df = spark.createDataFrame([(0.0, 1, 1, None, 50), (0.0, 1, 1, 2, 50), (0.0, 1, 1, 0, 50)],
                               "Balance double, NumOfProducts int, HasCrCard int, IsActiveMember int, Age int")
    out = df.select(segments.estimated_revenue().alias("r"), segments.risk_score(CHURN_RISK).alias("s4"),
                    segments.risk_score(RETENTION_RISK).alias("s3")).collect()
    assert [r.r for r in out] == [None, None, 320.0]
    assert (out[2].s4, out[2].s3) == (6, 5)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([np.zeros(400), rng.normal(1000, 300, 1200).round(2), [-5.5, 1e-310, 7e300]])
    groups = rng.integers(0, 4, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)] + [(1, None)], "g int, v double")
    levels = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", levels, by=["g"], names=["a", "b", "c", "d", "e"]).collect()}
    for g in range(4):
        sub = values[groups == g]
        assert [got[g].a, got[g].b, got[g].c, got[g].d, got[g].e] == pytest.approx(
            [float(np.quantile(sub, q)) for q in levels], rel=1e-12)
    assert exact_quantile_values(df.where("v is null"), "v", [0.5]) == [None]


def test_country_ranks_match_native_windows_across_many_partitions(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, ["France", "Spain", None][i % 3], float(rng.choice([0.0, 0.0, 10.0, 20.5, 99.0])) if i % 11 else None)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "CustomerId bigint, Geography string, Balance double")
    monkeypatch.setattr(windows, "ROWS_PER_PARTITION", 97)
    got = windows.rank_within_groups(df, "Geography", "Balance", "CustomerId")
    ref = df.select(
        "CustomerId",
        F.percent_rank().over(Window.partitionBy("Geography").orderBy("Balance")).alias("pr"),
        F.ntile(4).over(Window.partitionBy("Geography").orderBy("Balance", "CustomerId")).alias("nt"),
    )
    joined = got.join(ref, "CustomerId")
    assert joined.count() == 3000
    assert joined.where((F.abs(F.col("pr") - F.col("pct_rank")) > 1e-12) | (F.col("nt") != F.col("quartile"))).count() == 0


def test_slice_figures_match_brute_force(spark):
    customers = spark.createDataFrame(
        [(i, ["France", "Spain", "Germany", None][i % 4], ["Male", "Female"][i % 2], ["High-Value", "Low-Value"][i % 3 == 0],
          1 + i % 3, 20 + i % 50, i % 2, i % 5 == 0, float(i * 10), 600.0 + i, float(i) + 0.25)
         for i in range(300)],
        "CustomerId bigint, Geography string, Gender string, ValueSegment string, NumOfProducts int, Age int, "
        "IsActiveMember int, Exited boolean, Balance double, CreditScore double, EstimatedAnnualRevenue double",
    ).withColumn("Exited", F.col("Exited").cast("int"))
    slices = spark.createDataFrame(
        [(1, "all", ["France", "Spain", "Germany"], ["Male", "Female"], ["High-Value", "Low-Value"], [1, 2, 3], 18, 100),
         (2, "empty", [], ["Male"], ["High-Value"], [1], 18, 100),
         (3, "repeats", ["Spain", "Spain"], ["Male", "Male"], ["Low-Value"], [1, 1, 2], 25, 60),
         (4, "inverted", ["France"], ["Male"], ["High-Value"], [1], 70, 30),
         (5, "lower", ["france"], ["Male"], ["High-Value"], [1], 18, 100)],
        "slice_id bigint, slice_name string, countries array<string>, genders array<string>, "
        "value_segments array<string>, product_counts array<int>, age_min int, age_max int",
    )
    kpis = {r.slice_id: r for r in dashboard.slice_kpis(customers, slices).collect()}
    for s in slices.collect():
        members = dashboard.filter_customers(customers, s).collect()
        k = kpis[s.slice_id]
        assert k.total_customers == len(members)
        assert k.total_revenue == pytest.approx(sum(m.EstimatedAnnualRevenue for m in members))
        if members:
            assert k.avg_balance == pytest.approx(np.mean([m.Balance for m in members]))
        else:
            assert (k.active_pct, k.churn_rate_pct, k.avg_balance, k.total_revenue) == (0.0, 0.0, 0.0, 0.0)


def test_quantiles_keep_few_values(spark, monkeypatch):
    kept = {}
    keep = StageTables.keep

    def counted(tables, df, name):
        table = keep(tables, df, name)
        kept[name] = table.count()
        return table

    monkeypatch.setattr(StageTables, "keep", counted)
    values = spark.range(20_000).selectExpr("cast(id as double) as v")
    assert exact_quantiles(values, "v", [0.5]).first()["p50"] == 9999.5
    assert max(kept.values()) < 10_000
