"""Retention what-if, score backtest, insights report, refitted churn weights and cleaning recovery.

All customers here are made up for the tests.
"""

import math
import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import customer, priced, raw_frame
from ledgerlight.functions.numeric import parse_currency, plain_text
from ledgerlight.operators import campaigns, insights, model
from ledgerlight.operators.windows import totals_below
from ledgerlight.plans import jobs
from ledgerlight.schema import ENRICHED_SCHEMA
from ledgerlight.session import new_run_folder
from ledgerlight.sources.outputs import outputs_of


def frame(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)


def probability(age=40, inactive=0, products=1, balance=1.0):
    z = -2.6 + 0.045 * (age - 38) + 0.9 * inactive + 0.55 * (products == 1) - 0.9 * (products >= 3) - 0.0000035 * (balance - 97_000)
    return 1 / (1 + math.exp(-z))


# ---- what acting on churn drivers would gain --------------------------------------------------

def test_each_action_reprices_and_rescores_the_customers_it_applies_to(spark):
    rows = [
        priced(CustomerId=1, IsActiveMember=0, Balance=1000.0, EstimatedAnnualRevenue=340.0),
        priced(CustomerId=2, Balance=1000.0, EstimatedAnnualRevenue=391.0),
        priced(CustomerId=3, IsActiveMember=0, NumOfProducts=3, Balance=0.0, EstimatedAnnualRevenue=720.0),
        priced(CustomerId=4, NumOfProducts=2), priced(CustomerId=5, Exited=1), priced(CustomerId=6, Exited=None),
        priced(CustomerId=7, Age=None), priced(CustomerId=8, EstimatedAnnualRevenue=None),
    ]
    found = {r["action"]: tuple(r)[2:] for r in campaigns.retention_what_if(frame(spark, rows)).collect()}
    one, one_active = probability(inactive=1, balance=1000), probability(balance=1000)
    two_products, both = probability(inactive=1, products=2, balance=1000), probability(products=2, balance=1000)
    three, three_active = probability(inactive=1, products=3, balance=0), probability(products=3, balance=0)
    assert found["both"] == pytest.approx((1, one, both, (1 - one) * 340, (1 - both) * 621))
    assert found["cross_sell"] == pytest.approx(
        (2, one + one_active, two_products + both, (1 - one) * 340 + (1 - one_active) * 391, (1 - two_products) * 540 + (1 - both) * 621)
    )
    assert found["reactivate"] == pytest.approx(
        (2, one + three, one_active + three_active, (1 - one) * 340 + (1 - three) * 720, (1 - one_active) * 391 + (1 - three_active) * 828)
    )
    assert campaigns.retention_what_if(frame(spark, rows).limit(0)).count() == 0


# ---- how well scores find those who leave -----------------------------------------------------

def by_pairs(scored):
    """AUC and capture of the top tenth, from all pairs and a sorted list."""
    left, stayed = [s for s, y in scored if y], [s for s, y in scored if not y]
    auc = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))
    room, captured = len(scored) / 10, 0.0
    for value in sorted({s for s, _ in scored}, reverse=True):
        tied = [y for s, y in scored if s == value]
        captured += sum(tied) * min(1, max(0, room) / len(tied))
        room -= len(tied)
    return auc, captured / len(left)


def test_the_backtest_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [
        priced(
            CustomerId=i, Age=rng.choice([None, 20, 45, 50, 71]), IsActiveMember=rng.choice([None, 0, 1]), NumOfProducts=rng.choice([1, 2, 3]),
            Balance=rng.choice([0.0, 0.0, 70_000.0, rng.random() * 1e5]), HighRiskChurn=rng.random() < 0.3, Exited=rng.choice([0, 0, 1, None, 2]),
        )
        for i in range(300)
    ]
    customers = frame(spark, rows)
    found = {r["score"]: tuple(r)[1:] for r in campaigns.risk_score_backtest(customers).collect()}
    scores = campaigns.tested_scores()
    assert set(found) == set(scores)
    for name, score in scores.items():
        scored = [tuple(r) for r in customers.filter("Exited < 2").select(score.cast("double").alias("value"), "Exited").dropna().collect()]
        assert found[name] == pytest.approx((len(scored), sum(y for _, y in scored), *by_pairs(scored))), name


def test_a_backtest_without_both_kinds_of_customer_has_no_share_of_pairs(spark):
    nobody = campaigns.risk_score_backtest(frame(spark, []))
    assert [tuple(r)[1:] for r in nobody.collect()] == [(0, 0, None, None)] * 4
    stayed = campaigns.risk_score_backtest(frame(spark, [priced()])).collect()
    assert {tuple(r)[1:] for r in stayed} == {(1, 0, None, None)}
    left = campaigns.risk_score_backtest(frame(spark, [priced(Exited=1)])).collect()
    assert {tuple(r)[1:] for r in left} == {(1, 1, None, 0.1)}


def test_totals_below_span_partitions(spark):
    rows = [(g, float(v), v % 7) for g in "ab" for v in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double, n long").repartition(5)
    found = {(r["g"], r["v"]): r["n_below"] for r in totals_below(df, "g", "v", ["n"]).collect()}
    below = np.concatenate([[0], np.cumsum([v % 7 for v in range(2000)])])
    assert found == {(g, float(v)): below[v] for g in "ab" for v in range(2000)}


# ---- the written report -----------------------------------------------------------------------

def test_insights_by_hand_and_their_text(spark):
    rows = [
        priced(CustomerId=1, Age=65, IsActiveMember=0, Exited=1, Balance=0.0, Tenure=1, HighRiskChurn=True),
        priced(CustomerId=2, Age=25, Geography="Germany", NumOfProducts=3, ValueSegment="High-Value", EstimatedAnnualRevenue=2000.5, Tenure=9),
        priced(CustomerId=3, Age=25, Geography="Spain", Exited=1, Gender="Female", ValueSegment="High-Value", EstimatedAnnualRevenue=None, Tenure=10),
        priced(CustomerId=4, Exited=None, Tenure=4, LifeStageSegment=None),
    ]
    figures = insights.insight_figures(frame(spark, rows))
    found = {r["insight"]: (r["figure"], r["compared_with"]) for r in figures.collect()}
    assert sorted(found) == list(range(1, 23))
    wanted = {
        1: (2 / 3, None), 2: (1, 0.5), 3: (1, 0.5), 4: (1, 0), 5: (0, 1), 6: (1, None), 7: (1, 0.5), 8: (None, 2 / 3), 9: (1, 0.5), 10: (1, None),
        11: (2018.5, None), 12: (2000.5, None), 13: (18, None), 14: (None, 9), 15: (2000.5, None), 16: (None, None), 18: (0.25, None),
        19: (0, None), 20: (0.5, None), 21: (0.75, None), 22: (0.75, None),
    }
    assert {n: found[n] for n in wanted} == wanted
    text = [r["value"] for r in insights.report_text(figures).collect()]
    assert len(text) == 22 and text[1] == "2. 100.0% of customers aged 60 or more have left, against 50.0% of those under 30."
    assert text[10] == "11. The portfolio earns an estimated $2,018.50 a year."
    assert "(no data)" in text[15]
    nothing = insights.insight_figures(frame(spark, []))
    assert nothing.count() == 22 and nothing.filter("figure is not null").isEmpty()


def test_the_report_is_published_once_with_the_current_figures(spark):
    folder = new_run_folder(spark, "test")
    raw_frame(spark, [customer(1), customer(2, Exited="1")]).write.parquet(f"{folder}/bank_customers_raw.parquet")
    for _ in range(2):
        jobs.insights_report(spark, folder)
    outputs = outputs_of(spark, folder)
    lines = [r["value"] for r in spark.read.text(outputs.newest("insights_report")).collect()]
    assert lines[0] == "1. 50.0% of all customers have left." and len(lines) == 22
    assert outputs.superseded("insights_report") == []


# ---- refitted churn weights -------------------------------------------------------------------


# ---- what cleaning brings back ----------------------------------------------------------------

def test_plain_text_reads_back_as_the_same_number(spark):
    values = [0.0, 0.1, 1e-4, 1.25e-7, 999.995, 1e7, 12345678.9, 123456789.123, 9007199254740993.0, 2.5e12, 1e35, 1.7e308]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double").withColumn("text", plain_text(F.col("x")))
    found = df.select("x", "text", parse_currency(F.col("text")).alias("read")).collect()
    assert all(r["x"] == r["read"] for r in found) and found[-1]["text"] is None
    assert all(set(r["text"]) <= set("0123456789.") for r in found[:-1])


def test_cleaning_recovery_counts_defects_and_what_stays_wrong(spark):
    folder = new_run_folder(spark, "test")
    rows = [customer(i, Balance=str(i * 1e6 + 0.125), CreditScore=str(400 + i % 300), Gender="Female" if i % 3 else "Male") for i in range(1, 4001)]
    raw_frame(spark, rows).write.parquet(f"{folder}/bank_customers_raw.parquet")
    found = {r["column_name"]: tuple(r)[1:] for r in jobs.cleaning_recovery(spark, folder).collect()}
    assert len(found) == 12 and {n for n, _, _ in found.values()} == {4000}
    for name in ("Surname", "Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited"):
        assert found[name] == (4000, 0, 0)
    assert all(wrong <= damaged for _, damaged, wrong in found.values())
    assert 480 < found["Gender"][1] < 720 and found["Gender"][2] == 0
    assert found["Geography"][2] == 0  # the only country is also the fill value
    assert found["Age"][1] == found["Age"][2] <= 15
    assert 50 < found["Balance"][1] < 140 and found["Balance"][2] > 0
    assert {r["column_name"]: tuple(r)[1:] for r in jobs.cleaning_recovery(spark, folder).collect()} == found


def test_recovery_keeps_one_table_and_never_joins_customers(spark, capsys):
    folder = new_run_folder(spark, "test")
    raw_frame(spark, [customer(i) for i in range(1, 200)]).write.parquet(f"{folder}/bank_customers_raw.parquet")
    found = jobs.cleaning_recovery(spark, folder)
    kept = {Path(unquote(urlparse(f).path)).parent for f in found.inputFiles() if "/recovery-" in f}
    assert [p.name for p in kept] == ["typed"]
    assert [p.name for p in kept.pop().parent.iterdir() if not p.name.startswith(".")] == ["typed"]
    found.explain()
    assert "SortMergeJoin [CustomerId" not in capsys.readouterr().out


# ---- fitting the churn classifier -------------------------------------------------------------

def test_no_task_of_the_fit_holds_much_more_than_its_share_of_the_customers(spark, monkeypatch):
    monkeypatch.setattr(model, "CUSTOMERS_PER_TASK", 50)
    customers = frame(spark, [priced(CustomerId=i, Age=20 + i % 60, Exited=i % 2) for i in range(1000)]).coalesce(1)
    dealt = model.in_even_tasks(customers)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 100
    assert sorted(dealt.collect()) == sorted(customers.collect())
    few = customers.where("CustomerId < 50")
    assert model.in_even_tasks(few) is few

    fitted_on = []
    monkeypatch.setattr(model, "in_even_tasks", lambda df: fitted_on.append(df.count()) or df)
    model.fit_churn_model(customers)
    assert fitted_on == [1000]
