"""Profiles against pandas on the sf0.01 clean and priced tables."""

import numpy as np
import pytest

from ledgerlight.plans import jobs


def test_describe_numeric_matches_pandas(spark, sf001):
    clean = jobs.clean_customers(spark, sf001).toPandas()
    got = {r.column_name: r for r in jobs.describe_numeric(spark, sf001).collect()}
    for c in ("Age", "Balance", "CreditScore", "EstimatedSalary"):
        s = clean[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(s)
        assert r.mean == pytest.approx(s.mean(), rel=1e-12)
        assert r["std"] == pytest.approx(s.std(ddof=1), rel=1e-9)
        assert (r["min"], r["max"]) == (s.min(), s.max())
        assert [r.p25, r.p50, r.p75] == pytest.approx([s.quantile(q) for q in (0.25, 0.5, 0.75)], rel=1e-12)


def test_box_stats_and_histogram_match_numpy(spark, sf001):
    customers = jobs.enrich_customers(spark, sf001).toPandas()
    for r in jobs.box_stats(spark, sf001).collect():
        v = customers.loc[customers.Geography == r.Geography, "CreditScore"].dropna().to_numpy(float)
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        assert (r.customers, r.outliers) == (len(v), int(((v < lo) | (v > hi)).sum()))
        assert [r.q1, r.median, r.q3] == pytest.approx([q1, med, q3], rel=1e-12)
        assert (r.lower_whisker, r.upper_whisker) == (inside.min(), inside.max())
    hist = jobs.histogram(spark, sf001).toPandas()
    for c, k in (("Age", 30), ("Balance", 40), ("CreditScore", 30)):
        v = customers[c].dropna().to_numpy(float)
        counts, _ = np.histogram(v, bins=k, range=(v.min(), v.max()))
        ours = hist[hist.column_name == c].sort_values("bin")["rows"].to_numpy()
        assert len(ours) == k and ours.sum() == len(v)
        assert (np.abs(ours - counts) <= 1).all()
