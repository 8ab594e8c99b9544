"""Each job equals its DuckDB reference statement on the sf0.01 tables."""

import math

import duckdb
import pytest

from ledgerlight.plans import jobs
from ledgerlight.plans import reference_sql as R

TABLES = ("bank_customers_raw", "product_catalog", "country_metadata", "dashboard_slices")

CASES = {
    "clean_customers": R.CLEAN_CUSTOMERS_SQL,
    "enrich_customers": R.ENRICHED_CUSTOMERS_SQL,
    "fill_values": R.FILL_VALUES_SQL,
    "balance_quantiles": R.BALANCE_QUANTILES_SQL,
    "standardize_text": R.STANDARDIZED_TEXT_SQL,
    "parse_currency": R.PARSED_BALANCE_SQL,
    "coerce_types": R.COERCED_TYPES_SQL,
    "dedup_by_key": R.DEDUP_BY_KEY_SQL,
    "dedup_exact": R.DEDUP_EXACT_SQL,
    "duplicate_count": R.DUPLICATE_COUNT_SQL,
    "drop_null_keys": R.DROP_NULL_KEYS_SQL,
    "churn_overall": R.CHURN_OVERALL_SQL,
    "churn_by_geography": R.CHURN_BY_GEOGRAPHY_SQL,
    "churn_by_gender": R.CHURN_BY_GENDER_SQL,
    "churn_by_card": R.CHURN_BY_CARD_SQL,
    "churn_by_products": R.CHURN_BY_PRODUCTS_SQL,
    "churn_by_activity": R.CHURN_BY_ACTIVITY_SQL,
    "churn_by_age_band": R.CHURN_BY_AGE_BAND_SQL,
    "churn_by_balance_band": R.CHURN_BY_BALANCE_BAND_SQL,
    "churn_by_tenure": R.CHURN_BY_TENURE_SQL,
    "revenue_total": R.REVENUE_TOTAL_SQL,
    "revenue_by_country": R.REVENUE_BY_COUNTRY_SQL,
    "revenue_by_value_segment": R.REVENUE_BY_VALUE_SEGMENT_SQL,
    "revenue_by_product_count": R.REVENUE_BY_PRODUCT_COUNT_SQL,
    "revenue_by_age_group": R.REVENUE_BY_AGE_GROUP_SQL,
    "segment_deep_dive": R.SEGMENT_DEEP_DIVE_SQL,
    "total_customers": R.TOTAL_CUSTOMERS_SQL,
    "avg_balance": R.AVG_BALANCE_SQL,
    "avg_salary": R.AVG_SALARY_SQL,
    "customers_by_country": R.CUSTOMERS_BY_COUNTRY_SQL,
    "customers_by_gender": R.CUSTOMERS_BY_GENDER_SQL,
    "churn_rate_pct": R.CHURN_RATE_SQL,
    "active_share": R.ACTIVE_SHARE_SQL,
    "top_balances": R.TOP_BALANCES_SQL,
    "low_credit_countries": R.LOW_CREDIT_COUNTRIES_SQL,
    "revenue_by_bundle": R.REVENUE_BY_BUNDLE_SQL,
    "multi_product": R.MULTI_PRODUCT_SQL,
    "top_churn_risk": R.TOP_CHURN_RISK_SQL,
    "country_kpis": R.COUNTRY_KPIS_SQL,
    "balance_rank_in_country": R.BALANCE_RANK_IN_COUNTRY_SQL,
    "running_revenue": R.RUNNING_REVENUE_SQL,
    "churn_by_tenure_band_pct": R.CHURN_BY_TENURE_BAND_PCT_SQL,
    "retention_priority": R.RETENTION_PRIORITY_SQL,
    "country_summary_view": R.COUNTRY_SUMMARY_VIEW_SQL,
    "segment_summary_view": R.SEGMENT_SUMMARY_VIEW_SQL,
    "churn_risk_watchlist_view": R.CHURN_RISK_WATCHLIST_VIEW_SQL,
    "premium_customers_view": R.PREMIUM_CUSTOMERS_VIEW_SQL,
    "customer_bands": R.CUSTOMER_BANDS_SQL,
    "churn_risk_score": R.CHURN_RISK_SCORE_SQL,
    "dashboard_slice_kpis": R.DASHBOARD_SLICE_KPIS_SQL,
    "impute_median": R.IMPUTE_MEDIAN_SQL,
    "impute_mode": R.IMPUTE_MODE_SQL,
    "clip_outliers": R.CLIP_OUTLIERS_SQL,
    "outlier_counts": R.OUTLIER_COUNTS_SQL,
    "rejected_rows": R.REJECTED_ROWS_SQL,
    "value_segment": R.VALUE_SEGMENT_SQL,
    "life_stage_segment": R.LIFE_STAGE_SEGMENT_SQL,
    "high_risk_flag": R.HIGH_RISK_FLAG_SQL,
    "premium_flag": R.PREMIUM_FLAG_SQL,
    "estimate_revenue": R.ESTIMATE_REVENUE_SQL,
    "segment_summary": R.SEGMENT_SUMMARY_SQL,
    "segment_distribution": R.SEGMENT_DISTRIBUTION_SQL,
    "flag_prevalence": R.FLAG_PREVALENCE_SQL,
    "zero_balance_share": R.ZERO_BALANCE_SHARE_SQL,
    "top_revenue_segments": R.TOP_REVENUE_SEGMENTS_SQL,
    "revenue_hierarchy": R.REVENUE_HIERARCHY_SQL,
    "churn_driver_ranking": R.CHURN_DRIVER_RANKING_SQL,
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, sf001, job):
    df = getattr(jobs, job)(spark, sf001)
    ours = _rows(tuple(r) for r in df.collect())
    theirs = _rows(duck.execute(CASES[job]).fetchall())
    assert len(ours) == len(theirs)
    assert ours == theirs
