"""Reference statements in DuckDB SQL that state what the queries return.

They rebuild the customer table from the raw extract with one chain of common
table expressions (text, types, exact medians and modes, fill, first line per
customer, clip, balance quantiles, segments, revenue) and then answer each
question with plain SQL over it.  Tests run them on DuckDB over the same
Parquet tables and compare the answers with the Spark jobs.  Quantiles are
written out as ranks so both engines interpolate with the same formula.
"""

from __future__ import annotations

# White space stripped from text fields (same class as the Spark jobs use).
_WS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_DECIMAL = rf"^{_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*$"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda p: CASE WHEN regexp_matches(p, '^\\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def _category(c: str) -> str:
    return f"nullif({_title(_strip(c))}, 'Nan')"


def _number(c: str) -> str:
    x = f"TRY_CAST(nullif(regexp_extract({c}, '{_DECIMAL}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _whole(c: str) -> str:
    x = _number(c)
    return f"(CASE WHEN {x} = floor({x}) AND {x} BETWEEN -2147483648 AND 2147483647 THEN CAST({x} AS INTEGER) END)"


def _currency(c: str) -> str:
    kept = f"regexp_replace({c}, '[^0-9.\\-]', '', 'g')"
    x = f"(CASE WHEN regexp_full_match({kept}, '-?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({kept} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _quantile_select(source: str, group: str, value: str, levels: dict[str, float]) -> str:
    """Exact linear-interpolation quantiles per group at position q*(n-1)."""
    ranked = (
        f"(SELECT {group} AS g, {value} AS v, row_number() OVER (PARTITION BY {group} ORDER BY {value}) - 1 AS rn, "
        f"count(*) OVER (PARTITION BY {group}) AS n FROM {source} WHERE {value} IS NOT NULL)"
    )
    parts = []
    for name, q in levels.items():
        h = f"(CAST({q!r} AS DOUBLE) * (n - 1))"
        lo = f"max(CASE WHEN rn = floor({h}) THEN v END)"
        hi = f"max(CASE WHEN rn = least(floor({h}) + 1, n - 1) THEN v END)"
        frac = f"any_value({h} - floor({h}))"
        parts.append(f"{lo} + {frac} * ({hi} - {lo}) AS {name}")
    return f"SELECT g, {', '.join(parts)} FROM {ranked} GROUP BY g"


TYPED = f"""
typed AS (
  SELECT SourceLine, RowNumber, CustomerId,
    {_strip('Surname')} AS Surname,
    {_number('CreditScore')} AS CreditScore,
    {_category('Geography')} AS Geography,
    {_category('Gender')} AS Gender,
    {_whole('Age')} AS Age,
    {_whole('Tenure')} AS Tenure,
    {_currency('Balance')} AS Balance,
    {_whole('NumOfProducts')} AS NumOfProducts,
    {_whole('HasCrCard')} AS HasCrCard,
    {_whole('IsActiveMember')} AS IsActiveMember,
    {_number('EstimatedSalary')} AS EstimatedSalary,
    {_whole('Exited')} AS Exited
  FROM bank_customers_raw
)"""

FILLS = f"""
med_src AS (
  SELECT 'CreditScore' AS col, CreditScore AS v FROM typed
  UNION ALL SELECT 'Balance', Balance FROM typed
  UNION ALL SELECT 'EstimatedSalary', EstimatedSalary FROM typed
),
medians AS ({_quantile_select('med_src', 'col', 'v', {'med': 0.5})}),
mode_src AS (
  SELECT 'Geography' AS col, Geography AS v FROM typed WHERE Geography IS NOT NULL
  UNION ALL SELECT 'Gender', Gender FROM typed WHERE Gender IS NOT NULL
),
modes AS (
  SELECT col, v FROM (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, v ASC) AS r
                      FROM mode_src GROUP BY col, v) WHERE r = 1
),
fills AS (
  SELECT
    (SELECT med FROM medians WHERE g = 'CreditScore') AS CreditScore_median,
    (SELECT med FROM medians WHERE g = 'Balance') AS Balance_median,
    (SELECT med FROM medians WHERE g = 'EstimatedSalary') AS EstimatedSalary_median,
    (SELECT v FROM modes WHERE col = 'Geography') AS Geography_mode,
    (SELECT v FROM modes WHERE col = 'Gender') AS Gender_mode
)"""

CLEAN = """
filled AS (
  SELECT t.SourceLine, t.RowNumber, t.CustomerId, t.Surname,
    coalesce(t.CreditScore, f.CreditScore_median) AS CreditScore,
    coalesce(t.Geography, f.Geography_mode) AS Geography,
    coalesce(t.Gender, f.Gender_mode) AS Gender,
    t.Age, t.Tenure,
    coalesce(t.Balance, f.Balance_median) AS Balance,
    t.NumOfProducts, t.HasCrCard, t.IsActiveMember,
    coalesce(t.EstimatedSalary, f.EstimatedSalary_median) AS EstimatedSalary,
    t.Exited
  FROM typed t CROSS JOIN fills f
  WHERE t.CustomerId IS NOT NULL
),
deduped AS (
  SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY SourceLine) = 1
),
clean_ordered AS (
  SELECT SourceLine, CustomerId, Surname,
    CASE WHEN CreditScore < 300 THEN 300.0 WHEN CreditScore > 850 THEN 850.0 ELSE CreditScore END AS CreditScore,
    Geography, Gender,
    CASE WHEN Age < 18 THEN 18 WHEN Age > 100 THEN 100 ELSE Age END AS Age,
    CASE WHEN Tenure < 0 THEN 0 WHEN Tenure > 15 THEN 15 ELSE Tenure END AS Tenure,
    CASE WHEN Balance < 0 THEN 0.0 ELSE Balance END AS Balance,
    NumOfProducts, HasCrCard, IsActiveMember,
    CASE WHEN EstimatedSalary < 0 THEN 0.0 ELSE EstimatedSalary END AS EstimatedSalary,
    Exited
  FROM deduped
),
clean AS (
  SELECT CustomerId, Surname, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts,
         HasCrCard, IsActiveMember, EstimatedSalary, Exited
  FROM clean_ordered
)"""

ENRICHED = f"""
thresholds AS ({_quantile_select("(SELECT 1 AS one, Balance FROM clean)", 'one', 'Balance', {'p25': 0.25, 'p75': 0.75, 'p90': 0.9})}),
customers AS (
  SELECT c.*,
    CASE WHEN coalesce(c.Balance >= t.p75, false) OR (coalesce(c.Balance >= t.p25, false) AND coalesce(c.NumOfProducts >= 2, false))
         THEN 'High-Value'
         WHEN coalesce(c.Balance >= t.p25, false) THEN 'Medium-Value' ELSE 'Low-Value' END AS ValueSegment,
    CASE WHEN c.Age > 0 AND c.Age <= 34 THEN 'Young Professional'
         WHEN c.Age > 34 AND c.Age <= 59 THEN 'Established'
         WHEN c.Age > 59 AND c.Age <= 150 THEN 'Senior' END AS LifeStageSegment,
    coalesce(c.IsActiveMember = 0 AND c.NumOfProducts = 1, false) AS HighRiskChurn,
    coalesce(c.Balance >= t.p90 AND c.HasCrCard = 1 AND c.IsActiveMember = 1, false) AS PremiumCustomer,
    round_even((CAST(0.02 AS DOUBLE) * c.Balance + CAST(200.0 AS DOUBLE) * c.NumOfProducts + CAST(120.0 AS DOUBLE) * c.HasCrCard)
      * CASE WHEN c.IsActiveMember = 1 THEN CAST(1.15 AS DOUBLE) WHEN c.IsActiveMember = 0 THEN CAST(1.0 AS DOUBLE) END
      * 100.0, 0) / 100.0 AS EstimatedAnnualRevenue
  FROM clean c LEFT JOIN thresholds t ON true
)"""

PREFIX = "WITH " + ",".join([TYPED, FILLS, CLEAN, ENRICHED]) + "\n"


def _he(x: str, places: int) -> str:
    """Half to even on the binary value."""
    return f"(round_even(({x}) * {10 ** places}.0, 0) / {10 ** places}.0)"


def _ha(x: str, places: int) -> str:
    """Half away from zero on the binary value."""
    return f"(sign({x}) * floor(abs({x}) * {10 ** places}.0 + 0.5) / {10 ** places}.0)"


def _money(x: str) -> str:
    return f"(CAST(sum(CAST(round_even({x} * 100.0, 0) AS HUGEINT)) AS DOUBLE) / 100.0)"


def _mean4(x: str) -> str:
    return f"((CAST(sum(CAST(round_even({x} * 10000.0, 0) AS HUGEINT)) AS DOUBLE) / 10000.0) / count({x}))"


def _churn_by(key_expr: str, name: str) -> str:
    return PREFIX + (
        f"SELECT {key_expr} AS {name}, count(*) AS customers, CAST(sum(Exited) AS BIGINT) AS churned, "
        f"{_he('sum(Exited) / count(*)', 4)} AS churn_rate FROM customers WHERE {key_expr} IS NOT NULL GROUP BY 1"
    )


def _revenue_by(key_expr: str, name: str) -> str:
    return PREFIX + (
        f"SELECT {key_expr} AS {name}, count(*) AS customers, {_he(_money('EstimatedAnnualRevenue'), 2)} AS total_revenue, "
        f"{_he(_money('EstimatedAnnualRevenue') + ' / count(EstimatedAnnualRevenue)', 2)} AS avg_revenue_per_customer "
        f"FROM customers WHERE {key_expr} IS NOT NULL GROUP BY 1"
    )


AGE_BAND = (
    "CASE WHEN Age > 17 AND Age <= 29 THEN '18-29' WHEN Age > 29 AND Age <= 39 THEN '30-39' "
    "WHEN Age > 39 AND Age <= 49 THEN '40-49' WHEN Age > 49 AND Age <= 59 THEN '50-59' "
    "WHEN Age > 59 AND Age <= 100 THEN '60+' END"
)
BALANCE_BAND = (
    "CASE WHEN Balance > -1 AND Balance <= 0 THEN 'Zero' WHEN Balance > 0 AND Balance <= 50000 THEN '1-50K' "
    "WHEN Balance > 50000 AND Balance <= 100000 THEN '50-100K' WHEN Balance > 100000 AND Balance <= 150000 THEN '100-150K' "
    "WHEN Balance > 150000 AND Balance <= 1000000 THEN '150K+' END"
)
TENURE_BAND = (
    "CASE WHEN Tenure > -1 AND Tenure <= 2 THEN '0-2 yrs' WHEN Tenure > 2 AND Tenure <= 5 THEN '3-5 yrs' "
    "WHEN Tenure > 5 AND Tenure <= 8 THEN '6-8 yrs' WHEN Tenure > 8 AND Tenure <= 15 THEN '9+ yrs' END"
)
RISK4 = (
    "(CASE WHEN IsActiveMember = 0 THEN 2 ELSE 0 END + CASE WHEN NumOfProducts = 1 THEN 2 ELSE 0 END "
    "+ CASE WHEN Age >= 50 THEN 1 ELSE 0 END + CASE WHEN Balance = 0 THEN 1 ELSE 0 END)"
)
RISK3 = (
    "(CASE WHEN IsActiveMember = 0 THEN 2 ELSE 0 END + CASE WHEN NumOfProducts = 1 THEN 2 ELSE 0 END "
    "+ CASE WHEN Age >= 50 THEN 1 ELSE 0 END)"
)

CLEAN_CUSTOMERS_SQL = PREFIX + "SELECT * FROM clean"
ENRICHED_CUSTOMERS_SQL = PREFIX + "SELECT * FROM customers"
FILL_VALUES_SQL = PREFIX + "SELECT * FROM fills"
BALANCE_QUANTILES_SQL = PREFIX + _quantile_select(
    "(SELECT 1 AS one, Balance FROM clean)", "one", "Balance", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
).replace("SELECT g, ", "SELECT ", 1)
STANDARDIZED_TEXT_SQL = PREFIX + "SELECT SourceLine, Surname, Geography, Gender FROM typed"
PARSED_BALANCE_SQL = PREFIX + "SELECT SourceLine, Balance FROM typed"
COERCED_TYPES_SQL = PREFIX + (
    "SELECT SourceLine, CreditScore, EstimatedSalary, Age, Tenure, NumOfProducts, HasCrCard, IsActiveMember, Exited FROM typed"
)
DEDUP_BY_KEY_SQL = (
    "SELECT * FROM bank_customers_raw WHERE CustomerId IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY SourceLine) = 1"
)
DEDUP_EXACT_SQL = (
    "SELECT min(SourceLine) AS SourceLine, RowNumber, CustomerId, Surname, CreditScore, Geography, Gender, Age, Tenure, "
    "Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited FROM bank_customers_raw "
    "GROUP BY ALL"
)
DUPLICATE_COUNT_SQL = (
    "SELECT CAST((SELECT count(*) FROM bank_customers_raw) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (SourceLine) "
    "FROM bank_customers_raw)) AS BIGINT) AS duplicate_rows"
)
DROP_NULL_KEYS_SQL = "SELECT * FROM bank_customers_raw WHERE CustomerId IS NOT NULL"
CHURN_OVERALL_SQL = PREFIX + f"SELECT {_he('sum(Exited) / count(Exited)', 4)} AS churn_rate FROM customers"
CHURN_BY_GEOGRAPHY_SQL = _churn_by("Geography", "Geography")
CHURN_BY_GENDER_SQL = _churn_by("Gender", "Gender")
CHURN_BY_CARD_SQL = _churn_by("HasCrCard", "HasCrCard")
CHURN_BY_PRODUCTS_SQL = _churn_by("NumOfProducts", "NumOfProducts")
CHURN_BY_ACTIVITY_SQL = _churn_by("IsActiveMember", "IsActiveMember")
CHURN_BY_AGE_BAND_SQL = _churn_by(AGE_BAND, "AgeBand")
CHURN_BY_BALANCE_BAND_SQL = _churn_by(BALANCE_BAND, "BalanceBand")
CHURN_BY_TENURE_SQL = _churn_by(TENURE_BAND, "TenureBand")
REVENUE_TOTAL_SQL = PREFIX + f"SELECT coalesce({_he(_money('EstimatedAnnualRevenue'), 2)}, 0.0) AS total_estimated_revenue FROM customers"
REVENUE_BY_COUNTRY_SQL = _revenue_by("Geography", "Geography")
REVENUE_BY_VALUE_SEGMENT_SQL = _revenue_by("ValueSegment", "ValueSegment")
REVENUE_BY_PRODUCT_COUNT_SQL = _revenue_by("NumOfProducts", "NumOfProducts")
REVENUE_BY_AGE_GROUP_SQL = _revenue_by(AGE_BAND, "AgeGroup")
SEGMENT_DEEP_DIVE_SQL = PREFIX + (
    f"SELECT ValueSegment, LifeStageSegment, count(*) AS customers, {_he('sum(Exited) / count(Exited)', 3)} AS churn_rate, "
    f"{_he(_mean4('Balance'), 3)} AS avg_balance, {_he(_money('EstimatedAnnualRevenue'), 3)} AS total_revenue "
    "FROM customers WHERE ValueSegment IS NOT NULL AND LifeStageSegment IS NOT NULL GROUP BY 1, 2"
)
TOTAL_CUSTOMERS_SQL = PREFIX + "SELECT count(*) AS total_customers FROM customers"
AVG_BALANCE_SQL = PREFIX + f"SELECT {_ha(_mean4('Balance'), 2)} AS avg_balance FROM customers"
AVG_SALARY_SQL = PREFIX + f"SELECT {_ha(_mean4('EstimatedSalary'), 2)} AS avg_salary FROM customers"
CUSTOMERS_BY_COUNTRY_SQL = PREFIX + "SELECT Geography AS country, count(*) AS customer_count FROM customers GROUP BY 1"
CUSTOMERS_BY_GENDER_SQL = PREFIX + (
    f"SELECT Gender AS gender, count(*) AS customer_count, "
    f"{_ha('100.0 * count(*) / (SELECT count(*) FROM customers)', 2)} AS pct_of_total FROM customers GROUP BY 1"
)
CHURN_RATE_SQL = PREFIX + (
    f"SELECT CAST(sum(Exited) AS BIGINT) AS churned_customers, count(*) AS total_customers, "
    f"{_ha('100.0 * sum(Exited) / count(*)', 2)} AS churn_rate_pct FROM customers"
)
ACTIVE_SHARE_SQL = PREFIX + (
    f"SELECT {_ha('100.0 * coalesce(sum(IsActiveMember), 0) / count(*)', 2)} AS active_pct, "
    f"{_ha('100.0 * (count(*) - coalesce(sum(IsActiveMember), 0)) / count(*)', 2)} AS inactive_pct FROM customers"
)
TOP_BALANCES_SQL = PREFIX + (
    "SELECT CustomerId, Surname, Geography, Balance, EstimatedAnnualRevenue, "
    "CASE WHEN Balance >= 150000 THEN 'Ultra High Net Worth' WHEN Balance >= 100000 THEN 'High Net Worth' "
    "ELSE 'Affluent' END AS wealth_tier FROM customers ORDER BY Balance DESC NULLS LAST, CustomerId LIMIT 10"
)
LOW_CREDIT_COUNTRIES_SQL = PREFIX + (
    f"SELECT country, {_ha('m', 1)} AS avg_credit_score, customers FROM "
    f"(SELECT Geography AS country, {_mean4('CreditScore')} AS m, count(*) AS customers FROM customers GROUP BY 1) "
    "WHERE m < 660"
)
REVENUE_BY_BUNDLE_SQL = PREFIX + (
    f"SELECT c.ValueSegment, p.ProductBundleName, count(*) AS customers, {_ha(_money('EstimatedAnnualRevenue'), 2)} AS total_revenue, "
    f"{_ha(_money('EstimatedAnnualRevenue') + ' / count(EstimatedAnnualRevenue)', 2)} AS avg_revenue_per_customer "
    "FROM customers c JOIN product_catalog p ON c.NumOfProducts = p.NumOfProducts GROUP BY 1, 2"
)
MULTI_PRODUCT_SQL = PREFIX + (
    "SELECT CustomerId, Surname, NumOfProducts, CASE WHEN NumOfProducts >= 3 THEN 'Deeply Cross-Sold' "
    "ELSE 'Multi-Product' END AS multi_product_tier FROM customers WHERE NumOfProducts >= 2"
)
TOP_CHURN_RISK_SQL = PREFIX + (
    f"SELECT CustomerId, Surname, Geography, Age, NumOfProducts, IsActiveMember, CAST({RISK4} AS INTEGER) AS churn_risk_score "
    f"FROM customers WHERE Exited = 0 ORDER BY churn_risk_score DESC, CustomerId LIMIT 25"
)
COUNTRY_KPIS_SQL = PREFIX + (
    "SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM ("
    f"SELECT c.Geography, m.Region, count(*) AS customers, {_ha(_mean4('c.Balance'), 2)} AS avg_balance, "
    f"{_ha('100.0 * sum(c.Exited) / count(*)', 2)} AS churn_rate_pct, {_ha(_money('c.EstimatedAnnualRevenue'), 2)} AS total_revenue "
    "FROM customers c JOIN country_metadata m ON c.Geography = m.Geography GROUP BY 1, 2)"
)
BALANCE_RANK_IN_COUNTRY_SQL = PREFIX + (
    f"SELECT CustomerId, Geography, Balance, {_ha('percent_rank() OVER (PARTITION BY Geography ORDER BY Balance NULLS FIRST)', 3)} "
    "AS balance_percentile_in_country, CAST(ntile(4) OVER (PARTITION BY Geography ORDER BY Balance NULLS FIRST, CustomerId) AS INTEGER) "
    "AS balance_quartile_in_country FROM customers"
)
RUNNING_REVENUE_SQL = PREFIX + (
    "SELECT Geography, CustomerId, EstimatedAnnualRevenue, CAST(sum(CAST(round_even(EstimatedAnnualRevenue * 100.0, 0) AS HUGEINT)) "
    "OVER (PARTITION BY Geography ORDER BY CustomerId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0 "
    "AS running_revenue_in_country FROM customers ORDER BY Geography NULLS FIRST, CustomerId LIMIT 50"
)
CHURN_BY_TENURE_BAND_PCT_SQL = PREFIX + (
    "SELECT CASE WHEN Tenure <= 2 THEN '0-2 yrs' WHEN Tenure <= 5 THEN '3-5 yrs' WHEN Tenure <= 8 THEN '6-8 yrs' "
    f"ELSE '9+ yrs' END AS tenure_band, count(*) AS customers, {_ha('100.0 * sum(Exited) / count(*)', 2)} AS churn_rate_pct "
    "FROM customers GROUP BY 1"
)
RETENTION_PRIORITY_SQL = PREFIX + (
    f"SELECT CustomerId, Surname, Geography, Balance, EstimatedAnnualRevenue, CAST({RISK3} AS INTEGER) AS churn_risk_score "
    f"FROM customers WHERE Exited = 0 AND ValueSegment = 'High-Value' AND {RISK3} >= 3 "
    "ORDER BY EstimatedAnnualRevenue DESC NULLS LAST, CustomerId LIMIT 20"
)
COUNTRY_SUMMARY_VIEW_SQL = PREFIX + (
    f"SELECT Geography AS country, count(*) AS total_customers, CAST(sum(Exited) AS BIGINT) AS churned_customers, "
    f"{_ha('100.0 * sum(Exited) / count(*)', 2)} AS churn_rate_pct, {_ha(_mean4('Balance'), 2)} AS avg_balance, "
    f"{_ha(_mean4('CreditScore'), 1)} AS avg_credit_score, {_ha(_money('EstimatedAnnualRevenue'), 2)} AS total_estimated_revenue "
    "FROM customers GROUP BY 1"
)
SEGMENT_SUMMARY_VIEW_SQL = PREFIX + (
    f"SELECT ValueSegment AS value_segment, LifeStageSegment AS life_stage_segment, count(*) AS customers, "
    f"{_ha(_mean4('Balance'), 2)} AS avg_balance, {_ha('100.0 * sum(Exited) / count(*)', 2)} AS churn_rate_pct, "
    f"{_ha(_money('EstimatedAnnualRevenue'), 2)} AS total_estimated_revenue FROM customers GROUP BY 1, 2"
)
CHURN_RISK_WATCHLIST_VIEW_SQL = PREFIX + (
    "SELECT CustomerId, Surname, Geography, Age, Balance, NumOfProducts, IsActiveMember, EstimatedAnnualRevenue, "
    f"CAST({RISK4} AS INTEGER) AS churn_risk_score FROM customers WHERE Exited = 0"
)
PREMIUM_CUSTOMERS_VIEW_SQL = PREFIX + (
    "SELECT CustomerId, Surname, Geography, Balance, NumOfProducts, EstimatedAnnualRevenue FROM customers WHERE PremiumCustomer"
)
CUSTOMER_BANDS_SQL = PREFIX + (
    f"SELECT CustomerId, {AGE_BAND} AS AgeBand, {BALANCE_BAND} AS BalanceBand, {TENURE_BAND} AS TenureBand FROM clean"
)
CHURN_RISK_SCORE_SQL = PREFIX + (
    f"SELECT CustomerId, CAST({RISK4} AS INTEGER) AS churn_risk_score, CAST({RISK3} AS INTEGER) AS retention_risk_score FROM customers"
)
DASHBOARD_SLICE_KPIS_SQL = PREFIX + (
    "SELECT s.slice_id, count(c.CustomerId) AS total_customers, CAST(coalesce(sum(c.IsActiveMember), 0) AS BIGINT) AS active_customers, "
    "coalesce(100.0 * sum(c.IsActiveMember) / count(c.CustomerId), 0.0) AS active_pct, "
    "coalesce(100.0 * (sum(c.Exited) / count(c.Exited)), 0.0) AS churn_rate_pct, "
    f"coalesce({_mean4('c.Balance')}, 0.0) AS avg_balance, coalesce({_mean4('c.CreditScore')}, 0.0) AS avg_credit_score, "
    f"coalesce({_money('c.EstimatedAnnualRevenue')}, 0.0) AS total_revenue "
    "FROM dashboard_slices s LEFT JOIN customers c ON list_contains(s.countries, c.Geography) "
    "AND list_contains(s.genders, c.Gender) AND list_contains(s.value_segments, c.ValueSegment) "
    "AND list_contains(s.product_counts, c.NumOfProducts) AND c.Age BETWEEN s.age_min AND s.age_max GROUP BY s.slice_id"
)

IMPUTE_MEDIAN_SQL = PREFIX + (
    "SELECT t.SourceLine, coalesce(t.CreditScore, f.CreditScore_median) AS CreditScore, "
    "coalesce(t.Balance, f.Balance_median) AS Balance, coalesce(t.EstimatedSalary, f.EstimatedSalary_median) AS EstimatedSalary "
    "FROM typed t CROSS JOIN fills f"
)
IMPUTE_MODE_SQL = PREFIX + (
    "SELECT t.SourceLine, coalesce(t.Geography, f.Geography_mode) AS Geography, coalesce(t.Gender, f.Gender_mode) AS Gender "
    "FROM typed t CROSS JOIN fills f"
)
CLIP_OUTLIERS_SQL = PREFIX + (
    "SELECT SourceLine, CASE WHEN Age < 18 THEN 18 WHEN Age > 100 THEN 100 ELSE Age END AS Age, "
    "CASE WHEN CreditScore < 300 THEN 300.0 WHEN CreditScore > 850 THEN 850.0 ELSE CreditScore END AS CreditScore, "
    "CASE WHEN Tenure < 0 THEN 0 WHEN Tenure > 15 THEN 15 ELSE Tenure END AS Tenure, "
    "CASE WHEN Balance < 0 THEN 0.0 ELSE Balance END AS Balance, "
    "CASE WHEN EstimatedSalary < 0 THEN 0.0 ELSE EstimatedSalary END AS EstimatedSalary FROM typed"
)
OUTLIER_COUNTS_SQL = PREFIX + (
    "SELECT 'Age_out_of_range' AS rule, count(*) FILTER (WHERE Age < 18 OR Age > 100) AS rows FROM deduped "
    "UNION ALL SELECT 'CreditScore_out_of_range', count(*) FILTER (WHERE CreditScore < 300 OR CreditScore > 850) FROM deduped "
    "UNION ALL SELECT 'Balance_negative', count(*) FILTER (WHERE Balance < 0) FROM deduped "
    "UNION ALL SELECT 'EstimatedSalary_negative', count(*) FILTER (WHERE EstimatedSalary < 0) FROM deduped"
)
REJECTED_ROWS_SQL = (
    "SELECT SourceLine, CustomerId, CASE WHEN CustomerId IS NULL THEN 'null_key' ELSE 'duplicate' END AS reason "
    "FROM bank_customers_raw WHERE CustomerId IS NULL OR SourceLine > "
    "(SELECT min(SourceLine) FROM bank_customers_raw r WHERE r.CustomerId = bank_customers_raw.CustomerId)"
)
VALUE_SEGMENT_SQL = PREFIX + "SELECT CustomerId, ValueSegment FROM customers"
LIFE_STAGE_SEGMENT_SQL = PREFIX + "SELECT CustomerId, Age, LifeStageSegment FROM customers"
HIGH_RISK_FLAG_SQL = PREFIX + "SELECT CustomerId, HighRiskChurn FROM customers"
PREMIUM_FLAG_SQL = PREFIX + "SELECT CustomerId, PremiumCustomer FROM customers"
ESTIMATE_REVENUE_SQL = PREFIX + "SELECT CustomerId, EstimatedAnnualRevenue FROM customers"
SEGMENT_SUMMARY_SQL = PREFIX + (
    f"SELECT ValueSegment, count(*) AS customers, {_he(_mean4('Balance'), 2)} AS avg_balance, "
    f"{_he(_mean4('CreditScore'), 2)} AS avg_credit_score, {_he('sum(Exited) / count(Exited)', 2)} AS churn_rate, "
    f"{_he('sum(NumOfProducts) / count(NumOfProducts)', 2)} AS avg_products FROM customers WHERE ValueSegment IS NOT NULL GROUP BY 1"
)
SEGMENT_DISTRIBUTION_SQL = PREFIX + (
    "SELECT 'ValueSegment' AS segment_type, ValueSegment AS segment, count(*) AS customers FROM customers "
    "WHERE ValueSegment IS NOT NULL GROUP BY 2 UNION ALL SELECT 'LifeStageSegment', LifeStageSegment, count(*) "
    "FROM customers WHERE LifeStageSegment IS NOT NULL GROUP BY 2"
)
FLAG_PREVALENCE_SQL = PREFIX + (
    f"SELECT 'HighRiskChurn' AS flag, count(*) FILTER (WHERE HighRiskChurn) AS flagged, "
    f"{_he('count(*) FILTER (WHERE HighRiskChurn) / count(*)', 3)} * 100.0 AS pct FROM customers "
    f"UNION ALL SELECT 'PremiumCustomer', count(*) FILTER (WHERE PremiumCustomer), "
    f"{_he('count(*) FILTER (WHERE PremiumCustomer) / count(*)', 3)} * 100.0 FROM customers"
)
ZERO_BALANCE_SHARE_SQL = PREFIX + (
    f"SELECT count(*) FILTER (WHERE Balance = 0) AS zero_balance_rows, "
    f"{_he('count(*) FILTER (WHERE Balance = 0) / count(*)', 3)} AS share FROM clean"
)
TOP_REVENUE_SEGMENTS_SQL = PREFIX + (
    "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, ValueSegment, LifeStageSegment) AS INTEGER) AS rank, * FROM ("
    f"SELECT ValueSegment, LifeStageSegment, count(*) AS customers, {_he(_money('EstimatedAnnualRevenue'), 2)} AS total_revenue "
    "FROM customers WHERE ValueSegment IS NOT NULL AND LifeStageSegment IS NOT NULL GROUP BY 1, 2) "
    "ORDER BY total_revenue DESC, ValueSegment, LifeStageSegment LIMIT 5"
)
REVENUE_HIERARCHY_SQL = PREFIX + (
    f"SELECT 2 AS level, ValueSegment, LifeStageSegment, count(*) AS customers, {_money('EstimatedAnnualRevenue')} AS total_revenue "
    "FROM customers WHERE ValueSegment IS NOT NULL AND LifeStageSegment IS NOT NULL GROUP BY 2, 3 "
    f"UNION ALL SELECT 1, ValueSegment, NULL, count(*), {_money('EstimatedAnnualRevenue')} "
    "FROM customers WHERE ValueSegment IS NOT NULL AND LifeStageSegment IS NOT NULL GROUP BY 2"
)
CHURN_DRIVER_RANKING_SQL = PREFIX + (
    "SELECT dimension, segment, count(Exited) AS customers, "
    f"{_he('sum(Exited) / count(Exited)', 4)} AS churn_rate, "
    f"CASE WHEN any_value(base) <> 0 THEN {_he('(sum(Exited) / count(Exited)) / any_value(base)', 2)} END AS lift_vs_overall "
    "FROM (SELECT u.dimension, u.segment, u.Exited, b.base FROM ("
    "SELECT 'Geography' AS dimension, CAST(Geography AS VARCHAR) AS segment, Exited FROM customers "
    "UNION ALL SELECT 'Gender', CAST(Gender AS VARCHAR), Exited FROM customers "
    "UNION ALL SELECT 'IsActiveMember', CAST(IsActiveMember AS VARCHAR), Exited FROM customers "
    "UNION ALL SELECT 'NumOfProducts', CAST(NumOfProducts AS VARCHAR), Exited FROM customers "
    "UNION ALL SELECT 'HasCrCard', CAST(HasCrCard AS VARCHAR), Exited FROM customers "
    "UNION ALL SELECT 'LifeStageSegment', CAST(LifeStageSegment AS VARCHAR), Exited FROM customers) u "
    f"CROSS JOIN (SELECT {_he('sum(Exited) / count(Exited)', 4)} AS base FROM customers) b WHERE u.segment IS NOT NULL) "
    "GROUP BY 1, 2 HAVING count(Exited) > 0"
)
