"""The query catalogue: one job per question, each a function of
``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the extract ``bank_customers_raw`` and the
tables ``product_catalog``, ``country_metadata`` and ``dashboard_slices`` as
Parquet.  Jobs over the clean or priced customers share the session's stage
tables (see :mod:`ledgerlight.plans.pipeline`), so a report does not rebuild
the cleaning pipeline it depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.bins import bucketize
from ledgerlight.operators import campaigns, churn, cleaning, dashboard, insights, model, portfolio, profiling, quality, revenue, segments
from ledgerlight.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerlight.plans import catalog, pipeline, questions, reports
from ledgerlight.plans.pipeline import CustomerStages, stages_in
from ledgerlight.rules import AGE_BANDS, BALANCE_BANDS, CHURN_RISK, RETENTION_RISK, TENURE_BANDS
from ledgerlight.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ORDER_COLUMN
from ledgerlight.session import StageTables, new_run_folder
from ledgerlight.sources import sinks, synthetic
from ledgerlight.sources.extract import RAW_TABLE, read_country_metadata, read_dashboard_slices, read_raw_extract, table_path
from ledgerlight.sources.outputs import outputs_of
from ledgerlight.streaming.first_records import run_first_records


def _stages(spark: SparkSession, data_dir: str) -> CustomerStages:
    return stages_in(spark, data_dir)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).enriched


def _slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dashboard_slices(spark, table_path(data_dir, "dashboard_slices"))


# ---- reading and cleaning the extract ---------------------------------------------------

def read_raw(spark, data_dir):
    return read_raw_extract(spark, table_path(data_dir, RAW_TABLE))


def standardize_text(spark, data_dir):
    return cleaning.standardize_text(read_raw(spark, data_dir)).select(ORDER_COLUMN, "Surname", "Geography", "Gender")


def parse_currency(spark, data_dir):
    return cleaning.parse_balance(read_raw(spark, data_dir)).select(ORDER_COLUMN, "Balance")


def coerce_types(spark, data_dir):
    cols = list(cleaning.DOUBLE_COLUMNS + cleaning.INT_COLUMNS)
    return cleaning.coerce_types(read_raw(spark, data_dir)).select(ORDER_COLUMN, *cols)


def fill_values(spark, data_dir):
    stages = _stages(spark, data_dir)
    row = stages.fills.as_row()
    return stages.typed.agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.lit(row[f"{c}_median"]).cast("double").alias(f"{c}_median") for c in cleaning.MEDIAN_COLUMNS],
        *[F.lit(row[f"{c}_mode"]).cast("string").alias(f"{c}_mode") for c in cleaning.MODE_COLUMNS],
    )


def impute_median(spark, data_dir):
    stages = _stages(spark, data_dir)
    return cleaning.impute_median(stages.typed, stages.fills).select(ORDER_COLUMN, *cleaning.MEDIAN_COLUMNS)


def impute_mode(spark, data_dir):
    stages = _stages(spark, data_dir)
    return cleaning.impute_mode(stages.typed, stages.fills).select(ORDER_COLUMN, *cleaning.MODE_COLUMNS)


def drop_null_keys(spark, data_dir):
    return cleaning.drop_null_keys(read_raw(spark, data_dir))


def dedup_exact(spark, data_dir):
    return cleaning.keep_first_exact(read_raw(spark, data_dir))


def dedup_by_key(spark, data_dir):
    return cleaning.keep_first_per_key(read_raw(spark, data_dir))


def clip_outliers(spark, data_dir):
    typed = _stages(spark, data_dir).typed
    return cleaning.clip_outliers(typed).select(ORDER_COLUMN, "Age", "CreditScore", "Tenure", "Balance", "EstimatedSalary")


def clean_customers(spark, data_dir):
    """Rebuild and publish the clean table, its quality rules and the cleaning report."""
    return pipeline.audited_stages(spark, table_path(data_dir, RAW_TABLE), outputs_of(spark, data_dir)).clean


def cleaning_report(spark, data_dir):
    return _stages(spark, data_dir).report


def validate_quality(spark, data_dir):
    return _stages(spark, data_dir).validation


def schema_contract(spark, data_dir):
    """Publish the customers with their declared types, and list what breaks the declared schema."""
    load_declared_table(spark, data_dir)
    return quality.schema_contract(_customers(spark, data_dir))


def load_declared_table(spark, data_dir):
    """Publish the customers that the declared schema accepts, typed, and set the refused ones aside."""
    accepted, refused = quality.split_by_declared_schema(_customers(spark, data_dir))
    outputs = outputs_of(spark, data_dir)
    outputs.publish(refused, "customers_refused")
    return outputs.publish(accepted, "customers_declared_types")


def late_corrections(spark, data_dir):
    """Fields in which a later line disagrees with the kept line of its customer."""
    return quality.late_corrections(read_raw(spark, data_dir))


def rejected_rows(spark, data_dir):
    """Quarantine the rejected lines (all raw columns) and list them with the reason."""
    rejected = quality.rejected_lines(read_raw(spark, data_dir))
    return outputs_of(spark, data_dir).publish(rejected, "rejected_rows").select(ORDER_COLUMN, "CustomerId", "reason")


def null_profile(spark, data_dir):
    stages = _stages(spark, data_dir)
    filled = cleaning.drop_null_keys(cleaning.impute(stages.typed, stages.fills))
    return quality.null_profile(read_raw(spark, data_dir), stages.typed, filled)


def duplicate_count(spark, data_dir):
    return quality.duplicate_count(read_raw(spark, data_dir))


def outlier_counts(spark, data_dir):
    return _stages(spark, data_dir).outliers


def export_stage_csv(spark, data_dir):
    """Write the clean table as a headed CSV folder, the newest version of the export, and read it back."""
    outputs = outputs_of(spark, data_dir)
    location = outputs.new_version("clean_customers_csv")
    sinks.export_csv(_stages(spark, data_dir).clean, location)
    outputs.finish(location)
    return sinks.read_csv_export(spark, location, CLEAN_SCHEMA)


# ---- segments and pricing ---------------------------------------------------------------

def enrich_customers(spark, data_dir):
    """The whole batch job from scratch: publish every output and return the priced customers."""
    return pipeline.refresh_customers(spark, table_path(data_dir, RAW_TABLE), outputs_of(spark, data_dir))


def segment_customers(spark, data_dir):
    return outputs_of(spark, data_dir).publish(_stages(spark, data_dir).segmented, "bank_customers_segmented")


def load_customers_table(spark, data_dir):
    """Publish the priced customers and point the name ``customers`` at them."""
    return pipeline.load_customers(_customers(spark, data_dir), outputs_of(spark, data_dir))


def batch_outputs(spark, data_dir):
    """Run the whole batch job and count the rows of every output as a later session reads it."""
    return pipeline.run_batch(spark, table_path(data_dir, RAW_TABLE), outputs_of(spark, data_dir))


def value_segment(spark, data_dir):
    return _customers(spark, data_dir).select("CustomerId", "ValueSegment")


def customer_bands(spark, data_dir):
    return _stages(spark, data_dir).clean.select("CustomerId", *[v.alias(k) for k, v in segments.band_columns().items()])


def life_stage_segment(spark, data_dir):
    return _customers(spark, data_dir).select("CustomerId", "Age", "LifeStageSegment")


def high_risk_flag(spark, data_dir):
    return _customers(spark, data_dir).select("CustomerId", "HighRiskChurn")


def premium_flag(spark, data_dir):
    return _customers(spark, data_dir).select("CustomerId", "PremiumCustomer")


def estimate_revenue(spark, data_dir):
    return _customers(spark, data_dir).select("CustomerId", "EstimatedAnnualRevenue")


def churn_risk_score(spark, data_dir):
    return _customers(spark, data_dir).select(
        "CustomerId",
        segments.risk_score(CHURN_RISK).alias("churn_risk_score"),
        segments.risk_score(RETENTION_RISK).alias("retention_risk_score"),
    )


def churn_propensity(spark, data_dir):
    return _stages(spark, data_dir).clean.select("CustomerId", segments.churn_probability().alias("churn_probability"))


def balance_quantiles(spark, data_dir):
    clean = _stages(spark, data_dir).clean
    names = ["p25", "p50", "p75", "p90"]
    found = exact_quantiles(clean, "Balance", [0.25, 0.5, 0.75, 0.9], names=names).collect()
    values = found[0].asDict() if found else {n: None for n in names}
    # one row even when there is no balance at all
    return clean.agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.lit(values[n]).cast("double").alias(n) for n in names]
    )


def balance_quantiles_approx(spark, data_dir):
    return approx_quantiles(_stages(spark, data_dir).clean, "Balance", [0.25, 0.5, 0.75, 0.9],
                            names=["p25", "p50", "p75", "p90"])


# ---- churn --------------------------------------------------------------------------------

def churn_overall(spark, data_dir):
    return churn.churn_overall(_customers(spark, data_dir))


def churn_by_card(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), "HasCrCard")


def churn_by_geography(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), "Geography")


def country_churn_adjusted(spark, data_dir):
    """Churn per country with the mix of customers held equal."""
    countries = read_country_metadata(spark, table_path(data_dir, "country_metadata"))
    return churn.adjusted_country_churn(_customers(spark, data_dir), countries)


def churn_risk_profiles(spark, data_dir):
    return churn.churn_risk_profiles(_customers(spark, data_dir))


def retention_campaigns(spark, data_dir):
    """Publish the outreach lists, each driver's in a folder of its own."""
    return outputs_of(spark, data_dir).publish(campaigns.retention_lists(_customers(spark, data_dir)), "retention_lists", "driver")


def retention_what_if(spark, data_dir):
    return campaigns.retention_what_if(_customers(spark, data_dir))


def risk_score_backtest(spark, data_dir):
    return campaigns.risk_score_backtest(_customers(spark, data_dir))


def churn_by_value_segment(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), "ValueSegment")


def churn_by_gender(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), "Gender")


def churn_by_age_band(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), bucketize(F.col("Age"), AGE_BANDS), "AgeBand")


def churn_by_balance_band(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), bucketize(F.col("Balance"), BALANCE_BANDS), "BalanceBand")


def churn_by_products(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), "NumOfProducts")


def churn_by_tenure(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), bucketize(F.col("Tenure"), TENURE_BANDS), "TenureBand")


def churn_by_activity(spark, data_dir):
    return churn.churn_by(_customers(spark, data_dir), "IsActiveMember")


def churn_driver_ranking(spark, data_dir):
    return churn.churn_driver_ranking(_customers(spark, data_dir))


def top_churn_drivers(spark, data_dir):
    return churn.top_churn_drivers(_customers(spark, data_dir))


def churn_report(spark, data_dir):
    return reports.churn_report(_customers(spark, data_dir))


# ---- revenue ------------------------------------------------------------------------------

def revenue_total(spark, data_dir):
    return revenue.revenue_total(_customers(spark, data_dir))


def revenue_by_country(spark, data_dir):
    return revenue.revenue_by(_customers(spark, data_dir), "Geography")


def revenue_by_value_segment(spark, data_dir):
    return revenue.revenue_by(_customers(spark, data_dir), "ValueSegment")


def revenue_by_age_group(spark, data_dir):
    return reports.revenue_by_age_group(_customers(spark, data_dir))


def revenue_by_product_count(spark, data_dir):
    return revenue.revenue_by(_customers(spark, data_dir), "NumOfProducts")


def top_revenue_segments(spark, data_dir):
    return revenue.top_revenue_segments(_customers(spark, data_dir))


def revenue_hierarchy(spark, data_dir):
    return revenue.revenue_hierarchy(_customers(spark, data_dir))


def revenue_at_risk(spark, data_dir):
    return revenue.revenue_at_risk(_customers(spark, data_dir))


def revenue_by_life_stage_in_segment(spark, data_dir):
    return revenue.revenue_by_life_stage(_customers(spark, data_dir))


def revenue_report(spark, data_dir):
    return reports.revenue_report(_customers(spark, data_dir))


def insights_report(spark, data_dir):
    """Publish the written insights report with the current figures, and return them."""
    outputs = outputs_of(spark, data_dir)
    figures = outputs.publish(insights.insight_figures(_customers(spark, data_dir)), "insights")
    location = outputs.new_version("insights_report")
    insights.report_text(figures).write.text(location)
    outputs.finish(location)
    return figures.drop("statement")


# ---- segments and profiles ----------------------------------------------------------------

def segment_summary(spark, data_dir):
    return portfolio.segment_summary(_customers(spark, data_dir))


def segment_distribution(spark, data_dir):
    return portfolio.segment_distribution(_customers(spark, data_dir))


def flag_prevalence(spark, data_dir):
    return portfolio.flag_prevalence(_customers(spark, data_dir))


def segment_deep_dive(spark, data_dir):
    return portfolio.segment_deep_dive(_customers(spark, data_dir))


def eda_profile(spark, data_dir):
    return reports.eda_profile(_customers(spark, data_dir), StageTables(spark, "profile"))


def filter_domains(spark, data_dir):
    return profiling.filter_domains(_customers(spark, data_dir))


def value_counts(spark, data_dir):
    return profiling.value_counts(_customers(spark, data_dir))


def value_shares(spark, data_dir):
    return profiling.value_shares(_customers(spark, data_dir))


def status_split(spark, data_dir):
    return profiling.status_split(_customers(spark, data_dir))


def describe_numeric(spark, data_dir):
    return profiling.describe_numeric(_stages(spark, data_dir).clean)


def zero_balance_share(spark, data_dir):
    return profiling.zero_balance_share(_stages(spark, data_dir).clean)


def histogram(spark, data_dir):
    return profiling.histograms(_customers(spark, data_dir))


def box_stats(spark, data_dir):
    return profiling.box_stats(_customers(spark, data_dir))


def scatter_sample(spark, data_dir):
    return profiling.scatter_sample(_customers(spark, data_dir))


def table_preview(spark, data_dir):
    return profiling.table_preview(_stages(spark, data_dir).clean_with_order, CLEAN_COLUMNS)


# ---- dashboard selections -----------------------------------------------------------------

def dashboard_slice_kpis(spark, data_dir):
    return dashboard.slice_kpis(_customers(spark, data_dir), _slices(spark, data_dir))


def slice_churn_breakdown(spark, data_dir):
    return dashboard.slice_churn_breakdown(_customers(spark, data_dir), _slices(spark, data_dir))


def slice_revenue_breakdown(spark, data_dir):
    return dashboard.slice_revenue_breakdown(_customers(spark, data_dir), _slices(spark, data_dir))


def top_risk_in_slice(spark, data_dir):
    return dashboard.top_risk_in_slice(_customers(spark, data_dir), _slices(spark, data_dir))


def filter_customers(spark, data_dir, slice_id: int = 7007):
    chosen = _slices(spark, data_dir).where(F.col("slice_id") == slice_id).collect()
    if not chosen:
        raise ValueError(f"no saved selection {slice_id}")
    return dashboard.filter_customers(_customers(spark, data_dir), chosen[0])


# ---- business questions, views and SQL ----------------------------------------------------

def _dims(spark, data_dir):
    return catalog.register_dimensions(spark, data_dir)


def total_customers(spark, data_dir):
    return questions.total_customers(_customers(spark, data_dir))


def avg_balance(spark, data_dir):
    return questions.avg_balance(_customers(spark, data_dir))


def avg_salary(spark, data_dir):
    return questions.avg_salary(_customers(spark, data_dir))


def customers_by_country(spark, data_dir):
    return questions.customers_by_country(_customers(spark, data_dir))


def customers_by_gender(spark, data_dir):
    return questions.customers_by_gender(_customers(spark, data_dir))


def churn_rate_pct(spark, data_dir):
    return questions.churn_rate_pct(_customers(spark, data_dir))


def active_share(spark, data_dir):
    return questions.active_share(_customers(spark, data_dir))


def top_balances(spark, data_dir):
    return questions.top_balances(_customers(spark, data_dir))


def low_credit_countries(spark, data_dir):
    return questions.low_credit_countries(_customers(spark, data_dir))


def revenue_by_bundle(spark, data_dir):
    return questions.revenue_by_bundle(_customers(spark, data_dir), _dims(spark, data_dir)["product_catalog"])


def multi_product(spark, data_dir):
    return questions.multi_product(_customers(spark, data_dir))


def top_churn_risk(spark, data_dir):
    return questions.top_churn_risk(_customers(spark, data_dir))


def country_kpis(spark, data_dir):
    return questions.country_kpis(_customers(spark, data_dir), _dims(spark, data_dir)["country_metadata"])


def balance_rank_in_country(spark, data_dir):
    return questions.balance_rank_in_country(_customers(spark, data_dir))


def running_revenue(spark, data_dir):
    return questions.running_revenue(_customers(spark, data_dir))


def churn_by_tenure_band_pct(spark, data_dir):
    return questions.churn_by_tenure_band_pct(_customers(spark, data_dir))


def retention_priority(spark, data_dir):
    return questions.retention_priority(_customers(spark, data_dir))


def country_summary_view(spark, data_dir):
    view = questions.country_summary_view(_customers(spark, data_dir))
    view.createOrReplaceTempView("vw_country_summary")
    return spark.table("vw_country_summary")


def segment_summary_view(spark, data_dir):
    view = questions.segment_summary_view(_customers(spark, data_dir))
    view.createOrReplaceTempView("vw_segment_summary")
    return spark.table("vw_segment_summary")


def churn_risk_watchlist_view(spark, data_dir):
    view = questions.churn_risk_watchlist_view(_customers(spark, data_dir))
    view.createOrReplaceTempView("vw_churn_risk_watchlist")
    return spark.table("vw_churn_risk_watchlist")


def premium_customers_view(spark, data_dir):
    view = questions.premium_customers_view(_customers(spark, data_dir))
    view.createOrReplaceTempView("vw_premium_customers")
    return spark.table("vw_premium_customers")


def dim_product_catalog(spark, data_dir):
    _dims(spark, data_dir)
    _dims(spark, data_dir)
    return spark.table("product_catalog")


def dim_country_metadata(spark, data_dir):
    _dims(spark, data_dir)
    _dims(spark, data_dir)
    return spark.table("country_metadata")


# A representative user question: churn and revenue per sales region, bundle by bundle.
REGION_BUNDLE_SQL = """
SELECT m.Region, p.ProductBundleName, COUNT(*) AS customers,
       AVG(c.Exited) AS churn_rate, SUM(c.EstimatedAnnualRevenue) AS revenue
FROM customers c
JOIN country_metadata m ON c.Geography = m.Geography
JOIN product_catalog p ON c.NumOfProducts = p.NumOfProducts
WHERE c.Age >= :min_age
GROUP BY m.Region, p.ProductBundleName
"""


def adhoc_sql(spark, data_dir):
    return catalog.adhoc_sql(spark, _customers(spark, data_dir), data_dir, REGION_BUNDLE_SQL, {"min_age": 18})


def business_report_pack(spark, data_dir):
    return catalog.business_report_pack(spark, _customers(spark, data_dir), data_dir)


# ---- continuous intake, model, synthetic inputs -------------------------------------------

def stream_first_records(spark, data_dir):
    """Read the extract as a stream, keep the first line per customer, return the table."""
    folder = new_run_folder(spark, "first-records")
    path = table_path(data_dir, RAW_TABLE)
    source = f"{path[:-1]}[{path[-1]}]"  # a pattern that only this name matches, be it a file or a folder of part files
    return run_first_records(spark, source, f"{folder}/table", f"{folder}/checkpoint")


def churn_model_fit(spark, data_dir):
    """Fit the churn classifier on the priced customers, publish it, score everyone."""
    customers, outputs = _customers(spark, data_dir), outputs_of(spark, data_dir)
    if customers.filter(F.col(model.LABEL).isNotNull()).isEmpty():
        # nothing to learn from; without a label there is no score
        return customers.select("CustomerId", F.lit(None).cast("double").alias("churn_score"))
    location = outputs.new_version("churn_model")
    fitted = model.fit_churn_model(customers, location)
    outputs.finish(location)
    return model.score_customers(fitted, customers)


def churn_model_refit(spark, data_dir):
    return model.refit_churn_weights(_customers(spark, data_dir))


def synthetic_customers(spark, data_dir, n: int | None = None, seed: int = 42):
    """New customers from the bank's distributions, as many as the extract has unless told otherwise."""
    return synthetic.synthetic_customers(read_raw(spark, data_dir), n, seed)


def inject_defects(spark, data_dir, seed: int = 42):
    return synthetic.inject_defects(_stages(spark, data_dir).clean, seed)


def append_duplicates(spark, data_dir, seed: int = 42):
    return synthetic.append_duplicates(_stages(spark, data_dir).clean, 120, seed)


def cleaning_recovery(spark, data_dir, seed: int = 42):
    """Dirty the clean customers, clean them again from scratch, and count what does not come back."""
    truth, tables = _stages(spark, data_dir).clean, StageTables(spark, "recovery")
    defects = synthetic.inject_defects(truth, seed, tables, truth="_truth")
    dirty = tables.keep(quality.delivered_lines(defects, dict(truth.dtypes)), "dirty").withColumn("RowNumber", F.col(ORDER_COLUMN))
    tables.drop("lines")
    typed = tables.keep(cleaning.typed_lines(dirty, ["_damaged", "_truth"]).drop("RowNumber"), "typed")
    tables.drop("dirty")
    cleaned = cleaning.clip_outliers(cleaning.deduplicated_filled(typed, cleaning.fill_values(typed)))
    return quality.recovered_fields(truth, cleaned)
