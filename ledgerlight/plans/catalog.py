"""Registering the customers table, the dimensions and the reporting views for
SQL, answering ad-hoc SQL, and the business report pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from ledgerlight.plans.questions import DIMENSION_QUESTIONS, QUESTIONS, VIEWS
from ledgerlight.sources.extract import read_country_metadata, read_product_catalog, table_path

CUSTOMERS_TABLE = "customers"


def register_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register product_catalog and country_metadata; registering again replaces them."""
    catalog = read_product_catalog(spark, table_path(data_dir, "product_catalog"))
    countries = read_country_metadata(spark, table_path(data_dir, "country_metadata"))
    catalog.createOrReplaceTempView("product_catalog")
    countries.createOrReplaceTempView("country_metadata")
    return {"product_catalog": catalog, "country_metadata": countries}


def register_views(customers: DataFrame) -> dict[str, DataFrame]:
    """Register the customers table and the four reporting views (repeatable)."""
    customers.createOrReplaceTempView(CUSTOMERS_TABLE)
    views = {}
    for name, build in VIEWS.items():
        view = build(customers)
        view.createOrReplaceTempView(name)
        views[name] = view
    return views


def register_all(spark: SparkSession, customers: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    dims = register_dimensions(spark, data_dir)
    views = register_views(customers)
    return {CUSTOMERS_TABLE: customers, **dims, **views}


def adhoc_sql(spark: SparkSession, customers: DataFrame, data_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Answer a user's SQL over the customers table, the dimensions and the views.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    register_all(spark, customers, data_dir)
    return spark.sql(query, args=args or {})


def answer_all(customers: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every business question and reporting view by name."""
    answers = {name: build(customers) for name, build in QUESTIONS.items()}
    for name, (build, dim) in DIMENSION_QUESTIONS.items():
        answers[name] = build(customers, dims[dim])
    answers.update({name: build(customers) for name, build in VIEWS.items()})
    return dict(sorted(answers.items()))


def business_report_pack(spark: SparkSession, customers: DataFrame, data_dir: str) -> DataFrame:
    """Register everything, answer all questions and views, report their row counts."""
    registered = register_all(spark, customers, data_dir)
    answers = answer_all(customers, registered)
    rows = [(name, int(df.count())) for name, df in answers.items()]
    return spark.createDataFrame(rows, "name string, row_count bigint")
