"""Reading the delivered customer extract with its declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.schema import (
    COUNTRY_METADATA_SCHEMA,
    DASHBOARD_SLICES_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    RAW_SCHEMA,
)

RAW_TABLE = "bank_customers_raw"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the extract by column name with the declared schema (no inference).

    Every field stays text exactly as delivered; ``SourceLine`` carries the file
    order that decides which copy of a record survives.  A missing path raises.
    For CSV the header row names the columns and must match the schema.
    """
    reader = spark.read.schema(RAW_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).csv(path)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_CATALOG_SCHEMA).parquet(path)


def read_country_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNTRY_METADATA_SCHEMA).parquet(path)


def read_dashboard_slices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DASHBOARD_SLICES_SCHEMA).parquet(path)
