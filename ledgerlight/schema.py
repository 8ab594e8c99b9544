"""Column names and schemas of every stage table."""

from __future__ import annotations

from pyspark.sql import types as T

# The delivered extract: an ordering column plus fourteen fields, every field as text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("SourceLine", T.LongType()),
        T.StructField("RowNumber", T.LongType()),
        T.StructField("CustomerId", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("CreditScore", T.StringType()),
        T.StructField("Geography", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Age", T.StringType()),
        T.StructField("Tenure", T.StringType()),
        T.StructField("Balance", T.StringType()),
        T.StructField("NumOfProducts", T.StringType()),
        T.StructField("HasCrCard", T.StringType()),
        T.StructField("IsActiveMember", T.StringType()),
        T.StructField("EstimatedSalary", T.StringType()),
        T.StructField("Exited", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
ORDER_COLUMN = "SourceLine"
KEY_COLUMN = "CustomerId"
# The fourteen delivered fields (everything but the ordering column).
RECORD_COLUMNS = [c for c in RAW_COLUMNS if c != ORDER_COLUMN]

# After the text and type stages every line carries these typed columns.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("SourceLine", T.LongType()),
        T.StructField("RowNumber", T.LongType()),
        T.StructField("CustomerId", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("CreditScore", T.DoubleType()),
        T.StructField("Geography", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("Tenure", T.IntegerType()),
        T.StructField("Balance", T.DoubleType()),
        T.StructField("NumOfProducts", T.IntegerType()),
        T.StructField("HasCrCard", T.IntegerType()),
        T.StructField("IsActiveMember", T.IntegerType()),
        T.StructField("EstimatedSalary", T.DoubleType()),
        T.StructField("Exited", T.IntegerType()),
    ]
)

# One clean record per customer.
CLEAN_SCHEMA = T.StructType([f for f in TYPED_SCHEMA.fields if f.name not in ("SourceLine", "RowNumber")])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

SEGMENT_FIELDS = [
    T.StructField("ValueSegment", T.StringType()),
    T.StructField("LifeStageSegment", T.StringType()),
    T.StructField("HighRiskChurn", T.BooleanType()),
    T.StructField("PremiumCustomer", T.BooleanType()),
]
SEGMENTED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + SEGMENT_FIELDS)
SEGMENTED_COLUMNS = [f.name for f in SEGMENTED_SCHEMA.fields]

ENRICHED_SCHEMA = T.StructType(
    SEGMENTED_SCHEMA.fields + [T.StructField("EstimatedAnnualRevenue", T.DoubleType())]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Declared SQL types of the published customers table (used by the typed export).
DECLARED_TYPES = {
    "CustomerId": "bigint",
    "Surname": "string",
    "CreditScore": "int",
    "Geography": "string",
    "Gender": "string",
    "Age": "int",
    "Tenure": "int",
    "Balance": "decimal(14,2)",
    "NumOfProducts": "smallint",
    "HasCrCard": "smallint",
    "IsActiveMember": "smallint",
    "EstimatedSalary": "decimal(14,2)",
    "Exited": "smallint",
    "ValueSegment": "string",
    "LifeStageSegment": "string",
    "HighRiskChurn": "boolean",
    "PremiumCustomer": "boolean",
    "EstimatedAnnualRevenue": "decimal(14,2)",
}

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("NumOfProducts", T.IntegerType()),
        T.StructField("ProductBundleName", T.StringType()),
        T.StructField("AnnualFeeUSD", T.DoubleType()),
    ]
)
COUNTRY_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("Geography", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
    ]
)
DASHBOARD_SLICES_SCHEMA = T.StructType(
    [
        T.StructField("slice_id", T.LongType()),
        T.StructField("slice_name", T.StringType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("genders", T.ArrayType(T.StringType())),
        T.StructField("value_segments", T.ArrayType(T.StringType())),
        T.StructField("product_counts", T.ArrayType(T.IntegerType())),
        T.StructField("age_min", T.IntegerType()),
        T.StructField("age_max", T.IntegerType()),
    ]
)
