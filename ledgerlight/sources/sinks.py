"""Writing stage tables out: headed CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: CSV options under which any text reads back as it was.
_EXACT_TEXT = {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a new headed CSV folder; one that exists is never touched.

    No index column is written.  Nulls are written as ``\\N`` and text is quoted where
    needed, so empty text, line breaks, quotes and outer spaces read back equal.
    """
    df.write.mode("errorifexists").options(header=True, **_EXACT_TEXT).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back, naming columns from its header row."""
    return spark.read.schema(schema).options(header=True, enforceSchema=False, multiLine=True, **_EXACT_TEXT).csv(path)
