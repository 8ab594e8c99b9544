"""What counts as a word, and how tables of a data folder are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The ASCII white space that separates words; ``bytes.split()`` splits at the same bytes.
WORD_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hashed_uniform(seed: Column | int, *columns: Column) -> Column:
    """A repeatable number in [0, 1) drawn from an int seed and the values of the columns."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def struct_of(**fields: str) -> StructType:
    """A struct type from simple type names; needs no session, so workers can import it."""
    made = StructType()
    for name, kind in fields.items():
        made.add(name, kind)
    return made
