"""Find documents with equal texts by merging ever larger groups of copies.

Texts are equal when they are the same after every run of white space became one
space.  Copies are combined in three steps, each of which compares whole texts: within
the tasks that read them, then among rows that share a digest and a salt, then among
the salts' winners.  So the copies of a text that a third of all documents share never
meet in one task.  Documents learn the result by digest and salt, without their texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that is more than one plain space.
_UNEVEN_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
#: Parts that the copies of one text are dealt to; a group remembers its parts in the bits of a long.
SALTS = 64


def normalised(text: Column) -> Column:
    """The text with one space for every run of white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _repeated_texts(rows: DataFrame) -> DataFrame:
    """One row for each text with copies and each salt they have."""
    merged = rows.groupBy("_digest", "_salt", "_text").agg(F.min("doc_id").alias("_least"), F.count("*").alias("_rows"))
    winners = merged.groupBy("_digest", "_text").agg(
        F.min("_least").alias("_keep"),
        F.sum("_rows").alias("_size"),
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
    )
    salts = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("_salts", s) == 1)
    return winners.filter("_size > 1").select("_digest", _second("_text"), F.explode(salts).alias("_salt"), "_keep", "_size")


def _second(text: str) -> Column:
    """Tells texts apart that differ but share a digest."""
    return F.xxhash64(text, F.length(text)).alias("_second")


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id among the rows with an equal text; ``kept`` tells
    whether it is the row's own.  A null text equals an empty one.  Rows that repeat a
    doc_id and its text are one document delivered twice, and all are marked alike.  A
    row without doc_id is kept only where no row with the same text has one.  Other
    columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("_text")).select(
        "doc_id",
        "_text",
        digest(F.col("_text")).alias("_digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("_salt"),
    )
    named = rows.select("doc_id", "_digest", _second("_text"), "_salt", sha256(F.col("_text")).alias("text_sha256"))
    found = named.join(_repeated_texts(rows), ["_digest", "_second", "_salt"], "left")
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
