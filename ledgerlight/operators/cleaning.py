"""Cleaning stages of the customer extract.

Order matters and follows the bank's rules: text -> types -> fill -> drop null
keys -> keep first line per customer -> clip.  Fill values are taken over every
delivered line (copies, null keys and outliers included) before anything is
removed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import (
    currency_digits,
    currency_value,
    decimal_digits,
    decimal_value,
    finite,
    to_whole_int,
)
from ledgerlight.functions.text import standardize_category, strip_space, title_case
from ledgerlight.operators.quantiles import exact_quantiles
from ledgerlight.rules import CLIP_BOUNDS, ClipBounds
from ledgerlight.schema import CLEAN_COLUMNS, KEY_COLUMN, ORDER_COLUMN, RAW_COLUMNS
from ledgerlight.session import new_run_folder, write_and_reload

MEDIAN_COLUMNS = ("CreditScore", "Balance", "EstimatedSalary")
MODE_COLUMNS = ("Geography", "Gender")
DOUBLE_COLUMNS = ("CreditScore", "EstimatedSalary")
INT_COLUMNS = ("Age", "Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited")


def standardized_text_columns() -> dict[str, Column]:
    """Surname is stripped; Geography and Gender are stripped, title-cased, and the
    text a missing value left behind ('Nan') becomes null."""
    return {
        "Surname": strip_space(F.col("Surname")),
        "Geography": standardize_category(F.col("Geography")),
        "Gender": standardize_category(F.col("Gender")),
    }


def standardize_text(df: DataFrame) -> DataFrame:
    return _staged(df, text=True, balance=False, numbers=False)


def parse_balance(df: DataFrame) -> DataFrame:
    """Balance text (plain numbers or currency text) as a double."""
    return _staged(df, text=False, balance=True, numbers=False)


def coerce_types(df: DataFrame) -> DataFrame:
    """Scores and salary become doubles, counts and flags integers; junk is null."""
    return _staged(df, text=False, balance=False, numbers=True)


def typed_lines(raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Every delivered line after the text and type stages, with further columns of ``raw`` as they are."""
    return _staged(raw, text=True, balance=True, numbers=True).select(*RAW_COLUMNS, *carried)


def _staged(df: DataFrame, text: bool, balance: bool, numbers: bool) -> DataFrame:
    """Apply the text and type rules as three narrow projections.

    Each step reads the previous step's columns by name, and Spark does not
    merge a projection into one that would evaluate its regular expressions
    twice, so every pattern runs once per value.
    """
    step1: dict[str, Column] = {}
    step2: dict[str, Column] = {}
    step3: dict[str, Column] = {}
    if text:
        for c in ("Surname",) + MODE_COLUMNS:
            step1[c] = strip_space(F.col(c))
        for c in MODE_COLUMNS:
            step2[c] = title_case(F.col(c))
            step3[c] = F.when(F.col(c) != F.lit("Nan"), F.col(c))
    if balance:
        step1["Balance"] = currency_digits(F.col("Balance"))
        step2["Balance"] = currency_value(F.col("Balance"))
        step3["Balance"] = finite(F.col("Balance"))
    if numbers:
        for c in DOUBLE_COLUMNS + INT_COLUMNS:
            step1[c] = decimal_digits(F.col(c))
            step2[c] = decimal_value(F.col(c))
        for c in DOUBLE_COLUMNS:
            step3[c] = finite(F.col(c))
        for c in INT_COLUMNS:
            step3[c] = to_whole_int(F.col(c))
    out = df
    for step in (step1, step2, step3):
        if step:
            out = out.withColumns(step)
    return out


@dataclass(frozen=True)
class FillValues:
    """Values that replace missing fields: exact medians and most frequent categories."""

    CreditScore_median: float | None
    Balance_median: float | None
    EstimatedSalary_median: float | None
    Geography_mode: str | None
    Gender_mode: str | None

    def as_row(self) -> dict:
        return dict(self.__dict__)


def category_modes(typed: DataFrame, columns=MODE_COLUMNS) -> DataFrame:
    """Most frequent non-null value per column, the smallest (code-point order) on a tie.

    One partially aggregated count per (column, value); a hot value is combined
    on each map task before the shuffle.
    """
    stacked = typed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        ).alias("s")
    ).select("s.column", "s.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    return counts.groupBy("column").agg(
        F.min(F.struct((-F.col("count")).alias("neg_count"), F.col("value").alias("value"))).alias("best")
    ).select("column", F.col("best.value").alias("mode"))


def column_medians(typed: DataFrame, columns=MEDIAN_COLUMNS) -> DataFrame:
    """Exact median of each column's non-null values, in one set of passes."""
    stacked = typed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("s")
    ).select("s.column", "s.value")
    return exact_quantiles(stacked, "value", [0.5], by=["column"], names=["median"])


def fill_values(typed: DataFrame) -> FillValues:
    """Compute the five fill values over all typed lines.

    Both inputs are tiny aggregates (one row per column), so they come to the
    driver and are used as literals by :func:`impute`.
    """
    medians = {r["column"]: r["median"] for r in column_medians(typed).collect()}
    modes = {r["column"]: r["mode"] for r in category_modes(typed).collect()}
    return FillValues(
        CreditScore_median=medians.get("CreditScore"),
        Balance_median=medians.get("Balance"),
        EstimatedSalary_median=medians.get("EstimatedSalary"),
        Geography_mode=modes.get("Geography"),
        Gender_mode=modes.get("Gender"),
    )


def impute_median(df: DataFrame, fills: FillValues) -> DataFrame:
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(getattr(fills, f"{c}_median")).cast("double")) for c in MEDIAN_COLUMNS}
    )


def impute_mode(df: DataFrame, fills: FillValues) -> DataFrame:
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(getattr(fills, f"{c}_mode")).cast("string")) for c in MODE_COLUMNS}
    )


def impute(df: DataFrame, fills: FillValues) -> DataFrame:
    return impute_mode(impute_median(df, fills), fills)


def drop_null_keys(df: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    return df.where(F.col(key).isNotNull())


# Rows whose keys one task counts.
ROWS_PER_COUNT = 500_000
# So many keys are sent to every task; of more, tasks get the hash cells that hold one.
BROADCAST_KEYS = 1_000_000
# Hash cells, of which 64 make a row: at most 2**20 rows are sent.
KEY_CELLS = 1 << 26


def _split_by_cell(keyed: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely have none of the ``keys``, and those whose ``_key`` shares a hash cell with one."""
    cell = F.pmod(F.xxhash64("_key"), F.lit(KEY_CELLS))
    bit = F.expr("shiftleft(1L, cast(_cell & 63 as int))")
    word = F.shiftright("_cell", 6).alias("_word")
    held = keys.withColumn("_cell", cell).groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    marked = keyed.withColumn("_cell", cell).withColumn("_word", F.shiftright("_cell", 6)).join(F.broadcast(held), "_word", "left")
    shared = F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(bit) != 0
    return tuple(marked.where(where).select(*keyed.columns) for where in (~shared, shared))


def repeated_keys(keyed: DataFrame) -> DataFrame:
    """The values of ``_key`` that several rows have.

    More rows make more tasks, not larger ones.  Only a very frequent key gives its task more
    (short) rows to read, but no more to hold.
    """
    tasks = max(keyed.sparkSession.sparkContext.defaultParallelism, math.ceil(keyed.count() / ROWS_PER_COUNT))
    counts = keyed.select("_key").repartition(tasks, "_key").groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where("_rows > 1").select("_key")


def split_by_repeats(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` no other row has, and those that share theirs; rows with a null key are left out.

    The keys are counted by themselves and the repeated ones are kept as a table.  Whole rows
    are shuffled only where many keys repeat, and then only those that may have such a key.
    """
    keyed = df.withColumn("_key", key).where("_key is not null")
    repeated = write_and_reload(repeated_keys(keyed), f"{new_run_folder(df.sparkSession, 'repeats')}/keys")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
        return tuple(keyed.join(repeated, "_key", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    apart, near = _split_by_cell(keyed, repeated)
    single = apart.unionByName(near.join(repeated, "_key", "left_anti").select(*keyed.columns))
    return single.select(*df.columns), near.join(repeated, "_key", "left_semi").select(*df.columns)


def keep_first_per_key(df: DataFrame, key: str = KEY_COLUMN, order: str = ORDER_COLUMN) -> DataFrame:
    """The line with the smallest ``order`` per non-null ``key``.

    Only lines of repeated keys are compared.  ``row_number() == 1`` lets Spark insert a
    partial group limit before the shuffle, so each map task sends at most one line per
    key: a key repeated on a third of all lines costs no more than any other.
    """
    single, several = split_by_repeats(df, F.col(key))
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    firsts = several.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
    return single.unionByName(firsts)


def split_by_copies(df: DataFrame, order: str = ORDER_COLUMN) -> tuple[DataFrame, DataFrame]:
    """Lines that surely have no copy, and those that may have one, by a hash of every column but ``order``."""
    return split_by_repeats(df, F.xxhash64(*[c for c in df.columns if c != order]))


def keep_first_exact(df: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """Drop lines equal in every column but ``order`` to an earlier line.

    Among the lines that share their hash, one aggregate over all record columns keeps the
    smallest ``order``; null fields compare equal, as grouping does.
    """
    single, several = split_by_copies(df, order)
    record = [c for c in df.columns if c != order]
    firsts = several.groupBy(*record).agg(F.min(order).alias(order))
    return single.unionByName(firsts.select(*df.columns))


def clip_outliers(df: DataFrame, bounds: ClipBounds = CLIP_BOUNDS) -> DataFrame:
    """Pull impossible values to the nearest plausible bound; nulls stay null."""

    def clip(c: str, lo, hi) -> Column:
        col = F.col(c)
        return F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col).cast(
            df.schema[c].dataType
        )

    def floor_at(c: str, lo) -> Column:
        col = F.col(c)
        return F.when(col < lo, F.lit(float(lo))).otherwise(col)

    return df.withColumns(
        {
            "Age": clip("Age", *bounds.age),
            "CreditScore": clip("CreditScore", *bounds.credit_score),
            "Tenure": clip("Tenure", *bounds.tenure),
            "Balance": floor_at("Balance", bounds.money_floor),
            "EstimatedSalary": floor_at("EstimatedSalary", bounds.money_floor),
        }
    )


def outlier_flags(bounds: ClipBounds = CLIP_BOUNDS) -> dict[str, Column]:
    """Conditions counted as outliers before clipping (Tenure is clipped but not counted)."""
    return {
        "Age_out_of_range": (F.col("Age") < bounds.age[0]) | (F.col("Age") > bounds.age[1]),
        "CreditScore_out_of_range": (F.col("CreditScore") < bounds.credit_score[0])
        | (F.col("CreditScore") > bounds.credit_score[1]),
        "Balance_negative": F.col("Balance") < bounds.money_floor,
        "EstimatedSalary_negative": F.col("EstimatedSalary") < bounds.money_floor,
    }


def deduplicated_filled(typed: DataFrame, fills: FillValues) -> DataFrame:
    """Typed lines, filled, without null keys, first line per customer (before clipping)."""
    return impute(keep_first_per_key(typed), fills)


def clean_from_typed(typed: DataFrame, fills: FillValues) -> DataFrame:
    """The 13-column clean customer table."""
    return clip_outliers(deduplicated_filled(typed, fills)).select(*CLEAN_COLUMNS)


def clean_extract(raw: DataFrame) -> DataFrame:
    """The whole cleaning job over a raw DataFrame, without writing stage tables."""
    typed = typed_lines(raw)
    return clean_from_typed(typed, fill_values(typed))
