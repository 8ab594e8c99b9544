"""Data-quality audits: validation rules, the declared-schema contract, null
profiles, duplicate and outlier counts, and the quarantine of rejected lines.

Every audit returns its findings as rows; none raises on bad data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import plain_text
from ledgerlight.operators.cleaning import outlier_flags, split_by_copies, split_by_repeats, typed_lines
from ledgerlight.rules import ALLOWED_GENDER, ALLOWED_GEOGRAPHY, CLIP_BOUNDS
from ledgerlight.schema import CLEAN_COLUMNS, DECLARED_TYPES, KEY_COLUMN, ORDER_COLUMN, RECORD_COLUMNS


def _rule(name: str, violations: Column, unexpected: Column | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("rule"),
        violations.cast("long").alias("violations"),
        (unexpected if unexpected is not None else F.array().cast("array<string>")).alias("unexpected_values"),
    )


def validate_quality(clean: DataFrame) -> DataFrame:
    """Six rules over the clean table, one row each, with the offending categories.

    One aggregate computes every count but the distinct one, which alone needs a
    shuffle of the keys; the unexpected categories are gathered as distinct sets
    (their size is the number of distinct bad values, not of rows).
    """
    geo_bad = F.col("Geography").isNull() | ~F.col("Geography").isin(list(ALLOWED_GEOGRAPHY))
    gender_bad = F.col("Gender").isNull() | ~F.col("Gender").isin(list(ALLOWED_GENDER))
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in clean.columns])
    lo_age, hi_age = CLIP_BOUNDS.age
    lo_cs, hi_cs = CLIP_BOUNDS.credit_score
    # a null key is a row without a distinct key, so it counts as a violation too
    keys = clean.agg((F.count(F.lit(1)) - F.count_distinct(F.col(KEY_COLUMN))).alias("dup_keys"))
    stats = clean.agg(
        F.sum(nulls).alias("null_cells"),
        F.count_if(geo_bad).alias("geo"),
        F.count_if(gender_bad).alias("gender"),
        F.count_if((F.col("Age") < lo_age) | (F.col("Age") > hi_age)).alias("age"),
        F.count_if((F.col("CreditScore") < lo_cs) | (F.col("CreditScore") > hi_cs)).alias("score"),
        F.array_sort(F.collect_set(F.when(geo_bad, F.col("Geography")))).alias("geo_values"),
        F.array_sort(F.collect_set(F.when(gender_bad, F.col("Gender")))).alias("gender_values"),
    )
    rules = F.array(
        _rule("no_nulls", F.coalesce(F.col("null_cells"), F.lit(0))),
        _rule("allowed_geography", F.col("geo"), F.col("geo_values")),
        _rule("allowed_gender", F.col("gender"), F.col("gender_values")),
        _rule("age_range", F.col("age")),
        _rule("credit_score_range", F.col("score")),
    )
    found = keys.select(_rule("unique_customer_id", F.col("dup_keys")).alias("_r")).unionByName(stats.select(F.explode(rules).alias("_r")))
    return found.select(
        "_r.rule", "_r.violations", (F.col("_r.violations") == 0).alias("passed"), "_r.unexpected_values"
    )


DECLARED_LENGTHS = (("Surname", 50), ("Geography", 20), ("Gender", 10), ("ValueSegment", 20), ("LifeStageSegment", 25))


def declared_checks() -> list[tuple[str, str, Column]]:
    """(check, column, condition that breaks it) of the declared customers table; a null breaks none."""
    c = F.col
    values = {
        "CreditScore": ~c("CreditScore").between(300, 850),
        "Geography": ~c("Geography").isin(list(ALLOWED_GEOGRAPHY)),
        "Gender": ~c("Gender").isin(list(ALLOWED_GENDER)),
        "Age": ~c("Age").between(18, 100),
        "Tenure": c("Tenure") < 0,
        "Balance": c("Balance") < 0,
        "NumOfProducts": ~c("NumOfProducts").between(1, 4),
        "HasCrCard": ~c("HasCrCard").isin(0, 1),
        "IsActiveMember": ~c("IsActiveMember").isin(0, 1),
        "Exited": ~c("Exited").isin(0, 1),
        "EstimatedSalary": c("EstimatedSalary") < 0,
    }
    checks = [("check", name, broken) for name, broken in values.items()]
    return checks + [("max_length", name, F.char_length(c(name)) > most) for name, most in DECLARED_LENGTHS]


def schema_contract(enriched: DataFrame) -> DataFrame:
    """Primary key, value checks and text lengths of the declared customers table.

    A null passes every value and length check (as SQL CHECK constraints do);
    the primary key counts null keys plus repeats of an earlier key.
    """
    checks = [
        F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"), F.count_if(broken).alias("violations"))
        for check, column, broken in declared_checks()
    ]
    value_checks = enriched.agg(F.array(*checks).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*")
    key = F.col(KEY_COLUMN)
    repeats = enriched.agg((F.count_if(key.isNull()) + F.count(key) - F.count_distinct(key)).alias("violations"))
    return repeats.select(F.lit("primary_key").alias("check"), F.lit(KEY_COLUMN).alias("column_name"), "violations").unionByName(value_checks)


def _declared(name: str) -> Column:
    """A column in its declared type, rounded half away from zero by its decimal text; null where it does not fit."""
    value = F.col(name)
    if name == "CreditScore":
        value = value.try_cast("decimal(38,0)")
    return value.try_cast(DECLARED_TYPES[name])


def split_by_declared_schema(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customers in their declared types, and those that the declared schema refuses.

    ``enriched`` has one row per CustomerId, as cleaning leaves it.  A customer is refused
    without a CustomerId, if a value check or text length fails, or if a number does not
    fit its type.  Checks see the values before rounding, and a null passes.  Refused
    rows are unchanged and list what failed in ``failed_checks``.
    """
    failures = [("primary_key", KEY_COLUMN, F.col(KEY_COLUMN).isNull()), *declared_checks()]
    failures += [("type", name, F.col(name).isNotNull() & _declared(name).isNull()) for name in DECLARED_TYPES]
    failed = F.filter(F.array(*[F.when(broken, F.lit(f"{check} {column}")) for check, column, broken in failures]), lambda f: f.isNotNull())
    judged = enriched.withColumn("failed_checks", failed)
    accepted = judged.filter(F.size("failed_checks") == 0).select(*[_declared(name).alias(name) for name in DECLARED_TYPES])
    return accepted, judged.filter(F.size("failed_checks") > 0)


def null_counts(df: DataFrame, columns, stage: str) -> DataFrame:
    """(stage, column_name, nulls) for each column, from one aggregate."""
    cells = F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                 F.count_if(F.col(c).isNull()).alias("nulls"))
        for c in columns
    ])
    return df.agg(cells.alias("_n")).select(F.explode("_n").alias("_n")).select("_n.*")


def null_profile(raw: DataFrame, typed: DataFrame, filled_with_keys: DataFrame) -> DataFrame:
    """Nulls per field on the raw lines, after parsing and after filling."""
    return reduce(DataFrame.unionByName, [
        null_counts(raw, RECORD_COLUMNS, "raw"),
        null_counts(typed, RECORD_COLUMNS, "before_fill"),
        null_counts(filled_with_keys, RECORD_COLUMNS, "after_fill"),
    ])


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Lines that exactly repeat an earlier line: lines minus distinct records, where there may be copies."""
    _, several = split_by_copies(raw.select(ORDER_COLUMN, *RECORD_COLUMNS))
    copies = several.groupBy(*RECORD_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_later"))
    return copies.agg(F.coalesce(F.sum("_later"), F.lit(0)).cast("long").alias("duplicate_rows"))


def outlier_counts(flagged: DataFrame) -> DataFrame:
    """Rows per outlier rule, from a table that holds the flags of ``outlier_flags`` by name."""
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.count_if(F.col(name)).alias("rows")) for name in outlier_flags()])
    return flagged.agg(rows.alias("_o")).select(F.explode("_o").alias("_o")).select("_o.*")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines without a surviving clean row, with the reason.

    Only customers with several lines have later ones.  Their first line is found
    with a partially aggregated ``min`` (a hot key costs one row per map task), and
    the rest are found with an anti join on SourceLine, which is unique, so neither
    step skews.
    """
    _, keyed = split_by_repeats(raw, F.col(KEY_COLUMN))
    firsts = keyed.groupBy(KEY_COLUMN).agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN)).select(ORDER_COLUMN)
    later = keyed.join(firsts, ORDER_COLUMN, "left_anti").withColumn("reason", F.lit("duplicate"))
    null_key = raw.where(F.col(KEY_COLUMN).isNull()).withColumn("reason", F.lit("null_key"))
    return null_key.unionByName(later)


def late_corrections(raw: DataFrame) -> DataFrame:
    """Fields in which a later line differs from the first line of the same customer.

    Values are compared after parsing, so white space, the case of countries and genders,
    and the form of numbers make no difference; two nulls are equal.  One row per later
    line and field: SourceLine, column_name, CustomerId, kept_value and later_value, both
    texts as delivered.

    Only the lines of customers with several are parsed.  A customer may hold a large
    share of all lines: the minimum is partially aggregated, and each later line joins a
    single kept one, so adaptive execution can split the larger side.
    """
    fields = [c for c in CLEAN_COLUMNS if c != KEY_COLUMN]
    _, several = split_by_repeats(raw, F.col(KEY_COLUMN))
    extent = several.groupBy(KEY_COLUMN).agg(F.min(ORDER_COLUMN).alias("_first"), F.max(ORDER_COLUMN).alias("_last"))
    lines = several.join(extent.filter("_first < _last"), KEY_COLUMN).withColumn("_texts", F.struct(*fields))
    parsed = typed_lines(lines, ["_first", "_texts"]).select(KEY_COLUMN, ORDER_COLUMN, "_first", "_texts", F.struct(*fields).alias("_values"))
    kept = parsed.filter(F.col(ORDER_COLUMN) == F.col("_first")).select(
        KEY_COLUMN, F.col("_texts").alias("_kept_texts"), F.col("_values").alias("_kept_values")
    )
    pairs = parsed.filter(F.col(ORDER_COLUMN) > F.col("_first")).join(kept, KEY_COLUMN)
    differences = [
        F.when(
            ~F.col(f"_kept_values.{c}").eqNullSafe(F.col(f"_values.{c}")),
            F.struct(F.lit(c).alias("column_name"), F.col(f"_kept_texts.{c}").alias("kept_value"), F.col(f"_texts.{c}").alias("later_value")),
        )
        for c in fields
    ]
    found = pairs.select(ORDER_COLUMN, KEY_COLUMN, F.explode(F.array(*differences)).alias("_d")).filter("_d is not null")
    return found.select(ORDER_COLUMN, "_d.column_name", KEY_COLUMN, "_d.kept_value", "_d.later_value")


def _delivered_text(value: Column, kind: str) -> Column:
    """A field as the extract delivers it: as text, and numbers with decimals in plain digits."""
    return plain_text(value) if kind == "double" else value.cast("string")


def delivered_lines(defects: DataFrame, clean_types: dict[str, str]) -> DataFrame:
    """Damaged customers as lines of the extract.

    ``defects`` holds the undamaged fields in ``_truth``.  They stay, and ``_damaged`` tells
    for each field whether the line's text differs from the one that an undamaged line has.
    """
    types = dict(defects.dtypes)
    fields = [c for c in CLEAN_COLUMNS if c != KEY_COLUMN]
    texts = defects.select(ORDER_COLUMN, KEY_COLUMN, *[_delivered_text(F.col(c), types[c]).alias(c) for c in fields], "_truth")
    damaged = [(~F.col(c).eqNullSafe(_delivered_text(F.col(f"_truth.{c}"), clean_types[c]))).alias(c) for c in fields]
    return texts.withColumn("_damaged", F.struct(*damaged))


def recovered_fields(truth: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``column_name, customers, damaged, wrong_after``: what cleaning did not bring back, per field.

    ``truth`` holds known-good customers and ``cleaned`` those cleaned from their damaged lines,
    with ``_truth`` and ``_damaged`` of the kept line (see :func:`delivered_lines`).  So the
    two are compared row by row, without a join.  ``damaged`` counts customers whose kept
    line differs from the truth in this field, ``wrong_after`` those whose cleaned value does.
    Every known value of a customer that cleaning lost counts in both.
    """
    fields = [c for c in CLEAN_COLUMNS if c != KEY_COLUMN]

    def per_field(df: DataFrame, counts) -> DataFrame:
        rows = [F.struct(F.lit(c).alias("column_name"), *[n.alias(name) for name, n in counts(c).items()]) for c in fields]
        return df.agg(F.array(*rows).alias("_fields")).select(F.inline("_fields"))

    known = per_field(truth, lambda c: {"customers": F.count(F.lit(1)), "_known": F.count(F.col(c))})
    kept = per_field(cleaned, lambda c: {
        "_damaged": F.count_if(F.col(f"_damaged.{c}")),
        "_wrong": F.count_if(~F.col(c).eqNullSafe(F.col(f"_truth.{c}"))),
        "_kept": F.count(F.col(f"_truth.{c}")),
    })
    lost = F.col("_known") - F.col("_kept")
    return known.join(kept, "column_name").select(
        "column_name", "customers", (F.col("_damaged") + lost).alias("damaged"), (F.col("_wrong") + lost).alias("wrong_after")
    )
