"""Sums of any size, exports that read back equal, and extracts that change between jobs."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import customer, raw_frame
from ledgerlight.functions.money import exact_mean, exact_sum
from ledgerlight.operators import churn, profiling
from ledgerlight.plans import jobs
from ledgerlight.plans.pipeline import stages_in
from ledgerlight.sources import sinks


def test_sums_count_tiny_and_huge_values(spark):
    def figures(values):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        return tuple(df.agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first())

    assert math.isclose(figures([0.00001, 0.00003])[1], 0.00002)
    assert figures([1e35, 1.25, None]) == (1e35, 5e34)
    assert figures([0.1] * 10 + [-0.5]) == (0.5, 0.5 / 11)
    assert figures([None]) == (None, None)


def test_csv_export_reads_back_equal(spark):
    rows = [("A\nB", 1.5), ("", None), (None, 2.0), (' a "quoted", b ', 0.0), ("\\\\", 1.0)]
    df = spark.createDataFrame(rows, "name string, value double")
    path = jobs.new_run_folder(spark, "test") + "/csv"
    sinks.export_csv(df, path)
    with pytest.raises(AnalysisException):  # an existing folder is left alone
        sinks.export_csv(df.limit(1), path)
    assert sorted(map(str, sinks.read_csv_export(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))


def test_a_replaced_extract_is_never_answered_from_old_tables(spark):
    folder = jobs.new_run_folder(spark, "test")
    for count in (5, 3):
        raw = raw_frame(spark, [customer(i) for i in range(count)])
        raw.write.mode("overwrite").parquet(f"{folder}/bank_customers_raw.parquet")
        assert stages_in(spark, folder).clean.count() == count
        assert jobs.stream_first_records(spark, folder).count() == count


def test_a_column_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    found = {r["column_name"]: r for r in profiling.describe_numeric(df, ["a", "b"]).collect()}
    assert (found["a"]["count"], found["a"]["mean"]) == (2, 2.0)
    assert (found["b"]["count"], found["b"]["mean"], found["b"]["p50"]) == (0, None, None)


def test_churn_by_value_segment(spark):
    rows = [("High-Value", 1), ("High-Value", 0), ("High-Value", None), ("Low-Value", 1)]
    found = churn.churn_by(spark.createDataFrame(rows, "ValueSegment string, Exited int"), "ValueSegment").collect()
    assert [tuple(r) for r in found] == [("Low-Value", 1, 1, 1.0), ("High-Value", 3, 1, 0.3333)]
