"""Continuous first-record intake with a restart, and the laws of the defect generators."""

import os
import tempfile

from pyspark.sql import functions as F

from helpers import customer, raw_frame
from ledgerlight.operators.cleaning import keep_first_per_key
from ledgerlight.schema import CLEAN_COLUMNS
from ledgerlight.streaming.first_records import read_first_records, run_first_records, start_first_records


def test_first_records_survive_restart_and_late_smaller_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, checkpoint = (os.path.join(folder, n) for n in ("landing", "table", "checkpoint"))
    lines = raw_frame(spark, [customer(i % 7 if i % 9 else None, Age=str(20 + i)) for i in range(60)])
    # arrivals: later files carry smaller SourceLine values than earlier ones
    lines.where("SourceLine > 40").write.parquet(os.path.join(landing, "part1"))
    first = run_first_records(spark, landing + "/*", table, checkpoint)
    assert first.count() > 0
    lines.where("SourceLine <= 40 AND SourceLine > 20").write.parquet(os.path.join(landing, "part2"))
    run_first_records(spark, landing + "/*", table, checkpoint)
    # a restart with nothing new changes nothing
    run_first_records(spark, landing + "/*", table, checkpoint)
    lines.where("SourceLine <= 20").write.parquet(os.path.join(landing, "part3"))
    final = run_first_records(spark, landing + "/*", table, checkpoint)
    expected = keep_first_per_key(lines)
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    assert read_first_records(spark, table).count() == expected.count()


def test_first_records_keep_their_state_in_the_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, checkpoint = (os.path.join(folder, n) for n in ("landing", "table", "checkpoint"))
    lines = raw_frame(spark, [customer(i % 5) for i in range(20)])
    for part, arrived, updates in (("a", "SourceLine between 6 and 10", 5), ("b", "SourceLine > 10", 5), ("c", "SourceLine <= 2", 7)):
        lines.where(arrived).write.parquet(os.path.join(landing, part))
        query = start_first_records(spark, landing + "/*", table, checkpoint)
        query.awaitTermination()
        assert all(not p["stateOperators"] for p in query.recentProgress)
        assert spark.read.parquet(table).count() == updates
    assert sorted(r.SourceLine for r in read_first_records(spark, table).collect()) == [1, 2, 8, 9, 10]


def _clean(spark, n):
    rows = [
        (15600000 + i, f"S{i % 5}", 600.0 + i % 200, ["France", "Germany", "Spain"][i % 3], ["Male", "Female"][i % 2],
         20 + i % 60, i % 11, float(i % 7) * 1000.0, 1 + i % 4, i % 2, (i // 2) % 2, 1000.0 + i, i % 3 == 0)
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(CLEAN_COLUMNS, [
        "bigint", "string", "double", "string", "string", "int", "int", "double", "int", "int", "int", "double", "boolean"])))
    return df.withColumn("Exited", F.col("Exited").cast("int"))
