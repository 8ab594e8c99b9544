"""Cleaning stages on small extracts built here, including odd rows."""

import re

import pytest
from pyspark.sql import functions as F

from helpers import customer, raw_frame
from ledgerlight.operators import cleaning, quality
from ledgerlight.functions.text import strip_space, title_case


def test_dirty_fixture_cleans_as_expected(spark):
    raw = raw_frame(spark, [
        customer(21, CreditScore="655", Geography="spain ", Gender="FEMALE", Age="41", Balance="$2,500.50"),
        customer(22, CreditScore="n/a", Geography=" GERMANY", Gender="male ", Age="52", Balance="900.0"),
        customer(23, CreditScore="-8", Geography="France", Gender=None, Age="140", Balance="-40.0"),
        customer(24, CreditScore="880", Geography="france", Gender="Male", Age="33", Balance=None),
        customer(22, CreditScore="n/a", Geography="Germany", Gender="Male", Age="53", Balance="900.0"),
    ])
    got = {r.CustomerId: r for r in cleaning.clean_extract(raw).collect()}
    expected = {
        21: (655.0, "Spain", "Female", 41, 2500.5),
        22: (655.0, "Germany", "Male", 52, 900.0),
        23: (300.0, "France", "Male", 100, 0.0),
        24: (850.0, "France", "Male", 33, 900.0),
    }
    assert set(got) == set(expected)
    for cid, (score, geo, gender, age, balance) in expected.items():
        r = got[cid]
        assert (r.CreditScore, r.Geography, r.Gender, r.Age, r.Balance) == (score, geo, gender, age, balance)


def test_text_rules(spark):
    rows = [("\tFRANCE\t",), (" nan  ",), ("guinea-BISSAU",), (None,), (" Spain",), ("FEMALE ",)]
    std = raw_frame(spark, [customer(i, Geography=v[0], Surname=v[0]) for i, v in enumerate(rows)])
    out = cleaning.standardize_text(std).orderBy("SourceLine").collect()
    assert [r.Geography for r in out] == ["France", None, "Guinea-Bissau", None, "Spain", "Female"]
    assert out[3].Surname is None
    assert out[0].Surname == "FRANCE"


def test_title_case_matches_python(spark):
    words = ["o'NEIL", "jean-pierre de la FONTAINE", "a1b", "-abc", "x\ty", "", "123", "mcDonald's"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case(F.col("w"))).collect()]
    assert got == [w.title() for w in words]
    assert df.select(strip_space(F.lit("　 a  "))).first()[0] == "a"


def test_currency_and_number_parsing(spark):
    balances = ["$nan", "-", "1.2.3", "-$5.00", "1e5", "$12,345.60", ".", "", "-250.0", None]
    raw = raw_frame(spark, [customer(i, Balance=b) for i, b in enumerate(balances)])
    got = [r.Balance for r in cleaning.parse_balance(raw).orderBy("SourceLine").collect()]
    assert got == [None, None, None, -5.0, 15.0, 12345.6, None, None, -250.0, None]
    tenures = ["3.0", "3.5", "abc", "nan", " 7 ", "1e1", "inf", "n/a", "+2"]
    raw = raw_frame(spark, [customer(i, Tenure=t, CreditScore=t) for i, t in enumerate(tenures)])
    out = cleaning.coerce_types(raw).orderBy("SourceLine").collect()
    assert [r.Tenure for r in out] == [3, None, None, None, 7, 10, None, None, 2]
    assert [r.CreditScore for r in out] == [3.0, 3.5, None, None, 7.0, 10.0, None, None, 2.0]


def test_mode_tie_goes_to_smallest_and_medians_are_exact(spark):
    raw = raw_frame(spark, [customer(1, Geography="Spain"), customer(2, Geography="Spain"),
                            customer(3, Geography="France"), customer(4, Geography="france"),
                            customer(5, Geography=None)])
    fills = cleaning.fill_values(cleaning.typed_lines(raw))
    assert fills.Geography_mode == "France"
    assert fills.Balance_median == 1000.0


def test_first_line_per_key_ignores_partitioning(spark):
    rows = [customer(7, Age=str(20 + i)) for i in range(12)] + [customer(None, Age="99")]
    raw = raw_frame(spark, rows)
    shuffled = raw.orderBy(F.rand(3)).repartition(5)
    kept = cleaning.keep_first_per_key(shuffled).collect()
    assert len(kept) == 1 and kept[0].SourceLine == 1 and kept[0].Age == "20"


def test_exact_dedup_keeps_earliest_copy(spark):
    raw = raw_frame(spark, [
        customer(1, RowNumber=10), customer(2, RowNumber=20), customer(1, RowNumber=10),
        customer(1, RowNumber=10, Age="41"), customer(None, RowNumber=30), customer(None, RowNumber=30),
    ])
    kept = sorted(r.SourceLine for r in cleaning.keep_first_exact(raw).collect())
    assert kept == [1, 2, 4, 5]


def test_clip_keeps_nulls_and_clips_tenure(spark):
    raw = raw_frame(spark, [customer(1, Age=None, Tenure="40", Balance="-5", CreditScore="900")])
    r = cleaning.clip_outliers(cleaning.typed_lines(raw)).first()
    assert (r.Age, r.Tenure, r.Balance, r.CreditScore) == (None, 15, 0.0, 850.0)


def test_parsing_is_small_enough_to_be_compiled(spark, capsys):
    # the JVM interprets methods of more than 8000 bytes, which made parsing several times slower
    cleaning.typed_lines(raw_frame(spark, [customer(1)])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_only_lines_of_repeated_keys_are_compared(spark, monkeypatch, most):
    # with 0 Spark chooses how to join the repeated keys
    monkeypatch.setattr(cleaning, "BROADCAST_KEYS", most)
    raw = raw_frame(spark, [customer(1), customer(2), customer(1, Age="41"), customer(None), customer(2, RowNumber=2), customer(3)])
    single, several = cleaning.split_by_repeats(raw, F.col("CustomerId"))
    assert sorted(r.SourceLine for r in single.collect()) == [6]
    assert sorted(r.SourceLine for r in several.collect()) == [1, 2, 3, 5]
    assert sorted(r.SourceLine for r in cleaning.keep_first_per_key(raw).collect()) == [1, 2, 6]
    assert sorted(r.SourceLine for r in cleaning.keep_first_exact(raw).collect()) == [1, 2, 3, 4, 6]
    assert quality.duplicate_count(raw).first().duplicate_rows == 1


def test_rows_that_share_no_cell_with_a_repeated_key_are_set_apart(spark):
    keyed = spark.range(-5000, 5000).withColumnRenamed("id", "_key")
    keys = keyed.where("_key in (-7, 0, 3)")
    apart, near = cleaning._split_by_cell(keyed, keys)
    found = {r._key for r in near.collect()}
    assert {-7, 0, 3} <= found and len(found) < 20
    assert {r._key for r in apart.collect()} == set(range(-5000, 5000)) - found


def test_more_rows_make_more_counting_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_COUNT", 10)
    found = cleaning.repeated_keys(spark.range(300).selectExpr("id % 290 as _key"))
    assert found.rdd.getNumPartitions() >= 30
    assert sorted(r._key for r in found.collect()) == list(range(10))
