import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelift.functions import (clean_number, normalize_label, null_missing, parse_date,
                                 round_half_even, round_quantity, safe_div, strip_edges)


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_exact_only(spark):
    vals = ["", "NA", "N/A", "n/a", "<NA>", "#N/A N/A", "null", "None", "NaN", "-nan", "1.#QNAN",
            "-", " NA", "na", "x"]
    out = one_col(spark, vals, null_missing)
    assert out[:11] == [None] * 11
    assert out[11:] == ["-", " NA", "na", "x"]


def test_labels_strip_unicode_edges_and_lower(spark):
    out = one_col(spark, ["\tDelivered ", " GOLD", "In Transit", None, " North "],
                  normalize_label)
    assert out == ["delivered", "gold", "in transit", "nan", "north"]


def test_every_kind_of_white_space_is_stripped_from_the_edges_only(spark):
    spaces = [chr(i) for i in range(1, 0x3001) if chr(i).isspace() and not 0x1c <= i <= 0x1f]
    values = [f"{s}a{s}b{s}{s}" for s in spaces] + ["\u200ba\x1c", "", "\n \t"]
    assert one_col(spark, values, strip_edges) == [f"a{s}b" for s in spaces] + ["\u200ba\x1c", "", ""]


@pytest.mark.parametrize("raw,expected", [
    ("9,50", 9.5), (" 12.5 ", 12.5), ("1,234.50", None), ("12.00 EUR", None), ("0x1F", None),
    ("inf", None), ("1e999", None), ("three", None), ("10%", None), ("1e3", 1000.0),
    ("-2.5", -2.5), (".5", 0.5), ("3.", 3.0), ("+4", 4.0), ("nan", None), ("1d", None),
    (None, None), ("\t7\t", 7.0),
])
def test_clean_number(spark, raw, expected):
    assert one_col(spark, [raw], clean_number) == [expected]


def test_quantity_rounds_half_to_even(spark):
    out = one_col(spark, [0.5, 1.5, 2.5, 3.5, -2.5, 2.4, None, 1e30], round_quantity, "double")
    assert out == [0, 2, 2, 4, -2, 2, None, None]


def test_round_half_even_like_numpy(spark):
    out = one_col(spark, [2.5, 0.125, 1.015, 2.675], lambda c: round_half_even(c, 2), "double")
    assert out == [2.5, 0.12, 1.01, 2.68]
    assert one_col(spark, [2.5, 3.5], lambda c: round_half_even(c, 0), "double") == [2.0, 4.0]


@pytest.mark.parametrize("raw,expected", [
    ("07-07-2025", dt.date(2025, 7, 7)), ("7/7/2025", dt.date(2025, 7, 7)),
    ("03.01.22", dt.date(2022, 1, 3)), ("03.01.95", dt.date(1995, 1, 3)),
    ("01-02-68", dt.date(2068, 2, 1)), ("01-02-69", dt.date(1969, 2, 1)),
    ("2021-08-22", dt.date(2021, 8, 22)), ("2021-8-2", dt.date(2021, 8, 2)),
    ("31-02-2024", None), ("29-02-2024", dt.date(2024, 2, 29)), ("TBD", None),
    ("1/2/2024 10:30", None), ("01-02/2024", None), (" 01-02-2024", None), (None, None),
    ("13-13-2024", None), ("2024-13-01", None), ("01-02-2024\n", None), ("2024-02-01\n", None),
    ("01/02.2024", None), ("2021", None), ("1.02.2024", dt.date(2024, 2, 1)),
])
def test_parse_date(spark, raw, expected):
    assert one_col(spark, [raw], parse_date) == [expected]


def test_safe_div(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_div(F.col("a"), F.col("b"))).collect()] == [None, None, 0.25]


def test_coerce_numeric_takes_plain_numbers_only(spark):
    from pricelift.operators.cleaning import coerce_numeric

    texts = ["1", " 2.5 ", "-3e2", "1d", "2f", "0x1p3", "nan", "NaN", "Infinity", "-inf", "1e999", "1,5", "", None]
    rows = coerce_numeric(spark.createDataFrame([(t,) for t in texts], "x string"), ("x",)).collect()
    assert [r[0] for r in rows] == [1.0, 2.5, -300.0] + [None] * 11
    doubles = [0.1, 1e-7, 12345678.9, float("nan"), float("inf"), None]
    rows = coerce_numeric(spark.createDataFrame([(t,) for t in doubles], "x double"), ("x",)).collect()
    assert [r[0] for r in rows] == doubles[:3] + [None] * 3
