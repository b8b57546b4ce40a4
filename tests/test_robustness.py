"""Cases that only show on unusual inputs: rare levels, padded values, reruns, odd dates."""

import re
import warnings
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from pricelift.functions.dates import parse_date
from pricelift.operators import cleaning, preprocess, reports
from pricelift.plans import incremental, reports as PR
from pricelift.sources import tables


def test_a_median_within_a_bracket_of_one_value_needs_no_second_pass(spark, monkeypatch):
    monkeypatch.delattr(preprocess, "Window")  # only the second pass ranks values
    rows = spark.range(1, 1000).select((F.col("id") % 500 > 100).cast("int").alias("x"))
    assert preprocess.exact_medians(rows, {"x": F.col("x")}) == {"x": 1.0}


@pytest.mark.parametrize("n", [1, 2, 3, 10, 4999, 30_000])
def test_exact_medians(spark, n):
    values = [float((i * 7919) % 1009) / 7 for i in range(n)]
    rows = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "x double, nothing double")
    found = preprocess.exact_medians(rows, {"x": F.col("x"), "nothing": F.col("nothing")})
    assert found == {"x": median(values), "nothing": None}


DATES = {"24-1-2": None, "05-12-7": None, "31-02-2024": None, "1/2/2024": "2024-02-01", "03.04.68": "2068-04-03",
         "03.04.69": "1969-04-03", "2024-1-2": "2024-01-02", "TBD": None, "1-2/2024": None, " 1-2-2024": None, "#2024-01-02": None}


def test_cleaning_and_the_value_report_share_one_date_parser(spark):
    raw = spark.createDataFrame([(d,) for d in DATES], "order_date string")
    parsed = {r.order_date: r.d and str(r.d) for r in raw.select("order_date", parse_date(F.col("order_date")).alias("d")).collect()}
    assert {k: v for k, v in parsed.items() if k != "#2024-01-02"} == {k: v for k, v in DATES.items() if k != "#2024-01-02"}
    products = raw.select(F.lit("P1").alias("product_id"), F.col("order_date").alias("launch_date"), *[
        F.lit("x").alias(c) for c in ("category", "supplier_code", "product_name")], F.lit("1").alias("base_price"))
    cleaned = sorted(str(r.launch_date) for r in cleaning.clean_products(products).collect())
    assert cleaned == sorted(map(str, parsed.values()))


def test_csv_keeps_padding_quotes_line_breaks_and_nan(spark, tmp_path):
    rows = [(" C1 ", "nan"), ('say "hi"', "two\nlines"), ("", None), ("a,b", "\ttab")]
    tables.write_csv(spark.createDataFrame(rows, "k string, v string"), f"{tmp_path}/t.csv")
    back = [tuple(r) for r in tables.read_csv(spark, f"{tmp_path}/t.csv", "k string, v string").collect()]
    assert sorted(map(str, back)) == sorted(map(str, rows))


def test_reports_are_the_same_from_the_csv_copy(spark, small_dir, tmp_path):
    from pricelift.plans.features import store_features

    store_features(spark, small_dir, f"{tmp_path}/both")
    tables.write_csv(spark.read.parquet(f"{tmp_path}/both/features.parquet"), f"{tmp_path}/csv/features.csv")
    for source in ("both", "csv"):
        PR.descriptive_reports(spark, f"{tmp_path}/{source}", f"{tmp_path}/{source}-reports")
    for name in PR.REPORTS:
        a, b = (sorted(map(tuple, spark.read.option("header", True).csv(f"{tmp_path}/{s}-reports/{name}").collect()), key=str)
                for s in ("both", "csv"))
        number = re.compile(r"[-0-9.E]+")
        assert len(a) == len(b)
        for x, y in zip(a, b, strict=True):
            for u, v in zip(x, y, strict=True):
                assert u == v or number.fullmatch(u) and float(u) == pytest.approx(float(v))


def test_a_slope_without_spread_has_no_error(spark):
    rows = spark.createDataFrame([("a", 0.1, 5, False), ("a", 0.1, 7, False), ("a", 0.2, 6, True)],
                                 "category string, discount_pct_vs_base double, quantity long, is_test boolean")
    r = reports.discount_response_slope(rows).first()
    assert r.slope is None and r.test_rmse is None


def test_a_day_without_priced_lines_is_cleared_on_rerun(spark, tmp_path):
    columns = {"order_id": "long", "line_no": "int", "customer_id": "string", "product_id": "string", "order_date": "string",
               "quantity": "string", "unit_price": "string", "discount_applied": "string", "delivery_status": "string",
               "payment_method": "string", "region": "string", "loaded_at": "timestamp"}

    def sales(price):
        return spark.createDataFrame([
            (1, 1, "C1", "P1", "01-01-2024", "1", price, "0", "Delivered", "Card", "North", datetime(2024, 1, 1, 5)),
            (2, 1, "C1", "P1", "02-01-2024", "1", "3", "0", "Delivered", "Card", "North", datetime(2024, 1, 2, 5))],
            ", ".join(f"{c} {t}" for c, t in columns.items()))

    products = spark.createDataFrame([("P1", "1-1-2020", "a", "S", "4", "n")],
                                     "product_id string, launch_date string, category string, supplier_code string, base_price string, product_name string")
    customers = spark.createDataFrame([("C1", "1-1-2020", "f", "North", "Gold")],
                                      "customer_id string, signup_date string, gender string, region string, loyalty_tier string")
    assert incremental.refresh_features(spark, sales("2"), products, customers, str(tmp_path)).count() == 2
    again = incremental.refresh_features(spark, sales("junk"), products, customers, str(tmp_path),
                                         days=[datetime(2024, 1, 1).date()])
    assert [r.order_id for r in again.collect()] == [2]
