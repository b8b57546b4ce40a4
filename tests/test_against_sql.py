"""Each job against a DuckDB statement of what it returns, on the smallest tables."""

import pytest

from pricelift.plans import features as PF, incremental as PI
from pricelift.plans import reports as PR
from tests.frames import assert_same_rows

ORDERED = {"kpi_overall", "revenue_by_category", "revenue_by_region", "discount_usage_by_category",
           "delivery_impact", "revenue_by_month", "top_products_by_revenue",
           "top_customers_by_revenue", "category_discount_depth_revenue", "revenue_by_segment",
           "segment_revenue_share", "discount_depth_elasticity"}


def test_feature_job_writes_parquet_and_csv(spark, small_dir, duck_small, tmp_path):
    stored = PF.store_features(spark, small_dir, str(tmp_path))
    assert_same_rows(stored.toPandas(), duck_small.sql(PF.FEATURES_SQL).df())
    csv = spark.read.option("header", True).csv(str(tmp_path / "features.csv"))
    assert csv.count() == stored.count() and csv.columns == stored.columns


def test_incremental_refresh_equals_batch(spark, small_dir, duck_small):
    assert_same_rows(PI.incremental_feature_refresh(spark, small_dir).toPandas(),
                     duck_small.sql(PF.FEATURES_SQL).df())


def test_report_stage_requires_columns(spark, tmp_path):
    df = spark.createDataFrame([(1.0,)], "revenue double")
    df.write.parquet(str(tmp_path / "features.parquet"))
    with pytest.raises(ValueError, match="unit_price.*delivery_status"):
        PR.descriptive_reports(spark, str(tmp_path), str(tmp_path / "out"))


def test_report_stage_falls_back_to_csv_then_fails(spark, small_dir, tmp_path):
    PF.store_features(spark, small_dir, str(tmp_path))
    import os
    csv_only = tmp_path / "csv_only"
    csv_only.mkdir()
    os.symlink(tmp_path / "features.csv", csv_only / "features.csv")
    kpi = PR.descriptive_reports(spark, str(csv_only), str(tmp_path / "out")).collect()
    assert len(kpi) == 7
    with pytest.raises(FileNotFoundError):
        PR.descriptive_reports(spark, str(tmp_path / "nothing"), str(tmp_path / "out2"))


def test_strict_cleaning_fails_on_impossible_dates(spark, small_dir):
    with pytest.raises(ValueError, match="unparseable date in column"):
        PF.strict_clean_sales(spark, small_dir)


def test_column_inventory(spark, small_dir):
    rows = PF.input_column_inventory(spark, small_dir).collect()
    sales = [r.column_name for r in rows if r.table_name == "sales_data"]
    assert sales[0] == "order_id" and sales[-1] == "loaded_at" and len(rows) == 12 + 6 + 5
