"""The main jobs over a small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from pricelift.plans import features as PF, reports as PR


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_features_keep_every_priceable_line(spark, odd_dir):
    sales = PF.clean_sales(spark, odd_dir).count()
    feats = PF.features(spark, odd_dir)
    # Each line appears at least once; duplicate dimension keys may multiply it.
    assert feats.select("order_id", "line_no").distinct().count() == \
        PF.clean_sales(spark, odd_dir).select("order_id", "line_no").distinct().count()
    assert feats.count() >= sales


def test_reports_add_up(spark, odd_dir):
    total = PR.kpi_overall(spark, odd_dir).where("metric = 'total_revenue'").first().value
    by_cat = PR.revenue_by_category(spark, odd_dir).agg(F.sum("revenue")).first()[0]
    assert by_cat == pytest.approx(total, abs=0.01)
