import pytest
from pyspark.sql import functions as F

from pricelift.operators import cleaning, reports as R
from pricelift.operators.features import FEATURE_COLUMNS, build_features, resolve_region
from tests.dirty import raw_frames


@pytest.fixture(scope="module")
def feats(spark):
    return build_features(*raw_frames(spark)).cache()


def test_feature_rows(feats):
    rows = {r.order_id: r for r in feats.collect()}
    assert sorted(rows) == [1, 2, 3, 6]
    assert feats.columns == list(FEATURE_COLUMNS)
    o1, o2, o3, o6 = rows[1], rows[2], rows[3], rows[6]
    assert (o1.quantity, o1.revenue, o1.price_diff, o1.discount_flag) == (2, 19.0, -0.5, True)
    assert o1.discount_pct_vs_base == pytest.approx(0.05)
    assert (o1.order_dow, o1.category, o1.region, o1.loyalty_tier) == (0, "kitchen", "north", "gold")
    assert (o2.quantity, o2.revenue, o2.price_diff, o2.discount_pct_vs_base) == (2, 8.0, 4.0, None)
    assert (o2.order_dow, o2.region, o2.loyalty_tier, o2.category) == (1, "nan", "nan", "storage")
    assert (o3.quantity, o3.revenue, o3.price_diff, o3.discount_flag) == (4, 20.0, None, False)
    assert (o3.order_dow, o3.category, o3.region, o3.loyalty_tier) == (None, None, "south", None)
    assert (o6.quantity, o6.revenue, o6.price_diff, o6.discount_pct_vs_base) == (-1, -20.0, 0.0, 0.0)
    assert (o6.order_dow, o6.region, o6.loyalty_tier) == (6, "north", "silver")
    assert o1.is_delivered and o2.is_delayed and o3.is_cancelled and o6.is_delivered


def test_kpis(feats):
    kpi = [(r.metric, r.value) for r in R.kpi_overall(feats).collect()]
    assert [m for m, _ in kpi] == list(R.KPI_METRICS)
    assert [v for _, v in kpi] == pytest.approx([4, 27, 6.75, 0.5, 0.75, 0.05, 1.17])


def test_grouped_reports(feats):
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert rows(R.revenue_by(feats, "category")) == [(None, 20.0), ("storage", 8.0), ("kitchen", -1.0)]
    assert rows(R.revenue_by(feats, "region")) == [("south", 20.0), ("nan", 8.0), ("north", -1.0)]
    usage = rows(R.discount_usage(feats, "category"))
    assert usage == [("storage", 1, 1, 1.0, 1.0), ("kitchen", 2, 1, 0.25, 0.5), (None, 1, 0, 0.0, 0.0)]
    assert rows(R.discount_comparison(feats)) == [("not_discounted", 2, 0.0, 0.0, 0.0),
                                                 ("discounted", 2, 27.0, 13.5, 1.75)]
    assert rows(R.delivery_impact(feats)) == [("cancelled", 1, 20.0, 20.0, 0.0),
                                             ("delayed", 1, 8.0, 8.0, 1.0),
                                             ("delivered", 2, -1.0, -0.5, 0.5)]


def test_revenue_sums_to_total(feats):
    total = R.kpis(feats).first()["total_revenue"]
    for key in ("category", "region", "delivery_status", "payment_method"):
        assert R.revenue_by(feats, key).agg(F.sum("revenue")).first()[0] == pytest.approx(total)


def test_rejects_partition_the_input(spark):
    sales, _, _ = raw_frames(spark)
    rejects = {r.order_id: r.reason for r in cleaning.sales_rejects(sales).collect()}
    assert rejects == {4: "quantity", 5: "unit_price"}
    assert cleaning.clean_sales(sales).count() + len(rejects) == sales.count()


def test_strict_dates_fail_naming_column(spark):
    sales, _, customers = raw_frames(spark)
    with pytest.raises(ValueError, match="signup_date.*31-02-2024"):
        cleaning.assert_dates_parse(customers, ("signup_date",))
    with pytest.raises(Exception, match="order_date"):
        cleaning.strict_dates(sales, ("order_date",)).collect()


def test_region_must_resolve(spark):
    df = spark.createDataFrame([(1, "a")], "id int, region_cust string")
    with pytest.raises(RuntimeError):
        resolve_region(df)
    both = spark.createDataFrame([(None, "b", "z")], "region_x string, region_y string, region_k string")
    assert resolve_region(both).columns == ["region"]
    assert resolve_region(both).first()[0] == "b"
