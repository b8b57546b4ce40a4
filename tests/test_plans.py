"""Plan-shape checks: the work a job asks for runs where it should."""

from pricelift.functions.numbers import NUMBER_PATTERN
from pricelift.operators import cleaning
from pricelift.plans import models
from pricelift.sources import tables


def _optimized(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_single_block_scan_is_spread_before_cleaning(spark, small_dir, tmp_path):
    # A one-row-group file is read by one task; the cleaning filter must run
    # after the round-robin spread, not be pushed back onto that task.
    path = str(tmp_path / "tables")
    tables.read_table(spark, small_dir, "sales_data").coalesce(1).write.parquet(
        f"{path}/sales_data.parquet")
    clean = cleaning.clean_sales(tables.read_raw_sales(spark, path))
    plan = _optimized(clean)
    spread_at = next(i for i, line in enumerate(plan) if "Repartition" in line)
    assert not any("Filter" in line for line in plan[spread_at:])
    assert any("Filter" in line for line in plan[:spread_at])
    unspread = cleaning.clean_sales(tables.read_raw(tables.read_table(spark, path, "sales_data")))
    assert clean.count() == unspread.count() > 0
    assert clean.exceptAll(unspread).count() == 0


def test_filters_do_not_parse_the_sales_lines_again(spark, tmp_path):
    spark.createDataFrame([], "order_id long, line_no int, customer_id string, product_id string, order_date string, "
                              "quantity string, unit_price string, discount_applied string, delivery_status string, "
                              "payment_method string, region string, loaded_at timestamp").write.parquet(str(tmp_path / "sales"))
    clean = cleaning.clean_sales(spark.read.parquet(str(tmp_path / "sales"))).where("quantity * unit_price >= 0")
    plan = "\n".join(_optimized(clean))
    assert plan.count(NUMBER_PATTERN) == 3  # quantity, unit price and discount


def test_many_block_input_is_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "tables")
    cores = spark.sparkContext.defaultParallelism
    (spark.range(cores * 50).selectExpr("id AS order_id", "1 AS line_no")
     .repartition(cores).write.parquet(f"{path}/sales_data.parquet"))
    df = tables.spread(tables.read_table(spark, path, "sales_data"))
    assert not any("Repartition" in line for line in _optimized(df))


def test_rows_of_one_row_group_are_spread_over_all_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "tables")
    rows = spark.range(1 << 21).selectExpr("id AS order_id", "1 AS line_no", "uuid() AS note").coalesce(1)
    rows.write.option("parquet.block.size", 1 << 30).parquet(f"{path}/sales_data.parquet")
    table = tables.read_table(spark, path, "sales_data")
    assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism and tables.uneven(table, 8)
    for limit in (1 << 30, 1 << 20):  # below and above the size up to which few tasks are spread
        monkeypatch.setattr(tables, "SPREAD_BYTES", limit)
        df = tables.spread(table)
        assert not tables.uneven(df, 8) and df.count() == 1 << 21


def test_design_rows_are_prepared_once(spark, small_dir):
    matrix = models.revenue_design_matrix(spark, small_dir)
    assert "InMemoryTableScan" in matrix._jdf.queryExecution().executedPlan().toString()


def test_a_collinearity_check_leaves_nothing_cached(spark, small_dir):
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    models.design_collinearity_check(spark, small_dir)
    assert cached() == before
