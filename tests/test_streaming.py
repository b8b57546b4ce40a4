"""Streaming jobs over a folder that receives files, stopped and restarted."""

import datetime as dt

from pyspark.sql import functions as F

from pricelift.operators.cleaning import clean_sales
from pricelift.operators import reports as R
from pricelift.operators.features import build_features
from pricelift.plans.features import features
from pricelift.streaming import sales as S
from tests.dirty import SALES, SALES_SCHEMA, raw_frames


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    _, products, customers = raw_frames(spark)
    inbox = tmp_path / "inbox"
    schema = spark.createDataFrame([], SALES_SCHEMA).schema
    late = dt.datetime(2025, 9, 1)
    first, second = SALES[:3], SALES[3:] + [(7, 1, "c1", "p1", "01-07-2025", "1", "5", "0",
                                             "Delivered", "Card", "West", late)]
    _land(spark, first, inbox, "part-a")

    def run():
        stream = S.sales_stream(spark, str(inbox) + "/*", schema)
        feats = S.feature_stream(stream, products, customers)
        S.append_features(feats, str(tmp_path / "features"), str(tmp_path / "ck_f"))
        S.running_revenue_by(S.feature_stream(S.sales_stream(spark, str(inbox) + "/*", schema),
                                              products, customers),
                             "category", str(tmp_path / "rev"), str(tmp_path / "ck_r"))
        S.running_kpis(S.feature_stream(S.sales_stream(spark, str(inbox) + "/*", schema),
                                        products, customers), str(tmp_path / "kpi"), str(tmp_path / "ck_k"))
        S.daily_revenue(S.feature_stream(S.sales_stream(spark, str(inbox) + "/*", schema),
                                         products, customers),
                        str(tmp_path / "daily"), str(tmp_path / "late"), str(tmp_path / "ck_d"))
        S.deduplicated_lines(clean_sales(S.sales_stream(spark, str(inbox) + "/*", schema)),
                             str(tmp_path / "dedup"), str(tmp_path / "ck_u"))

    run()
    run()  # a rerun with nothing new changes nothing
    _land(spark, second, inbox, "part-b")
    _land(spark, second[-1:], inbox, "part-c")  # a re-sent line
    run()

    all_rows = first + second + second[-1:]
    batch = build_features(spark.createDataFrame(all_rows, SALES_SCHEMA).transform(_raw), products, customers)
    got = spark.read.parquet(str(tmp_path / "features"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    rev = {r.category: r.revenue for r in spark.read.parquet(str(tmp_path / "rev")).collect()}
    assert rev == {r.category: r.revenue for r in R.revenue_by(batch, "category").collect()}
    kpi = [tuple(r) for r in spark.read.parquet(str(tmp_path / "kpi")).collect()]
    assert kpi == [tuple(r) for r in R.kpi_overall(batch).collect()]
    daily = {r.order_date: (r.lines, r.late_lines) for r in spark.read.parquet(str(tmp_path / "daily")).collect()}
    assert daily[dt.date(2025, 7, 1)] == (0, 2)
    assert spark.read.parquet(str(tmp_path / "late")).count() == 2
    closed = {r.order_date for r in spark.read.parquet(str(tmp_path / "daily_closed")).collect()}
    assert dt.date(2025, 7, 1) in closed and dt.date(2025, 7, 13) in closed
    dedup = spark.read.parquet(str(tmp_path / "dedup"))
    assert dedup.count() == dedup.select("order_id", "line_no").distinct().count() == 5


def _raw(df):
    from pricelift.sources import read_raw
    return read_raw(df)


def test_each_day_closes_once_over_batches_and_a_repeated_batch(spark, tmp_path):
    def line(i, day, loaded, revenue=1.0):
        return i, dt.date.fromisoformat(day) if day else None, revenue, dt.datetime.fromisoformat(loaded)

    schema = "order_id long, order_date date, revenue double, loaded_at timestamp"
    out, late = str(tmp_path / "daily"), str(tmp_path / "late")
    batches = [
        [line(1, "2025-01-01", "2025-01-01T10:00:00"), line(2, "2025-01-01", "2025-01-02T10:00:00", 2.5), line(3, None, "2025-01-02T11:00:00")],
        [line(4, "2025-01-01", "2025-02-01T00:00:00"), line(5, "2025-01-02", "2025-02-01T00:00:00")],  # the clock is at the end, not past it
        [line(6, "2025-01-01", "2025-02-01T00:00:00"), line(7, "2025-01-01", "2025-02-01T00:00:01")],
        [],
        [line(8, "2025-01-01", "2025-03-01T00:00:00"), line(9, "2025-01-02", "2025-01-20T00:00:00"), line(10, "2025-02-27", "2025-03-01T00:00:00")],
    ]
    closed = lambda: [tuple(r) for r in spark.read.schema(S.DAYS).parquet(f"{out}_closed").orderBy("batch", "order_date").collect()]
    for i, rows in enumerate(batches):
        for _ in range(1 + i % 2):  # every other batch is repeated, as after a lost driver
            S.close_days(spark.createDataFrame(rows, schema), i, out, late)
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    assert closed() == [(first, 4, 5.5, 2), (second, 2, 2.0, 4)]
    found = {r.order_date: (r.lines, r.revenue, r.late_lines) for r in S.daily_revenue_so_far(spark, out, late).collect()}
    assert found == {first: (4, 5.5, 2), second: (2, 2.0, 0), dt.date(2025, 2, 27): (1, 1.0, 0)}
    # All lines in one batch give the same report.
    S.close_days(spark.createDataFrame(sum(batches, []), schema), 0, out + "1", late + "1")
    assert found == {r.order_date: (r.lines, r.revenue, r.late_lines)
                     for r in S.daily_revenue_so_far(spark, out + "1", late + "1").collect()}


def test_a_replaced_input_starts_anew_and_a_new_file_resumes(spark, tmp_path, monkeypatch):
    from pricelift.plans import streams

    monkeypatch.setattr(streams, "run_dir", lambda spark, name, tables_dir: f"{tmp_path}/work/{name}")
    from tests.dirty import CUSTOMER_SCHEMA, CUSTOMERS, PRODUCT_SCHEMA, PRODUCTS

    spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA).write.parquet(f"{tmp_path}/customer_info.parquet")

    def check(sales, products):
        """All streams equal the batch report; returns the folder they used."""
        for name, rows, schema in (("sales_data", sales, SALES_SCHEMA), ("product_info", products, PRODUCT_SCHEMA)):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        want = sorted(map(str, features(spark, str(tmp_path)).collect()))
        assert sorted(map(str, streams.stream_features(spark, str(tmp_path)).collect())) == want
        assert sum(r.lines + r.late_lines for r in streams.stream_daily_revenue(spark, str(tmp_path)).collect()) == len(
            [r for r in features(spark, str(tmp_path)).collect() if r.order_date])
        return {f.name for f in (tmp_path / "work" / "stream-features").iterdir() if f.name != "_files"}

    first = check(SALES, PRODUCTS)
    assert check(None, None) == first
    spark.createDataFrame(SALES[:2], SALES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sales_data.parquet")
    assert check(None, None) == first  # a file was added: the stream goes on
    second = check(SALES[:4], None)
    assert len(second) == 2
    assert len(check(None, [(*PRODUCTS[0][:4], "77", "Pan"), *PRODUCTS[1:]])) == 3
