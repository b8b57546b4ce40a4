import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelift.operators.features import build_features
from pricelift.plans.incremental import refresh_features
from tests.dirty import SALES, SALES_SCHEMA, raw_frames


def test_rerun_replaces_and_restart_resumes(spark, tmp_path):
    _, products, customers = raw_frames(spark)
    rows = [r[:-1] + (dt.datetime(2025, 7, 14 + (r[0] % 3), 8),) for r in SALES]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    from pricelift.sources import read_raw
    sales = read_raw(sales)
    out = str(tmp_path / "inc")
    days = sorted({r[-1].date() for r in rows})
    refresh_features(spark, sales, products, customers, out, days=days[:1])
    refresh_features(spark, sales, products, customers, out)          # resumes at the next day
    refresh_features(spark, sales, products, customers, out, days=days[-1:])  # repair rerun
    refresh_features(spark, sales, products, customers, out)          # nothing pending
    got = spark.read.parquet(f"{out}/features").drop("load_day")
    want = build_features(sales, products, customers)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_lines_that_arrive_after_a_run_are_added(spark, tmp_path):
    from pricelift.sources import read_raw

    _, products, customers = raw_frames(spark)
    rows = [r[:-1] + (dt.datetime(2025, 7, 14 + (r[0] % 2), 8 + i % 12),) for i, r in enumerate(SALES)]
    noon = [r for r in rows if r[-1].hour < 12]
    next_day = [r[:-1] + (dt.datetime(2025, 7, 16, 8),) for r in SALES[:3]]
    out = str(tmp_path / "inc")
    for state in (noon, rows + next_day):
        sales = read_raw(spark.createDataFrame(state, SALES_SCHEMA))
        got = refresh_features(spark, sales, products, customers, out).drop("load_day")
        want = build_features(sales, products, customers)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_only_the_days_that_a_change_touches_are_rewritten(spark, tmp_path):
    from pricelift.sources import read_raw
    from tests.dirty import CUSTOMER_SCHEMA, CUSTOMERS, PRODUCT_SCHEMA, PRODUCTS

    day = lambda i: dt.date(2025, 7, 14 + i)
    sales = [(i, 1, c, p, "07-07-2025", "2", "9,50", "0.5", "Delivered", "Card", "North", dt.datetime(2025, 7, 14 + d, 8))
             for i, (c, p, d) in enumerate([("c1", "p1", 0), ("c1", "p2", 1), ("c2", "p2", 1), ("c3", "p3", 2),
                                            (None, "p9", 3), ("c1", "p1", 4)])]
    state = {"sales": sales, "products": PRODUCTS, "customers": CUSTOMERS}
    schemas = {"sales": SALES_SCHEMA, "products": PRODUCT_SCHEMA, "customers": CUSTOMER_SCHEMA}
    out = str(tmp_path / "inc")

    def written_days():
        """The days that a refresh with the current state writes again, while the table stays right."""
        frames = [read_raw(spark.createDataFrame(rows, schemas[n])) for n, rows in state.items()]
        before = {str(f) for f in (tmp_path / "inc" / "features").glob("*/*.parquet")}
        got = refresh_features(spark, *frames, out).drop("load_day")
        key = lambda r: tuple(map(str, r))
        assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, build_features(*frames).collect()), key=key)
        return {dt.date.fromisoformat(f.parent.name[-10:]) for f in (tmp_path / "inc" / "features").glob("*/*.parquet")
                if str(f) not in before}

    assert written_days() == {day(i) for i in range(5)}
    assert written_days() == set()
    price = lambda r, text: (*r[:4], text, *r[5:])
    state["products"] = [PRODUCTS[0], price(PRODUCTS[1], "7"), PRODUCTS[2]]  # a new list price
    assert written_days() == {day(1)}
    state["products"] = [*state["products"], ("p9", None, "Toys", None, "3", None), ("p8", None, "Toys", None, "3", None)]
    assert written_days() == {day(3)}  # p9 appears in the catalogue; nobody bought p8
    state["customers"] = [c for c in CUSTOMERS if c[0] != "c3"] + [(None, None, "f", None, "Gold")]
    assert written_days() == {day(2), day(3)}  # one customer is gone, and null keys match a row now
    state["sales"] = [(*sales[0][:6], "99", *sales[0][7:]), *sales[1:]]  # a corrected unit price
    assert written_days() == {day(0)}
    state["sales"] = [r for r in state["sales"] if r[0] != 5] + [sales[3]]  # a day deleted, a line sent again
    assert written_days() == {day(2), day(4)}
    assert written_days() == set()


def test_a_stopped_run_is_taken_up_at_the_first_open_day(spark, tmp_path, monkeypatch):
    from pricelift.plans import incremental

    sales, products, customers = raw_frames(spark)
    sales = sales.withColumn("loaded_at", F.expr("loaded_at + make_interval(0, 0, 0, order_id)"))
    out, build, seen = str(tmp_path / "inc"), incremental.features_from_clean, []
    refresh_features(spark, sales, products, customers, out)

    def stops(rows, *args, **kwargs):
        seen.append({r[0] for r in rows.select(F.to_date("loaded_at")).distinct().collect()})
        if len(seen) == 2:
            raise RuntimeError("lost")
        return build(rows, *args, **kwargs)

    monkeypatch.setattr(incremental, "features_from_clean", stops)
    products = products.withColumn("base_price", F.lit("5"))
    with pytest.raises(RuntimeError):
        refresh_features(spark, sales, products, customers, out, days_per_run=1)
    got = refresh_features(spark, sales, products, customers, out, days_per_run=1).drop("load_day")
    assert seen[1] == seen[2] and seen[0] not in seen[1:]
    assert sorted(map(str, got.collect())) == sorted(map(str, build_features(sales, products, customers).collect()))
