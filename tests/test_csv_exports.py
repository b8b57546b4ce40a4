import csv
import datetime as dt

from pricelift.operators.features import build_features
from pricelift.plans.features import features_from_csv
from pricelift.sources import tables
from tests.dirty import (CUSTOMER_SCHEMA, CUSTOMERS, PRODUCT_SCHEMA, PRODUCTS, SALES, SALES_SCHEMA)


def write_file(path, schema, rows, order=1, end="\n"):
    """A headed file with columns in the given or the opposite order; nulls are empty."""
    names = [c.split()[0] for c in schema.split(", ")][::order]
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(names)
        out.writerows([v.isoformat(" ", "microseconds") if isinstance(v, dt.datetime) else v for v in r[::order]] for r in rows)


def test_csv_exports_give_the_same_features(spark, tmp_path):
    sales = [(*r[:2], f" 00{r[2]}", *r[3:]) for r in SALES] + SALES
    products = [(*p[:5], name) for p, name in zip(PRODUCTS, ['Pan, "large"', "Bo\r\nx ", " Töpfe\n\n"], strict=True)]
    write_file(tmp_path / "sales_data.csv" / "a.csv", SALES_SCHEMA, sales[:5])
    write_file(tmp_path / "sales_data.csv" / "b.csv", SALES_SCHEMA, sales[5:], order=-1, end="\r\n")
    write_file(tmp_path / "product_info.csv", PRODUCT_SCHEMA, products)
    write_file(tmp_path / "customer_info.csv", CUSTOMER_SCHEMA, CUSTOMERS)
    frames = [tables.read_raw(spark.createDataFrame(rows, schema)) for rows, schema in (
        (sales, SALES_SCHEMA), (products, PRODUCT_SCHEMA), (CUSTOMERS, CUSTOMER_SCHEMA))]
    got = features_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(str, got.collect())) == sorted(map(str, build_features(*frames).collect()))


def test_a_large_file_without_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    rows = [("p" + str(i), None, 'Kitchen "new"', "X1", "10", "Pan") for i in range(20_000)]
    write_file(tmp_path / "plain.csv", PRODUCT_SCHEMA, rows)
    write_file(tmp_path / "broken.csv", PRODUCT_SCHEMA, [*rows, ("p", None, "a\nb", None, None, None)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        plain, broken = (tables.read_csv_export(spark, f"{tmp_path}/{n}.csv") for n in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 4 and plain.count() == 20_000
        assert broken.rdd.getNumPartitions() == 1 and broken.where("category = 'a\nb'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
