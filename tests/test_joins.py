from pyspark.sql import functions as F

from pricelift.operators import joins
from pricelift.operators.joins import JoinPolicy, hot_keys, left_join_dimension, with_dimensions


def test_duplicates_multiply_and_nulls_match(spark):
    fact = spark.createDataFrame([(1, "a"), (2, None), (3, "zz")], "id int, k string")
    dim = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 9.0)], "k string, v double")
    out = sorted(tuple(r) for r in left_join_dimension(fact, dim, "k", "_d").collect())
    assert out == [(1, "a", 1.0), (1, "a", 2.0), (2, None, 9.0), (3, "zz", None)]


def test_salted_join_equals_broadcast_join(spark):
    # A hot key holding most rows, a null key and a key with no dimension row.
    keys = ["hot"] * 300 + [None] * 40 + [f"k{i}" for i in range(60)] + ["miss"] * 5
    fact = spark.createDataFrame(list(enumerate(keys)), "id int, k string")
    dim = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), (None, "n")] +
                                [(f"k{i}", f"v{i}") for i in range(60)], "k string, v string")
    policy = JoinPolicy(hot_key_share=0.05, salt_buckets=7)
    salted = left_join_dimension(fact, dim, "k", "_d", policy, broadcast=False)
    plain = left_join_dimension(fact, dim, "k", "_d", policy, broadcast=True)
    a = sorted(tuple(r) for r in salted.collect())
    b = sorted(tuple(r) for r in plain.collect())
    assert a == b and len(a) == 300 * 2 + 40 + 60 + 5
    assert salted.columns == ["id", "k", "v"]


def test_clashing_columns_get_suffix(spark):
    fact = spark.createDataFrame([(1, "north")], "customer_id int, region string")
    dim = spark.createDataFrame([(1, "south")], "customer_id int, region string")
    out = left_join_dimension(fact, dim, "customer_id", "_cust")
    assert out.columns == ["customer_id", "region", "region_cust"]
    assert out.where(F.col("region") == "north").count() == 1


def test_hot_keys_of_several_columns(spark):
    rows = [("p", "a")] * 6 + [(None, "b")] * 3 + [("q", None)]
    fact = spark.createDataFrame(rows, "product_id string, customer_id string")
    found = hot_keys(fact, ["product_id", "customer_id"], 0.3)
    assert found == {"product_id": ["p", None], "customer_id": ["a", "b"]}
    assert hot_keys(fact, ["customer_id"], 0.1) == {"customer_id": ["a", "b", None]}
    assert hot_keys(fact.limit(0), ["product_id"], 0.3) == {"product_id": []}


def test_large_dimensions_cost_one_pass_and_no_unused_columns(spark, tmp_path, monkeypatch):
    (spark.range(200).selectExpr("id AS order_id", "1 AS line_no", "'hot' AS product_id", "string(id % 3) AS customer_id",
                                 "1.0 AS price", "'x' AS note").write.parquet(str(tmp_path / "sales")))
    sales = spark.read.parquet(str(tmp_path / "sales"))
    products = spark.createDataFrame([("hot", "toys"), ("cold", "food")], "product_id string, category string")
    customers = spark.createDataFrame([("0", "north"), ("1", "south")], "customer_id string, region string")
    passes = []
    monkeypatch.setattr(joins, "hot_keys", lambda *a: passes.append(a[1]) or hot_keys(*a))
    out = with_dimensions(sales, products, customers, broadcast=False).groupBy("category", "region").agg(F.sum("price"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert passes == [["product_id", "customer_id"]]
    assert "note" not in plan and "Broadcast" not in plan
    assert sorted(map(tuple, out.collect()), key=str) == [("toys", "north", 67), ("toys", "south", 67), ("toys", None, 66)]
