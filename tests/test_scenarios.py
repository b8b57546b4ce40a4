import pytest
from pyspark.sql import functions as F

from pricelift.operators import scenarios

SEG = "category string, region string, loyalty_tier string"


def fixed_scores(spark):
    # One segment, two lines scoring 100 and 200 at depth 0 and 10% more at 0.05.
    rows = [(1, 0.0, 100.0, 100.0), (2, 0.0, 200.0, 200.0), (1, 0.05, 110.0, 100.0),
            (2, 0.05, 220.0, 200.0)]
    return spark.createDataFrame([("a", "r", "t", *r) for r in rows],
                                 SEG + ", id int, discount_rate double, prediction double, baseline double")


def test_segment_pairing_closed_form(spark):
    got = {r.discount_rate: r for r in scenarios.uplift_by_segment(fixed_scores(spark)).collect()}
    assert (got[0.0].avg_pred_rev, got[0.0].avg_base, got[0.0].uplift_abs, got[0.0].n) == (150, 150, 0, 4)
    assert got[0.0].uplift_pct == pytest.approx(0.125)
    assert (got[0.05].avg_pred_rev, got[0.05].uplift_abs, got[0.05].n) == (165, 15, 4)
    assert got[0.05].uplift_pct == pytest.approx(0.2375)


def test_row_pairing(spark):
    got = {r.discount_rate: r for r in scenarios.uplift_by_segment(fixed_scores(spark), "row").collect()}
    assert (got[0.0].uplift_abs, got[0.0].uplift_pct, got[0.0].n) == (0, 0, 2)
    assert (got[0.05].uplift_abs, got[0.05].n) == (15, 2)
    assert got[0.05].uplift_pct == pytest.approx(0.1)


def test_closed_form_equals_pair_join(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        seg = ("a" if i % 3 else "b", "r", "t" if i % 4 else "nan")
        base = rnd.uniform(0, 50) if i % 7 else 0.0
        for d in (0.0, 0.1):
            rows.append((*seg, i, d, base * (1 + d + rnd.uniform(0, 0.2)) if d else base, base))
    df = spark.createDataFrame(rows, SEG + ", id int, discount_rate double, prediction double, baseline double")
    closed = {(r.category, r.loyalty_tier, r.discount_rate): r for r in scenarios.uplift_by_segment(df).collect()}
    p = df.alias("p")
    b = df.where("discount_rate = 0").alias("b")
    pairs = p.join(b, ["category", "region", "loyalty_tier"]).select(
        "category", "loyalty_tier", F.col("p.discount_rate").alias("d"), F.col("p.prediction").alias("pp"),
        F.col("b.prediction").alias("bb"))
    brute = pairs.groupBy("category", "loyalty_tier", "d").agg(
        F.avg(F.col("pp") - F.col("bb")).alias("ua"),
        F.avg(F.when(F.col("bb") != 0, (F.col("pp") - F.col("bb")) / F.col("bb"))).alias("up"),
        F.count(F.lit(1)).alias("n")).collect()
    assert len(brute) == len(closed)
    for r in brute:
        c = closed[(r.category, r.loyalty_tier, r.d)]
        assert c.uplift_abs == pytest.approx(r.ua) and c.uplift_pct == pytest.approx(r.up) and c.n == r.n


def test_scenarios_expand_and_score_once_per_depth(spark):
    test = spark.createDataFrame([(1, 1, 10.0, 5.0, 1.0, "a", "r", "t", 3)],
                                 "order_id bigint, line_no int, base_price double, unit_price double, "
                                 "discount_applied double, category string, region string, "
                                 "loyalty_tier string, order_month int")
    s = {r.discount_rate: r for r in scenarios.discount_scenarios(test).collect()}
    assert sorted(s) == [0.0, 0.05, 0.1, 0.15, 0.2]
    assert (s[0.1].discount_applied, s[0.1].unit_price) == (pytest.approx(1.0), pytest.approx(9.0))
    scored = scenarios.score_with_baseline(test, lambda df: df.withColumn("prediction", F.col("unit_price") * 2))
    got = {r.discount_rate: (r.prediction, r.baseline) for r in scored.collect()}
    assert got[0.0] == (20.0, 20.0) and got[0.2] == (pytest.approx(16.0), 20.0)
    with pytest.raises(ValueError):
        scenarios.discount_scenarios(test, (0.1, 0.2))


def test_uplift_plan_has_no_python_or_join(spark):
    plan = scenarios.uplift_by_segment(fixed_scores(spark))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Join" not in plan
