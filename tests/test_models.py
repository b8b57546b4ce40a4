import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelift.operators import preprocess
from pricelift.operators.split import holdout_flag


def test_median_mode_and_vocabulary(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None), (4.0, None), (None, "c"),
                                (None, "a"), (None, "b")], "x double, c string")
    pre = preprocess.fit_preprocessor(df, ("x",), ("c",))
    assert pre.fills == {"x": 2.5, "c": "a"}
    assert pre.vocabulary == {"c": ["a", "b", "c"]}
    assert pre.fill_table_rows() == [("x", "2.5"), ("c", "a")]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(1.0, "b"), (1.0, "a"), (1.0, None), (1.0, None)], "x double, c string")
    assert preprocess.fit_preprocessor(df, ("x",), ("c",)).fills["c"] == "a"


def test_all_null_training_column_fails(spark):
    df = spark.createDataFrame([(None, "a")], "x double, c string")
    with pytest.raises(ValueError, match="x"):
        preprocess.fit_preprocessor(df, ("x",), ("c",))


def test_unseen_level_encodes_as_zeros(spark):
    train = spark.createDataFrame([(1.0, "a"), (1.0, "b")], "x double, c string")
    pre = preprocess.fit_preprocessor(train, ("x",), ("c",))
    test = spark.createDataFrame([(1.0, "a"), (1.0, "b"), (1.0, "z")], "x double, c string")
    got = [list(r[0]) for r in pre.filled(test).select(pre.design_array()).collect()]
    assert got == [[1.0, 1.0, 0.0], [1.0, 0.0, 1.0], [1.0, 0.0, 0.0]]


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("order_id"), (F.col("id") % 3).cast("int").alias("line_no"))
    a = {tuple(r) for r in df.withColumn("t", holdout_flag()).collect()}
    b = {tuple(r) for r in df.repartition(13, "line_no").withColumn("t", holdout_flag()).collect()}
    assert a == b
    share = sum(1 for r in a if r[2]) / len(a)
    assert 0.15 < share < 0.25
