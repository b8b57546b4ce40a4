"""Repeatable, partition-independent train/holdout assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holdout_flag(keys: tuple[str, ...] = ("order_id", "line_no"), seed: int = 42,
                 test_percent: int = 20) -> Column:
    """True for a holdout row: the first 8 hex digits of md5('<seed>|k1|k2...'),
    read as an unsigned number, modulo 100, fall below ``test_percent``.

    The flag depends only on the row's keys, so it is the same whatever the
    partitioning or row order, and repeated lines land on the same side."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 100
    return bucket < test_percent


def with_split(df: DataFrame, keys: tuple[str, ...] = ("order_id", "line_no"), seed: int = 42,
               test_percent: int = 20) -> DataFrame:
    return df.withColumn("is_test", holdout_flag(keys, seed, test_percent))
