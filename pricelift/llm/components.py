"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricelift.llm.common import store


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    Each round ties every node's larger neighbours to its smallest one, then its
    smaller neighbours and itself, until every component is a star; the number of
    rounds grows with the logarithm of the longest path. The links stay in Spark
    and are stored after each round. Null ends and self-links are ignored; a node
    without a link has no row.
    """
    stars = store(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                  .distinct(), "links")
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        stars = store(small, "links")
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(stars.select("v", "v").distinct()))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
