"""Left joins of the sales fact to its dimensions.

Keys are compared as exact text and null matches null.  Nothing checks that
dimension keys are unique, so a key listed twice multiplies its sales lines,
as the feature table requires.

A dimension side is broadcast only after a measured size check.  Beyond the
limit the join is a shuffle join, and sales keys that hold a large share of
all lines (a wholesale customer, a best-selling product) are salted: their
lines are spread over several join partitions and the matching dimension
rows are copied to each of them, so no single task receives a hot key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinPolicy:
    """Limits for choosing a join strategy.

    broadcast_max_rows / broadcast_max_bytes bound the dimension side that
    may be broadcast; hot_key_share is the share of fact rows above which a
    key is salted; salt_buckets is the number of ways a hot key is split, by a
    hash of salt_columns (of all columns, where the fact has none of these).
    """

    broadcast_max_rows: int = 5_000_000
    broadcast_max_bytes: int = 256 * 1024 * 1024
    hot_key_share: float = 0.01
    salt_buckets: int = 32
    salt_columns: tuple[str, ...] = ("order_id", "line_no")


DEFAULT_POLICY = JoinPolicy()


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df`` from one aggregation pass."""
    widths = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            widths.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            widths.append(F.lit(8))
    row_bytes = widths[0]
    for w in widths[1:]:
        row_bytes = row_bytes + w
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return int(r["n"]), int(r["b"] or 0)


def fits_broadcast(df: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> bool:
    rows, size = measured_size(df)
    return rows <= policy.broadcast_max_rows and size <= policy.broadcast_max_bytes


def hot_keys(fact: DataFrame, keys: list[str], share: float) -> dict[str, list]:
    """For each key column, the values (null included) holding at least ``share`` of the fact rows.

    All columns are counted in one pass that reads only them; a column has at
    most 1/share such values, so only so many counts reach the driver.
    """
    counts = (fact.groupingSets([*([k] for k in keys), []], *keys)
              .agg(F.count("*").alias("__n"), F.grouping_id().alias("__set"))
              .orderBy(F.desc("__n")).limit(math.ceil(len(keys) / share) + 1).collect())
    everything = 2 ** len(keys) - 1
    total = next((r["__n"] for r in counts if r["__set"] == everything), 0)
    return {k: [r[k] for r in counts if r["__set"] == everything - 2 ** (len(keys) - 1 - i)
                and r["__n"] >= max(1, int(total * share))]
            for i, k in enumerate(keys)}


def _rename_clashes(fact: DataFrame, dim: DataFrame, key: str, suffix: str) -> DataFrame:
    clash = [c for c in dim.columns if c != key and c in fact.columns]
    return dim.withColumnsRenamed({c: c + suffix for c in clash}) if clash else dim


def left_join_dimension(fact: DataFrame, dim: DataFrame, key: str, suffix: str,
                        policy: JoinPolicy = DEFAULT_POLICY,
                        broadcast: bool | None = None, hot: list | None = None) -> DataFrame:
    """Null-safe left equi-join of ``fact`` to every ``dim`` row with the same key.

    Clashing dimension columns get ``suffix``; the dimension key is dropped.
    ``broadcast=None`` measures the dimension and broadcasts it only when it
    fits the policy; otherwise hot fact keys are salted. Pass ``hot`` where they
    are known already, which saves a pass over the fact.
    """
    dim = _rename_clashes(fact, dim, key, suffix)
    rkey = f"__{key}_dim"
    dim = dim.withColumnRenamed(key, rkey)
    if broadcast is None:
        broadcast = fits_broadcast(dim, policy)
    if broadcast:
        out = fact.join(F.broadcast(dim), fact[key].eqNullSafe(dim[rkey]), "left")
        return out.drop(rkey)
    if fact.isStreaming:
        # A stream cannot be counted up front; join each micro-batch by shuffle.
        return fact.join(dim, fact[key].eqNullSafe(dim[rkey]), "left").drop(rkey)

    if hot is None:
        hot = hot_keys(fact, [key], policy.hot_key_share)[key]
    if not hot:
        out = fact.join(dim.hint("merge"), fact[key].eqNullSafe(dim[rkey]), "left")
        return out.drop(rkey)

    buckets = policy.salt_buckets
    hot_values = [h for h in hot if h is not None]
    null_hot = any(h is None for h in hot)

    def is_hot(col):
        cond = col.isin(*hot_values) if hot_values else F.lit(False)
        return (cond | col.isNull()) if null_hot else cond

    row_hash = F.xxhash64(*([c for c in policy.salt_columns if c in fact.columns] or fact.columns))
    salted_fact = fact.withColumn(
        "__salt", F.when(is_hot(F.col(key)), F.pmod(row_hash, F.lit(buckets))).otherwise(0)
    )
    salted_dim = dim.withColumn(
        "__salt",
        F.explode(F.when(is_hot(F.col(rkey)), F.sequence(F.lit(0), F.lit(buckets - 1)))
                  .otherwise(F.array(F.lit(0)))),
    ).withColumnRenamed("__salt", "__salt_dim")
    out = salted_fact.join(
        salted_dim.hint("merge"),
        salted_fact[key].eqNullSafe(salted_dim[rkey])
        & (salted_fact["__salt"] == salted_dim["__salt_dim"]),
        "left",
    )
    return out.drop(rkey, "__salt", "__salt_dim")


def with_dimensions(sales: DataFrame, products: DataFrame, customers: DataFrame,
                    policy: JoinPolicy = DEFAULT_POLICY, broadcast: bool | None = None) -> DataFrame:
    """Attach every catalogue row and every customer row with the sale's exact key text.

    Where a dimension is too large to broadcast, the hot keys of both are counted
    together, before the first join.
    """
    dims = {"product_id": (products, "_prod"), "customer_id": (customers, "_cust")}
    small = {k: fits_broadcast(d, policy) if broadcast is None else broadcast for k, (d, _) in dims.items()}
    large = [k for k in dims if not small[k]]
    hot = hot_keys(sales, large, policy.hot_key_share) if large and not sales.isStreaming else {}
    for key, (dim, suffix) in dims.items():
        sales = left_join_dimension(sales, dim, key, suffix, policy, small[key], hot.get(key))
    return sales
