"""Contiguous shards of nearly equal byte size.

Rows are put in order by range partitioning. Each partition reports its total
size, and the running sum of those totals (one small row per partition) turns
every local running sum into a global one. A row belongs to shard ``k`` if its
midpoint on the global byte line lies in the ``k``-th of ``n`` equal stretches,
so shards are contiguous and miss the target by one row's size at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import store

OWN_COLUMNS = ("shard", "slot", "_at", "_part", "_before", "_row", "_bytes", "_rows", "_first")


def contiguous_shards(rows: DataFrame, n_shards: int, order: str = "doc_id",
                      size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in its shard).

    Shards follow ``order``: null comes first, and ties (a key that many rows
    share may span shards) keep the input's order. A null or negative size counts
    as 0; if every size is 0, all rows go to shard 0. An empty table stays empty.
    Columns of ``rows`` named like ``OWN_COLUMNS`` are replaced. Keep ``rows``
    narrow, with keys and sizes only: they are sorted and stored once.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = rows.sparkSession
    rows = rows.drop(*OWN_COLUMNS)
    ordered = (rows.withColumn("_bytes", F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long"))
               .withColumn("_at", F.monotonically_increasing_id())
               .repartitionByRange(F.col(order), F.col("_at")).sortWithinPartitions(order, "_at"))
    schema = T.StructType([*ordered.schema.fields, *(T.StructField(c, T.LongType())
                                                     for c in ("_part", "_before", "_row"))])
    placed = store(ordered.mapInPandas(_running_sums, schema), "shard-order")

    # One row per partition, whatever the number of documents.
    totals = sorted(tuple(r) for r in placed.groupBy("_part").agg(F.sum("_bytes"), F.count("*")).collect())
    before = np.cumsum([(0, 0), *((b, n) for _, b, n in totals)], axis=0, dtype="int64").tolist()
    total = before[-1][0]
    offsets = spark.createDataFrame([(t[0], *b) for t, b in zip(totals, before, strict=False)],
                                    "_part long, _bytes_before long, _rows_before long")
    middle = F.col("_bytes_before") + F.col("_before") + F.floor(F.col("_bytes") / 2)
    sharded = (placed.join(F.broadcast(offsets), "_part")
               .withColumn("shard", F.least(F.floor(middle / F.lit(float(max(total, 1))) * n_shards),
                                            F.lit(n_shards - 1)).cast("int"))
               .withColumn("_row", F.col("_row") + F.col("_rows_before")))
    firsts = sharded.groupBy("shard").agg(F.min("_row").alias("_first"))  # n_shards rows at most
    return (sharded.join(F.broadcast(firsts), "shard")
            .select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")))


def _running_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, total, row = TaskContext.get().partitionId(), 0, 0
    for pdf in batches:
        ends = pdf["_bytes"].cumsum() + total
        yield pdf.assign(_part=part, _before=ends - pdf["_bytes"], _row=np.arange(row, row + len(pdf)))
        total, row = int(ends.iloc[-1]) if len(pdf) else total, row + len(pdf)
