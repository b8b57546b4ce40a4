"""A distributed radix sort that starts at the least significant digit.

Rows lie in numbered blocks. Each pass takes one digit of the composite sort key: it
counts the digit's values per block, turns the counts into global offsets, and sends
every row straight to its destination, rows with equal digits staying in order. No task
ever sorts more than one block, and equal keys need no special care.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from pricelift.llm.common import store

DIGIT_BITS = 13
VALUES = 1 << DIGIT_BITS
BLOCK_ROWS = 250_000


def _digits(column: str, descending: bool, low: int, high: int) -> list[Column]:
    """The digits of a whole-number column in sort order, least significant first."""
    value = F.col(column).cast("long")
    if high - low < 1 << 63:
        place, bits = (F.lit(high) - value if descending else value - F.lit(low)), (high - low).bit_length()
    else:  # the distance itself would overflow; flipping the sign orders the bits like unsigned numbers
        place, bits = value.bitwiseXOR(F.lit(-(1 << 63))), 64
        place = F.bitwise_not(place) if descending else place
    return [F.shiftrightunsigned(place, shift).bitwiseAND(F.lit(VALUES - 1)).cast("int")
            for shift in range(0, max(bits, 1), DIGIT_BITS)]


def first_ranks(rows: DataFrame, keys: Sequence[tuple[str, bool]], top: int) -> DataFrame:
    """``block``, ``at`` and ``rank`` (from 1) of the first ``top`` rows in the order of ``keys``.

    ``rows`` is a stored table in which ``block`` and ``at`` (0, 1, 2... in its block)
    identify a row. ``keys`` are pairs of a whole-number column without nulls and whether
    it descends. Rows that are equal in all keys follow each other in any order.
    """
    spark = rows.sparkSession
    bounds = rows.agg(*(f(k).alias(f"{k}_{f.__name__}") for k, _ in keys for f in (F.min, F.max))).first()
    if top < 1 or bounds[0] is None:
        return spark.createDataFrame([], "block long, at long, rank long")
    digits = [d for k, down in reversed(keys) for d in _digits(k, down, bounds[f"{k}_min"], bounds[f"{k}_max"])]
    names = [f"d{i}" for i in range(len(digits))]
    state = rows.select("block", "at", F.col("block").alias("from_block"), F.col("at").alias("from_at"),
                        *(d.alias(n) for d, n in zip(digits, names, strict=True)))
    # Rows beyond the leading digit that completes the first ``top`` rows cannot be among them.
    leading = np.cumsum(_totals(state, names[-1:])[0])
    state = state.where(F.col(names[-1]) <= F.lit(int(np.searchsorted(leading, top))))
    totals = _totals(state, names)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = int(min(BLOCK_ROWS, -(-totals[0].sum() // parts)))
    for i, name in enumerate(names):
        state = store(_placed(state, name, names[i + 1:], np.cumsum(totals[i]) - totals[i], size), "radix-pass")
    rank = F.col("block") * size + F.col("at") + 1
    return state.select(F.col("from_block").alias("block"), F.col("from_at").alias("at"), rank.alias("rank")).where(
        F.col("rank") <= top)


def _totals(state: DataFrame, names: list[str]) -> np.ndarray:
    """How often each value of each digit occurs; at most ``VALUES`` rows a digit reach the driver."""
    out = np.zeros((len(names), VALUES), np.int64)
    for r in (state.select(F.posexplode(F.array(*names)).alias("digit", "value")).groupBy("digit", "value")
              .agg(F.count("*").alias("n")).collect()):
        out[r.digit, r.value] = r.n
    return out


def _placed(state: DataFrame, digit: str, later: list[str], starts: np.ndarray, size: int) -> DataFrame:
    """One stable counting pass: every row with its new block and place in it."""
    earlier = Window.partitionBy(digit).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (state.groupBy("block", digit).agg(F.count("*").alias("n"))
               .select("block", digit, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    kept = ["from_block", "from_at", *later]

    def place(rows: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["at"].to_numpy())]
        value = rows[digit].to_numpy()
        first = starts.copy()
        first[offsets[digit]] += offsets["before"].to_numpy()
        order = np.argsort(value, kind="stable")
        slot, run = np.empty(len(rows), np.int64), value[order]
        slot[order] = first[run] + np.arange(len(rows)) - np.searchsorted(run, run)
        return rows[kept].assign(block=slot // size, at=slot % size)[["block", "at", *kept]]

    schema = ", ".join(["block long", "at long", "from_block long", "from_at long", *(f"{n} int" for n in later)])
    return state.groupBy("block").cogroup(offsets.groupBy("block")).applyInPandas(place, schema)
