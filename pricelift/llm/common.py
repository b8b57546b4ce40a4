"""Helpers the training-data operators share."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricelift.session import checkpoint_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    The stored rows cut the lineage, so a lost executor costs a re-read and not
    a recomputation, and every later pass sees the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/pricelift-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc32_text(text) -> F.Column:
    """Unsigned CRC-32 of a text's UTF-8 bytes; null counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def hash_share(column: str, rows: int, df: DataFrame) -> F.Column:
    """True for all values of ``column``, or for so many by hash that about ``rows`` rows of ``df`` pass.

    Filter by it before taking the first rows in hash order: otherwise every task
    sends as many rows to the driver as are wanted in all.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return F.pmod(F.xxhash64(column), F.lit(1 << 62)) < F.lit(int(share * (1 << 62)))


def free_memory() -> None:
    """Give memory that this worker no longer uses back to the system, where its C library can.

    A worker lives on from task to task, and its executor's limit counts what it has kept."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
