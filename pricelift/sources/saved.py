"""Results kept under a fingerprint of what they were made from, so that jobs can share them.

A fitted model or an aggregated table is found again by any job whose input rows and
parameters are the same, wherever the input lies. Nothing is ever replaced: a changed input
has another fingerprint, and a result counts only once it has been written whole.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift import __version__
from pricelift.sources.tables import read_log

log = logging.getLogger(__name__)

FINISHED = "path string, saved_at timestamp"


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """A 64-bit hash of a row; a null counts as such, whichever column it is in."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(seed), *values, F.array(*(v.isNull() for v in values)))


def digest_columns(columns: list[str]) -> list[Column]:
    """Aggregates that tell two sets of rows apart, repeats included, in any order: a count and two sums of hashes."""
    return [F.count("*").alias("n"), *(F.sum(row_hash(columns, seed).cast("decimal(20,0)")).cast("string")
                                       .alias(f"h{seed}") for seed in (1, 2))]


def fingerprint(tables: list[DataFrame], *parameters: object) -> str:
    """A text that changes with the rows or columns of any table, the parameters or the library version.

    Each table is read once, in one aggregation; the order of rows and the files they lie in don't matter."""
    seen = [(sorted(t.dtypes), tuple(t.agg(*digest_columns(sorted(t.columns))).first())) for t in tables]
    return hashlib.sha256(repr((seen, parameters, __version__)).encode()).hexdigest()[:32]


class SavedResults:
    """A folder of results, each in a subfolder of its own, with a list of the finished ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def find(self, key: str) -> str | None:
        """The folder of the latest finished result with this fingerprint."""
        last = read_log(self.spark, f"{self.folder}/_finished/{key}-*", FINISHED).orderBy(F.desc("saved_at")).first()
        return last and last.path

    def get(self, key: str, make: Callable[[str], None]) -> str:
        """The folder of the result with this fingerprint; ``make`` writes it if there is none yet.

        A run that stops halfway leaves a folder that nothing refers to."""
        if path := self.find(key):
            log.info("using the saved result %s", path)
            return path
        name = f"{key}-{uuid.uuid4().hex[:8]}"
        make(path := f"{self.folder}/{name}")
        # Every entry is a folder of its own, so that jobs can finish at the same time.
        (self.spark.createDataFrame([(path,)], "path string").withColumn("saved_at", F.current_timestamp())
         .coalesce(1).write.parquet(f"{self.folder}/_finished/{name}"))
        return path
