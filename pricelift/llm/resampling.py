"""Importance resampling of documents towards a target distribution.

Words (and runs of words) fall into hash buckets. A bucket's gain is the log of its share
in the target texts over its share in the corpus; a document's weight is the sum of its
features' gains. Gumbel noise from the document's key turns the highest scores into a
weighted sample without replacement, which a distributed radix sort then ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import free_name, store
from pricelift.llm.radix import first_ranks

# Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
RESULTS = {"n_features": "long", "weight": "long", "score": "long", "rank": "long"}


def feature_buckets(text: bytes | None, buckets: int, longest: int) -> np.ndarray:
    """The buckets of all runs of 1 to ``longest`` consecutive words of a UTF-8 text."""
    words = (text or b"").translate(FOLD).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; nulls have none.

    Every task adds up its own texts first, so at most ``buckets`` rows a task are
    exchanged and ``buckets`` rows reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.bincount(feature_buckets(x.as_py(), buckets, longest), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in (texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.astype(float), target.astype(float), strict=True)], np.int64)


def gumbel(key: object, seed: int) -> int:
    """1000 times standard Gumbel noise, fixed by seed and key, rounded down."""
    h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / (1 << 32))))


def resample(docs: DataFrame, gains: np.ndarray, percent: int = 10, key: str = "doc_id", text: str = "text",
             longest: int = 1, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """``docs`` without ``text`` but with ``n_features``, ``weight``, ``score`` and ``rank`` of every row.

    Among the rows with at least ``min_words`` words, the ``percent`` with the highest
    scores are drawn, rounded down; ``rank`` counts them from 1 and is null for all
    others. Ties go to the smaller ``key``, a whole number. A null or empty text has no
    features and weight 0. A row without a key takes no noise and is never drawn.
    Columns named like the results are replaced.
    """
    keep = docs.drop(text, *RESULTS)
    block, at, able, body = (free_name(keep, n) for n in ("_block", "_at", "_able", "_body"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for x, k in zip(batch.column(body), batch.column(key), strict=True):
                found, k = feature_buckets(x.as_py(), len(shared.value), longest), k.as_py()
                n, weight = len(found), int(shared.value[found].sum())
                words = n if longest == 1 else len((x.as_py() or b"").translate(FOLD).split())
                rows.append((n, weight, weight + (0 if k is None else gumbel(k, seed)), part, seen,
                             words >= min_words and k is not None))
                seen += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, zip(*rows, strict=True))] if rows else
                [*batch.columns[:-1], *(pa.array([], pa.int64()) for _ in range(5)), pa.array([], pa.bool_())],
                [f.name for f in schema])

    schema = T.StructType([*keep.schema.fields, *(T.StructField(n, T.LongType()) for n in
                                                  ("n_features", "weight", "score", block, at)),
                           T.StructField(able, T.BooleanType())])
    scored = store(docs.select(*keep.columns, F.col(text).cast("binary").alias(body)).mapInArrow(score, schema),
                   "resampling-scores")
    drawable = scored.where(able).select(F.col(block).alias("block"), F.col(at).alias("at"), "score",
                                         F.col(key).cast("long").alias("key"))
    ranks = first_ranks(drawable, [("score", True), ("key", False)], drawable.count() * percent // 100)
    ranks = ranks.withColumnsRenamed({"block": block, "at": at})
    return scored.join(ranks, [block, at], "left").select(*keep.columns, *RESULTS)
