"""Exact token counts through a two-tier lookup on the map side.

The first tier is a broadcast table with the token counts of the corpus's most
frequent space-led words, of a fixed size. The second is a cache in each Python
worker, which the tokenizer library fills as new words turn up. No words are
shuffled: only each task's short list of frequent words is.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import free_name
from pricelift.llm.word_tokens import WordCache, distinct_words, space_led_words, sums_between, tokenizer

#: The words of about so many characters are looked up together.
TOGETHER = 8_000_000
# Longer words are neither counted nor broadcast.
LONGEST_FREQUENT = 40

_CACHES: dict[int, WordCache] = {}


def frequent_words(docs: DataFrame, text: str = "text", size: int = 50_000, share: int = 16,
                   per_task: int = 5_000, memory: int = 300_000) -> list[str]:
    """The ``size`` most frequent short space-led words of one text in ``share``, nearly.

    The texts are taken by hash. Every task counts their words, forgets the rare half whenever it holds
    more than ``memory`` of them, and reports ``per_task``. The choice decides speed only.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for pdf in batches:
            for x in pdf["text"]:
                seen.update([w for w in space_led_words(x) if len(w) <= LONGEST_FREQUENT])
                if len(seen) > memory:
                    seen = Counter(dict(seen.most_common(memory // 2)))
        top = heapq.nlargest(per_task, seen.items(), key=lambda kv: kv[1])
        yield pd.DataFrame(top, columns=["word", "n"])

    texts = docs.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).where("text is not null")
    return [r.word for r in texts.mapInPandas(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(docs: DataFrame, definition: str, text: str = "text", frequent: int = 50_000,
                 into: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text`` but with ``into``: the tokens of each whole text.

    ``definition`` is the JSON text of a byte-level tokenizer whose pieces never
    reach across the start of a white-space run; its special strings inside texts
    count as the library treats them by default. A null or empty text has 0 tokens.
    A column that is already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    encode = tokenizer(definition).encode_batch
    words = frequent_words(docs, text, frequent)
    known = dict(zip(words, map(len, encode(words, add_special_tokens=False)), strict=True))
    shared = spark.sparkContext.broadcast((definition, known))
    keep = docs.drop(text, into)
    body = free_name(keep, "_text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules, table = shared.value
        if (key := hash((rules, len(table), next(iter(table), "")))) not in _CACHES:
            encode = tokenizer(rules).encode_batch
            _CACHES.clear()
            _CACHES[key] = WordCache(lambda new: map(len, encode(new, add_special_tokens=False)), table)
        lengths = _CACHES[key]
        for pdf in batches:
            texts, counts = pdf[body].fillna("").tolist(), []
            group = np.cumsum([len(x) for x in texts], dtype="int64") // TOGETHER
            for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                words = [space_led_words(texts[i]) if texts[i] else [] for i in some]
                distinct, order = distinct_words(pa.array(chain.from_iterable(words), pa.string()))
                sizes = np.array(lengths(distinct), "int64")[order]
                counts.append(sums_between(sizes, np.cumsum([len(w) for w in words], dtype="int64")))
            yield pdf.drop(columns=body).assign(**{into: np.concatenate(counts)})

    schema = T.StructType([*keep.schema.fields, T.StructField(into, T.LongType())])
    return docs.select(*keep.columns, F.col(text).alias(body)).mapInPandas(count, schema)
