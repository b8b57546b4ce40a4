"""Quality rules from an n-gram log-likelihood ratio, in built-in functions only.

Word and word-pair hashes fall into a fixed number of buckets. A bucket's weight is
the log of its share in trusted documents over its share in the whole corpus. A
document's score is the mean weight of its n-grams, so length does not matter, and
every document is kept or not by comparing the score with a fixed threshold.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def _hashes(words: str) -> Column:
    return F.transform(F.col(words), lambda w: F.xxhash64(w))


def _ngrams(hashes: str, buckets: int) -> Column:
    """The buckets of all words and word pairs, from the words' hashes."""
    h = F.col(hashes)
    pairs = F.transform(h, lambda x, i: F.pmod(F.xxhash64(x, F.get(h, i + 1)), F.lit(buckets)).cast("int"))
    return F.concat(F.transform(h, lambda x: F.pmod(x, F.lit(buckets)).cast("int")), pairs)


def ngram_weights(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  buckets: int = 1 << 16, max_trusted: int = 20_000, prior: float = 1.0) -> np.ndarray:
    """``buckets`` log-likelihood ratios of trusted documents against the whole corpus.

    The corpus counts cover every document. The trusted side is at most
    ``max_trusted`` of the keys in ``trusted``, in hash order. ``prior`` is added to
    each bucket's trusted count and to its expected count, so buckets with little
    evidence weigh little. Without trusted documents or words every weight is 0.
    """
    chosen = (trusted.select(F.col(key).alias("_trusted")).where("_trusted is not null").distinct()
              .orderBy(F.xxhash64("_trusted"), "_trusted").limit(max_trusted))
    counts = (docs.join(F.broadcast(chosen), F.col(key) == F.col("_trusted"), "left")
              .select(F.col("_trusted").isNotNull().alias("trusted"), _words(text).alias("_words"))
              .select("trusted", _hashes("_words").alias("_hashes"))
              .select("trusted", F.explode(_ngrams("_hashes", buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("t")))
    corpus, target = np.zeros(buckets), np.zeros(buckets)
    for r in counts.collect():  # one row per bucket
        corpus[r.bucket], target[r.bucket] = r.n, r.t
    if not target.sum():
        return np.zeros(buckets)
    expected = corpus * target.sum() / corpus.sum()
    return np.log((target + prior) / (expected + prior))


def repeated_words(hashes: str) -> Column:
    """How many words lie in an 8-word window that the text holds at least twice."""
    h = F.col(hashes)
    windows = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                          lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twins = F.transform(F.filter(
            F.transform(F.array(placed), lambda p: F.transform(p, lambda s, i: F.struct(
                s["at"].alias("at"), (F.get(p, i - 1)["h"].eqNullSafe(s["h"]) | F.get(p, i + 1)["h"].eqNullSafe(s["h"]))
                .alias("twin"))))[0], lambda s: s["twin"]), lambda s: s["at"])
        return F.aggregate(F.sort_array(twins), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                           lambda a, at: F.struct((at + WINDOW).alias("end"),
                                                  (a["n"] + at + WINDOW - F.greatest(a["end"], at)).alias("n")),
                           lambda a: a["n"])

    # Most texts repeat no window; only the others are sorted.
    return F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))[0].cast("long")


def quality_rules(docs: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = -0.12) -> DataFrame:
    """``docs`` without ``text`` but with counts, ``score`` and the verdict of every whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    describe the text; ``base_failed`` marks fewer than 20 words or more than 30 % of
    them in repeated windows; ``kept`` needs neither to fail and ``score`` to reach
    ``threshold``. A null text counts as empty: no words, score 0, not kept. Columns
    with these names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"]
    keep = docs.drop(text, *added).columns
    body = F.coalesce(F.col("_body"), F.lit(""))
    table = F.from_json(F.lit(json.dumps(weights.round(6).tolist())), "array<double>")
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = (docs.select(*keep, F.col(text).alias("_body"))
                .withColumn("_words", _words("_body"))
                .withColumn("_hashes", _hashes("_words"))
                .select(*keep, F.size("_words").cast("long").alias("n_words"),
                        (F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]"))).cast("long")
                        .alias("word_chars"),
                        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
                        .cast("long").alias("n_dup_lines"),
                        repeated_words("_hashes").alias("n_repeat_words"),
                        F.aggregate(_ngrams("_hashes", len(weights)), F.lit(0.0),
                                    lambda a, b: a + F.get(table, b)).alias("score")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("score", F.when(F.col("n_words") > 0, F.col("score") / (2 * F.col("n_words")))
                                .otherwise(0.0))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= threshold)))
