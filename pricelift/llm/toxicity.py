"""Toxicity by multiple-instance learning.

Labels belong to documents, but the model scores sentences. A document is toxic
unless all of its sentences are clean: its score is the noisy-or
``1 - prod(1 - p_s)`` of its sentence scores. Fitting that against document labels
teaches the sentence model which sentences offend, so they can be located.

Sentences are described by their words and word beginnings. Only features that
are significantly more common in toxic documents take part; a sentence without
any has score 0, so a long clean text does not add up to a toxic one.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import free_name

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
BEGINNINGS = (3, 4, 5, 6)
# A worker remembers so many words of so many characters at most.
CACHED_WORDS, LONGEST_CACHED = 200_000, 40

OFFENDING = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                      T.StructField("score", T.DoubleType())]))
ARROW_FOUND = pa.struct({"score": pa.float64(), "offending": pa.list_(pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))})


def word_features(word: str) -> list[str]:
    """A word in lower case without outer punctuation, and its beginnings marked ``*``."""
    w = word.strip(".,;:!?\"'()[]{}*#$%&|<>").lower()
    return [w, *(w[:n] + "*" for n in BEGINNINGS if len(w) >= n)] if w else []


@dataclass
class SentenceModel:
    """Logistic sentence scores from feature weights; ``seen`` caches words by weight."""

    weights: dict[str, float]
    bias: float
    seen: dict[str, float | None] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float | None:
        """The weight of a word, or None if the model knows none of its features."""
        known = [self.weights[f] for f in word_features(word) if f in self.weights]
        return sum(known) if known else None

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of every sentence with a known feature."""
        seen, found = self.seen, False
        # Sentences end inside "fine.vile", so words do too.
        for w in set(text.replace(".", " ").replace("!", " ").replace("?", " ").split()):
            if w in seen:
                known = seen[w]
            else:
                known = self.word_weight(w)
                if len(w) <= LONGEST_CACHED:
                    if len(seen) >= CACHED_WORDS:
                        seen.clear()
                    seen[w] = known
            if known is not None:
                found = True
                break
        if not found:
            return []
        out = []
        for m in SENTENCE.finditer(text):
            known = [x for x in map(self.word_weight, set(m[0].split())) if x is not None]
            if known:
                out.append((m.start(), m.end(), float(1 / (1 + np.exp(-self.bias - sum(known))))))
        return out

    def score(self, text: str | None) -> float:
        return float(1 - np.prod([1 - p for *_, p in self.sentences(text or "")]))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic", per_class: int = 1000, max_bytes: int = 20_000) -> DataFrame:
    """At most ``per_class`` texts of each label, of up to ``max_bytes`` bytes, in hash order.

    Rows with a null label, key or text are left out; a key labelled twice is toxic
    if any of its labels says so.
    """
    one = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
           .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label")))
    by_hash = [one.where(F.col("label") == y).orderBy(F.xxhash64("_key"), "_key").limit(per_class) for y in (0, 1)]
    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .where(F.octet_length("text") <= max_bytes)
            .join(F.broadcast(by_hash[0].union(by_hash[1])), "_key").select("text", "label"))


def fit(sample: pd.DataFrame, steps: int = 150, rate: float = 0.1, ridge: float = 1e-3,
        evidence: float = 1.5, times: float = 5.0) -> SentenceModel:
    """Fit the sentence model to ``text`` and ``label`` by gradient steps on the noisy-or.

    A feature takes part if it is over ``times`` as common in toxic documents as in
    clean ones, with a log-likelihood-ratio statistic of ``evidence`` times the logarithm of the
    number of features or more, so that few pass by chance. Without both labels, or without evidence, every score is 0.
    """
    sample = sample.drop_duplicates("text")
    y = sample["label"].to_numpy("int64")
    bags = [[{f for w in set(m[0].split()) for f in word_features(w)} for m in SENTENCE.finditer(x)]
            for x in sample["text"]]
    counts = [Counter(), Counter()]
    for label, bag in zip(y, bags, strict=True):
        counts[label].update(set().union(*bag) if bag else ())
    n = np.bincount(y, minlength=2)
    if not n.all():
        return SentenceModel({}, 0.0)

    def surprise(f: str) -> float:
        a, b = counts[1][f], counts[0][f]
        if a * n[0] <= times * b * n[1]:
            return 0.0
        p, rates = (a + b) / n.sum(), ((a, n[1]), (b, n[0]))
        return 2 * sum(k * np.log(k / m / p) if k else 0 for k, m in rates) + 2 * sum(
            (m - k) * np.log((m - k) / m / (1 - p)) if m > k else 0 for k, m in rates)

    least = evidence * np.log(len(counts[1]) + 1)
    vocabulary = {f: i for i, f in enumerate(sorted(f for f in counts[1] if surprise(f) >= least))}
    rows = [(d, sorted(vocabulary[f] for f in s if f in vocabulary)) for d, bag in enumerate(bags) for s in bag]
    rows = [(d, fs) for d, fs in rows if fs]
    if not rows:
        return SentenceModel({}, 0.0)
    doc = np.array([d for d, _ in rows])
    at = np.repeat(np.arange(len(rows)), [len(fs) for _, fs in rows])
    feature = np.concatenate([fs for _, fs in rows])

    w, bias = np.zeros(len(vocabulary)), -1.0
    moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(at, w[feature], len(rows)) + bias
        p = 1 / (1 + np.exp(-z))
        total = np.bincount(doc, np.logaddexp(0, z), len(y))  # minus the log of "every sentence is clean"
        pull = np.where(y == 1, -1 / np.expm1(np.maximum(total, 1e-6)), 1.0)[doc] * p
        slope = np.append(np.bincount(feature, pull[at], len(w)) / len(y) + ridge * w,
                          pull.sum() / len(y) + ridge * (bias + 3))
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    # Features without real weight would give clean sentences the bias as their score.
    return SentenceModel({f: float(w[i]) for f, i in vocabulary.items() if w[i] > 0.5}, float(bias))


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``offending``, its sentences scored 0.5 or more.

    Every whole text is scored; a null or empty one has score 0. ``offending`` holds
    start, end (code points) and score. Columns with these names are replaced. Only texts
    go to the Python workers, and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SentenceModel(model.weights, model.bias))
    found = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("offending", OFFENDING)])

    @F.arrow_udf(found)
    def scored(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts:
            sentences = shared.value.sentences(x.as_py() or "")
            rows.append({"score": float(1 - np.prod([1 - p for *_, p in sentences])),
                         "offending": [{"start": a, "end": b, "score": p} for a, b, p in sentences if p >= 0.5]})
        return pa.array(rows, ARROW_FOUND)

    keep = docs.drop("score", "offending") if keep_text else docs.drop(text, "score", "offending")
    result = free_name(docs, "_toxicity")
    return docs.withColumn(result, scored(F.col(text))).select(*keep.columns, f"{result}.score", f"{result}.offending")
