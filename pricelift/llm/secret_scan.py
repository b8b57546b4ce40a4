"""Secrets in texts by fixed patterns and character Markov models, in built-in functions only.

The patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
What they miss is found by two models of how characters follow each other, one taught by
random strings and one by ordinary identifiers: a long run of key characters that the
first explains much better than the second is a secret.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from pricelift.llm.common import free_name

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex", "random")  # the first three are the patterns'

KEY_CHARS = "A-Za-z0-9+/_=-"
RUN = f"(?<![{KEY_CHARS}])[{KEY_CHARS}]{{16,}}+"
SPAN = "array<struct<start: int, kind: int, end: int>>"
STEP = 500


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = 400,
                     max_bytes: int = 20_000) -> DataFrame:
    """``value`` and ``secret`` of strings to learn from, made of the words of about ``rows`` documents.

    Ordinary identifiers are words, numbers and neighbouring words joined as programs and
    paths join them. Secrets are the patterns' finds, and digests of the words as base64
    and hexadecimal text. Every distinct string counts once. Texts above ``max_bytes`` teach nothing.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    chosen = docs.where(F.col(key).isNotNull() & (F.octet_length(text) <= max_bytes)
                        & (F.pmod(F.xxhash64(key), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))))
    known = chosen.select(F.explode(F.concat(
        F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), lambda v: F.when(F.length(v) >= 16, v)),
        F.regexp_extract_all(text, F.lit(f"({ACCESS}|{HEX})"), F.lit(1)))).alias("value"))
    clean = F.regexp_replace(text, f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = chosen.select(F.regexp_extract_all(clean, F.lit("[A-Za-z]{2,}|[0-9]+"), F.lit(0)).alias("w"))
    near = words.select(F.explode(F.transform("w", lambda x, i: F.struct(
        x.alias("a"), F.coalesce(F.get("w", i + 1), F.lit("")).alias("b"),
        F.coalesce(F.get("w", i + 2), F.lit("")).alias("c")))).alias("n")).select("n.*").distinct()
    words = near.select(F.col("a").alias("w")).distinct()
    digest = F.unhex(F.sha2("w", 256))
    ordinary = near.select(F.explode(F.array(
        F.col("a"), F.upper("a"), *(F.concat_ws(s, "a", "b", "c") for s in "_-/"),
        F.concat("a", F.initcap("b"), F.initcap("c")))).alias("value"))
    random = words.select(F.explode(F.array(F.base64(digest), F.sha2("w", 224), F.upper(F.sha2("w", 224)),
                                            F.upper(F.base64(digest)))).alias("value"))
    return (ordinary.distinct().withColumn("secret", F.lit(False))
            .unionByName(random.unionByName(known.where("value is not null")).distinct()
                         .withColumn("secret", F.lit(True))))


def _follows(value: Column) -> Column:
    """Numbers of all pairs of neighbouring ASCII characters, with 0 before the first and behind the last."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))
    codes = F.filter(codes, lambda c: c < 128)
    return F.transform(F.array(codes), lambda cs: F.transform(
        F.concat(F.array(F.lit(0)), cs), lambda c, i: c * 128 + F.coalesce(F.get(cs, i), F.lit(0))))[0]


def fit_models(samples: DataFrame, prior: float = 0.5) -> np.ndarray:
    """For each pair of neighbouring characters, how much likelier it is in secrets than in identifiers (log).

    ``samples`` has ``value`` and ``secret``. At most 2 x 16,384 counts reach the driver.
    A pair that no sample holds has the ratio 0, and without samples of both kinds every pair has.
    """
    counts = np.zeros((2, 128, 128))
    for r in (samples.where("value is not null").select("secret", F.explode(_follows(F.col("value"))).alias("pair"))
              .groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()):
        counts[int(r.secret)].flat[r.pair] = r.n
    if not counts.any(axis=(1, 2)).all():
        return np.zeros(128 * 128)
    used = counts.any(axis=(0, 1)).sum()
    chance = (counts + prior) / (counts.sum(axis=2, keepdims=True) + prior * used)
    return np.where(counts.any(axis=0), np.log(chance[1] / chance[0]), 0).ravel()


def randomness(value: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio of a string's character pairs: above 0, it looks random."""
    table = F.from_json(F.lit(json.dumps(ratios.round(4).tolist())), "array<double>")
    pairs = _follows(value)
    return F.transform(F.array(pairs), lambda ps: F.aggregate(
        ps, F.lit(0.0), lambda a, p: a + F.get(table, p)) / F.size(ps))[0]


def _found(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of all matches that ``keep`` accepts.

    The texts between matches tell where these lie: lengths are added up in steps of
    ``STEP`` matches, so that long lists of matches take time in proportion.
    """
    hits, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.transform(F.arrays_zip(hits.alias("hit"), between.alias("gap")), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["hit"]), F.lit(0)).alias("size"),
        (p["hit"].isNotNull() & (keep(p["hit"]) if keep else F.lit(True))).alias("kept")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(a: Column, p: Column) -> Column:
        begin = a["at"] + p["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + p["size"]).alias("end"))
        return F.struct((begin + p["size"]).alias("at"),
                        F.when(p["kept"], F.array_append(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    def join(a: Column, b: Column) -> Column:
        moved = F.transform(b["spans"], lambda s: F.struct(
            (s["start"] + a["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + a["at"]).alias("end")))
        return F.struct((a["at"] + b["at"]).alias("at"), F.array_append(a["parts"], moved).alias("parts"))

    def steps(ps: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(ps), F.lit(STEP)),
                           lambda i: F.aggregate(F.slice(ps, i, STEP), start, add))

    parts = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    spans = F.aggregate(F.transform(F.array(pieces), steps)[0], parts, join, lambda a: F.flatten(a["parts"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text", threshold: float = 1.5) -> DataFrame:
    """``docs`` without ``text`` but with ``base_spans`` and ``spans`` of every whole text.

    Spans have ``start``, ``kind`` and ``end``, in code points, ordered by start and kind.
    ``base_spans`` are the patterns' matches: a value of 6 characters or more assigned to a
    name such as password or token, an access key, 24 or more hexadecimal digits. ``spans``
    adds runs of 16 or more key characters, outside such matches, whose ``randomness``
    reaches ``threshold``. A null or empty text has none. Columns named like the results are replaced.
    """
    keep = docs.drop(text, "base_spans", "spans")
    base, more = free_name(keep, "_base"), free_name(keep, "_more")
    body = F.col(text)
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 6
    matched = F.concat(_found(body, ASSIGN, "assign", value), _found(body, ACCESS, "access"), _found(body, HEX, "hex"))
    odd = lambda hit: ~hit.rlike(f"{ASSIGN}|{ACCESS}|{HEX}") & (randomness(hit, ratios) >= threshold)
    runs = F.when(body.rlike(RUN), _found(body, f"{ASSIGN}|{RUN}", "random", odd))
    none = F.array().cast(SPAN)
    names = F.array(*map(F.lit, KINDS))
    named = lambda spans: F.transform(F.array_sort(spans), lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")))
    return (docs.select(*keep.columns, F.coalesce(matched, none).alias(base), F.coalesce(runs, none).alias(more))
            .select(*keep.columns, named(F.col(base)).alias("base_spans"),
                    named(F.concat(base, more)).alias("spans")))
