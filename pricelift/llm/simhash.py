"""SimHash near-duplicates found through an inverted index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` of their 8 positional bytes. Fingerprints are posted under
combinations of positional bytes that every such pair must share, candidates are
kept if the tally of shared bytes reaches that minimum, and the bit distance is
then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.blocks import TextBlocks
from pricelift.llm.common import free_name, store
from pricelift.llm.components import connected_components

#: Postings with more fingerprints are linked through shared one-bit neighbours, not in pairs.
LONG_POSTING = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A-Z count as a-z. With fewer words than ``shingle`` the whole sequence is the
    only shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, lengths = b" ".join(words), np.fromiter(map(len, words), "int64", len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, k = ends - lengths, min(shingle, len(words))
    digest, cut = xxhash.xxh64_intdigest, zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in cut), ">u8", len(words) - k + 1)
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1).sum(0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(docs: DataFrame, text: str = "text", shingle: int = 3, into: str = "simhash") -> DataFrame:
    """``docs`` without ``text`` but with ``into``, the fingerprint of each whole text."""
    keep = docs.drop(text, into)
    body = free_name(keep, "_text")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.drop(columns=body).assign(**{into: [fingerprint(x, shingle) for x in pdf[body]]})

    schema = T.StructType([*keep.schema.fields, T.StructField(into, T.LongType())])
    return docs.select(*keep.columns, F.col(text).alias(body)).mapInPandas(hashed, schema)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``simhash`` values within ``max_bits``.

    Every link within ``max_bits`` is a row, or its ends are connected through
    other such links: a posting with more than ``LONG_POSTING`` fingerprints is
    resolved by grouping on each member's one-bit neighbours, which any two
    fingerprints at distance 1 or 2 share, so no group is expanded into all pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    # Two changed bytes leave two of these four groups whole.
    groups = [0xFFFF << s for s in (0, 16, 32, 48)]
    masks = [a | b for a, b in combinations(groups, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = (prints.select("simhash").distinct()
              .select("simhash", F.posexplode(F.array(*(F.col("simhash").bitwiseAND(F.lit(m)) for m in masks)))
                      .alias("mask", "key")))
    sizes = posted.groupBy("mask", "key").count().where("count > 1")
    shared = store(posted.join(sizes, ["mask", "key"]), "postings")

    short = shared.where(F.col("count") <= LONG_POSTING).select("mask", "key", F.col("simhash").alias("a"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum(F.when(F.shiftrightunsigned(differ, s).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0)
                for s in range(0, 64, 8))
    pairs = (short.join(short.withColumnRenamed("a", "b"), ["mask", "key"]).where("a < b")
             .where(tally >= 8 - max_bits).where(F.bit_count(differ) <= max_bits).select("a", "b"))

    flips = [1 << s for s in range(63)] + [-(1 << 63)]
    around = (shared.where(F.col("count") > LONG_POSTING).select("simhash").distinct()
              .select("simhash", F.explode(F.array(F.col("simhash"), *(
                  F.col("simhash").bitwiseXOR(F.lit(f)) for f in flips))).alias("hub")))
    if max_bits == 1:  # two neighbours may be two bits apart: link each only to real fingerprints
        near = (around.join(around.select("simhash").distinct().withColumnRenamed("simhash", "b"),
                            F.col("hub") == F.col("b")).select(F.col("simhash").alias("a"), "b"))
    else:
        least = around.groupBy("hub").agg(F.min("simhash").alias("b"), F.count("*").alias("n")).where("n > 1")
        near = around.join(least, "hub").select(F.col("simhash").alias("a"), "b")
    return pairs.union(near.where("a != b")).distinct()


def duplicate_groups(prints: DataFrame, key: str, max_bits: int = 2) -> DataFrame:
    """``key``, ``simhash`` and ``component_id``, the smallest key reachable over links, for every row."""
    least = prints.groupBy("simhash").agg(F.min(key).alias("first"))
    groups = connected_components(fingerprint_links(prints, max_bits))
    named = (least.join(groups, least.simhash == groups.node, "left")
             .select("simhash", "first", F.coalesce("component", "simhash").alias("component")))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = store(named.join(firsts, "component").select("simhash", "component_id"), "simhash-groups")
    return prints.join(ids, "simhash").select(key, "simhash", "component_id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``key`` reachable over links of at most
    ``max_bits`` differing bits; equal texts always meet, and texts without words
    link with one another. Rows with a null key stay and never name a component
    unless it has no other key. An empty table stays empty.
    """
    slim = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = duplicate_groups(store(simhash(slim, "_text", shingle), "simhash"), "_key", max_bits)
    return found.withColumnRenamed("_key", key)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the one with the smallest ``key`` stays.

    Rows with a null key give way to others; of rows with equal keys the first in the
    table stays. Texts do not move: groups are found from fingerprints, and blocks of
    texts are told which of their rows to keep.
    """
    places = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("block", T.LongType()),
                           T.StructField("row", T.IntegerType()), T.StructField("simhash", T.LongType())])

    def hashed(number: int, rows: pa.Table, _: list) -> pa.Table:
        prints = [fingerprint(x, shingle) for x in rows[text].to_pylist()]
        return pa.table({"id": rows[key], "block": pa.array([number] * len(prints), pa.int64()),
                         "row": pa.array(range(len(prints)), pa.int32()), "simhash": pa.array(prints, pa.int64())})

    def chosen(_: int, rows: pa.Table, answers: list) -> pa.Table:
        return rows.take(pa.array(sorted(a["row"] for a in answers), pa.int32()))

    with TextBlocks(docs, text) as blocks:
        prints = store(blocks.map(hashed, places), "simhash").select("simhash", F.struct(
            F.col("id").isNull().alias("last"), "id", "block", "row").alias("place"))
        groups = duplicate_groups(prints, "place", max_bits)
        stay = groups.where(F.col("place") == F.col("component_id")).select("place.block", "place.row")
        return store(blocks.map(chosen, docs.schema, stay), "without-near-duplicates")
