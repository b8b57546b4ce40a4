"""Near-duplicate vectors by NN-descent.

The neighbour graph starts from sliding windows over random-projection orders. Made-up
vectors, each just similar enough to a real one, take part in them: orders are added
until these are found, so pairs without other near vectors are found at every table
size, however rare they are. Each round then compares every vector's neighbours with one another. Lists
that are full of neighbours above the threshold are enlarged. Edges at or above the
threshold are kept. Vectors whose lists are full are then searched again among other
components only, until no link joins two components. A set of query vectors, compared with all vectors, audits how
many links the components cover, and more projections follow while some are missing.
Links are finally counted exactly inside each component, block by block.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from pricelift.llm.common import hash_share, store
from pricelift.llm.components import connected_components

log = logging.getLogger(__name__)

WINDOW = 256
BLOCK = 1024
PROBES = 4000
EDGE = "a long, b long, sim double"


def unit(vectors: pd.Series, kind: str) -> np.ndarray:
    """Rows of unit length in double precision."""
    m = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype("float64")
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def best_pairs(part: pd.DataFrame, kind: str, k: int, floor: float) -> pd.DataFrame:
    """Each row's ``k`` most similar rows of other components, if at least ``floor``."""
    nodes, component = part["node"].to_numpy(), part["component"].to_numpy()  # probes have negative numbers
    k = min(k, len(nodes) - 1)
    if k < 1:
        return pd.DataFrame({"a": [], "b": [], "sim": []}).astype({"a": "int64", "b": "int64"})
    sims = (m := unit(part["v"], kind)) @ m.T
    sims[component[:, None] == component] = -2
    sims[:, nodes < 0] = -2
    near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(nodes)), k)
    s = sims[rows, near.ravel()]
    ok = s >= floor
    return pd.DataFrame({"a": nodes[rows[ok]], "b": nodes[near.ravel()[ok]], "sim": s[ok]})


def seed_graph(nodes: DataFrame, kind: str, dim: int, bits: int, tables: range, k: int, floor: float) -> DataFrame:
    """Neighbours within sliding windows over random-projection orders."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            m = unit(pdf["v"], kind) if len(pdf) else np.zeros((0, dim))
            for t in tables:
                p = m @ np.random.default_rng(t).standard_normal((dim, bits + 1))
                yield pdf.assign(t=t, code=(p[:, :-1] > 0) @ (1 << np.arange(bits)), p=p[:, -1])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            while len(held) >= WINDOW:
                yield best_pairs(held[:WINDOW], kind, k, floor)
                held = held.iloc[WINDOW // 2:].reset_index(drop=True)
        if held is not None and len(held) > 1:
            yield best_pairs(held, kind, k, floor)

    spread = nodes.select("node", "component", "v").mapInPandas(
        project, "node long, component long, v binary, t int, code long, p double")
    return (spread.repartitionByRange("t", "code", "p").sortWithinPartitions("t", "code", "p")
            .select("node", "component", "v").mapInPandas(compare, EDGE))


def trim(edges: DataFrame, k: int, enlarged: int, threshold: float) -> DataFrame:
    """Both directions of the edges; each node's ``k`` best, ``enlarged`` where all are links."""
    both = edges.union(edges.select("b", "a", "sim")).groupBy("a", "b").agg(F.max("sim").alias("sim"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), F.xxhash64("a", "b")))
    return (both.withColumn("rank", rank)
            .where((F.col("rank") <= k) | (F.col("rank") <= enlarged) & (F.col("sim") >= threshold)).drop("rank"))


def refine(graph: DataFrame, nodes: DataFrame, kind: str, k: int, floor: float) -> DataFrame:
    """Neighbours of neighbours: all neighbours of a node are compared with one another."""
    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        return best_pairs(pdf, kind, k, floor)

    members = graph.select(F.col("a").alias("hub"), F.col("b").alias("node"))
    return (members.join(nodes.select("node", "component", "v"), "node").groupBy("hub").applyInPandas(local, EDGE))


def probes(nodes: DataFrame, kind: str, threshold: float, count: int) -> DataFrame:
    """Made-up vectors that each have a real one at the threshold, under negative node numbers.

    They show how many of the hardest links the projection orders find, also where a
    table has too few links of its own to tell.
    """
    chosen = (nodes.where(hash_share("node", 2 * count, nodes)).orderBy(F.xxhash64("node")).limit(count)
              .select("v").toPandas())
    x = unit(chosen["v"], kind)
    y = np.roll(x, 1, axis=0)  # towards another real vector, so probes lie where the data do
    aside = y - (x * y).sum(axis=1, keepdims=True) * x
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    ok, near = length[:, 0] > 1e-6, min(threshold + 1e-6, 1.0)
    made = near * x[ok] + np.sqrt(1 - near ** 2) * aside[ok] / length[ok]
    rows = [(-i, bytearray(v.astype(kind).tobytes()), -i) for i, v in enumerate(made, 1)]
    return store(nodes.sparkSession.createDataFrame(rows, "node long, v binary, component long"), "vector-probes")


def code_bits(rows: int) -> int:
    """Bits of a projection code that leave about 64 rows to a code."""
    return max(1, int(np.log2(max(rows, 2) / 64)))


def bridges(graph: DataFrame, groups: DataFrame, nodes: DataFrame, kind: str, dim: int, tables: range, k: int,
            threshold: float, rounds: int) -> DataFrame | None:
    """Links between components that full neighbour lists had no room for, or None.

    A link is lost only if both ends have ``k`` links or more, so just these vectors are
    searched again, each for its nearest ones in other components, however far away
    the search starts.
    """
    links = graph.where(F.col("sim") >= threshold)
    full = links.groupBy("a").count().where(F.col("count") >= k).select(F.col("a").alias("node"))
    crowded = store(nodes.select("node", "v").join(full, "node").join(groups, "node"), "crowded-vectors")
    size, components = crowded.agg(F.count("*"), F.count_distinct("component")).first()
    if components < 2:
        return None
    across = store(trim(seed_graph(crowded, kind, dim, code_bits(size), tables, k, -1), k, k, threshold), "across")
    near = None
    for _ in range(rounds):
        before, near = near, across.agg(F.coalesce(F.sum(F.col("sim") + 1), F.lit(0.0))).first()[0]
        if before is not None and near <= before * 1.001:
            break
        wider = refine(links.union(across), crowded, kind, k, -1)
        across = store(trim(across.union(wider), k, k, threshold), "across")
    found = across.where(F.col("sim") >= threshold)
    return None if found.isEmpty() else found


def audit(nodes: DataFrame, kind: str, threshold: float, queries: int) -> DataFrame:
    """All links of at most ``queries`` vectors, chosen by hash, by comparing them with every vector."""
    chosen = (nodes.where(hash_share("node", 4 * queries, nodes)).orderBy(F.xxhash64("node")).limit(queries)
              .select("node", "v").toPandas())
    shared = nodes.sparkSession.sparkContext.broadcast((chosen["node"].to_numpy(), unit(chosen["v"], kind)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, q = shared.value
        for pdf in batches:
            for at in range(0, len(pdf), 4096):
                part = pdf.iloc[at:at + 4096]
                sims = unit(part["v"], kind) @ q.T
                i, j = np.nonzero(sims >= threshold)
                a, b = part["node"].to_numpy()[i], ids[j]
                yield pd.DataFrame({"a": a, "b": b, "sim": sims[i, j]})[a != b]

    return nodes.select("node", "v").mapInPandas(compare, EDGE)


def count_links(nodes: DataFrame, groups: DataFrame, kind: str, threshold: float) -> DataFrame:
    """``node`` and ``others``: the vectors linked with it, copies included, itself not."""
    sizes = groups.groupBy("component").count()
    placed = (groups.join(sizes, "component").join(nodes.select("node", "v", "copies"), "node")
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")))

    def tally(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, x, y), g in pdf.groupby(["component", "x", "y"]):
            m, n, block = unit(g["v"], kind), g["copies"].to_numpy(), g["block"].to_numpy()
            linked = m @ m.T >= threshold
            np.fill_diagonal(linked, False)
            if x != y:
                linked &= block[:, None] != block[None, :]
            out.append(pd.DataFrame({"node": g["node"].to_numpy(), "others": linked @ n}))
        return pd.concat(out)

    bucket = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(997))).otherwise(
        F.xxhash64("component", "x", "y"))
    return (placed.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(tally, "node long, others long")
            .groupBy("node").agg(F.sum("others").alias("others")))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           threshold: float = 0.9, k: int = 8, tables: int = 16, queries: int = 500,
                           recall: float = 0.999, rounds: int = 6) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Rows link if their cosine, in double precision, is at least ``threshold``;
    ``component_id`` is the smallest key reachable over links. Vectors that are null,
    zero, or hold null or non-finite numbers, or whose length differs from the most
    common one, link with nothing. Equal vectors link with one another. An empty
    table stays empty.
    """
    x = F.col(vector)
    kind = "<f8" if isinstance(vectors.schema[vector].dataType.elementType, T.DoubleType) else "<f4"
    usable = F.coalesce(~F.exists(x, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
                        & F.exists(x, lambda e: e != 0), F.lit(False))
    lengths = vectors.where(usable).groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    dim = lengths.n if lengths else 0

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"key": pdf["key"], "v": [None if v is None else np.asarray(v, kind).tobytes()
                                                         for v in pdf["v"]]})

    rows = store(vectors.select(F.col(key).alias("key"), F.when(usable & (F.size(x) == dim), x).alias("v"))
                 .mapInPandas(packed, T.StructType([T.StructField("key", vectors.schema[key].dataType),
                                                    T.StructField("v", T.BinaryType())])), "vectors")
    nodes = store(rows.where("v is not null").groupBy("v").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()).withColumn("component", F.col("node")),
                  "vector-nodes")
    bits, floor, searches = code_bits(nodes.count()), threshold - 0.2, itertools.count(1 << 20, tables)

    truth = store(audit(nodes, kind, threshold, queries), "vector-audit") if dim else None
    graph, groups, hit = None, None, set()
    if dim:
        tests = probes(nodes, kind, threshold, PROBES)
        seeded, wanted = nodes.select(*tests.columns).union(tests), recall * tests.count()
    for start in itertools.count(0, tables) if dim else ():
        more = store(seed_graph(seeded, kind, dim, bits, range(start, start + tables), k, floor), "seeds")
        hit |= {r.a for r in more.where((F.col("a") < 0) & (F.col("sim") >= threshold)).select("a").distinct().collect()}
        more = more.where("a >= 0")
        graph = store(trim(more if graph is None else graph.union(more), k, 2 * k, threshold), "neighbours")
        log.info("%s projection orders find %s probes, %s wanted", start + tables, len(hit), wanted)
        if len(hit) < wanted:
            continue
        known = -1
        for step in range(rounds):
            # Enlarged lists always find more, so only nodes with room in their list say whether to go on.
            found = (graph.where(F.col("sim") >= threshold).groupBy("a").count().where(F.col("count") < k)
                     .agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first())
            if known >= 0 and found[0] <= known * 1.001:
                break
            known = found[0]
            wider = refine(graph, nodes, kind, 2 * k, floor)
            graph = store(trim(graph.union(wider), k, k << min(step + 2, 3), threshold), "neighbours")
        links = graph.where(F.col("sim") >= threshold).select("a", "b")
        apart = connected_components(links)
        while (more := bridges(graph, apart, nodes, kind, dim, range(at := next(searches), at + tables), k,
                               threshold, rounds)) is not None:
            links = links.union(more.select("a", "b"))
            apart = connected_components(links)
        # Links within rounding of the threshold may be none in another comparison.
        ends = (truth.where(F.col("sim") >= threshold + 1e-9).join(apart.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
                .join(apart.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left"))
        total, covered = ends.agg(F.count("*"), F.count_if(F.col("ca") == F.col("cb"))).first()
        log.info("audit: %s of %s links covered", covered, total)
        groups = apart if truth.isEmpty() else connected_components(links.union(truth.select("a", "b")))
        if covered >= recall * total:
            break
    if groups is None:
        named = nodes.select("v", F.lit(0).alias("others"), "first").limit(0)
    else:
        groups = store(groups, "vector-groups")
        nodes = nodes.drop("component")
        firsts = (groups.join(nodes, "node").groupBy("component").agg(F.min("first").alias("least")))
        named = (nodes.join(groups.join(firsts, "component"), "node", "left")
                 .join(count_links(nodes, groups, kind, threshold), "node", "left")
                 .select("v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("others"),
                         F.coalesce("least", "first").alias("first")))
    return (rows.join(named, "v", "left")
            .select(F.col("key").alias(key), F.coalesce("others", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("first", "key").alias("component_id")))
