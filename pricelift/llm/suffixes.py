"""Removal of passages that an earlier document holds, by matching text suffixes.

A byte goes if it lies in a ``WIDTH``-byte string that also starts in a document with
a smaller key. Suffixes are compared in two parts. A cover sample of positions is
ranked first: every ``WIDTH``-byte string contains its sampled ``CORE``-byte string at
the same offset wherever it occurs, so suffixes with unlike samples need no further
look. Only suffixes that tie on a sample shared by several documents are resolved,
one bucket of the hash range at a time, first whole runs of them and then singly.

Texts are held in compressed blocks of bounded size. Blocks send sorted lists of
hashes and receive one bit for each, so memory is bounded by a block or a bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.blocks import TextBlocks
from pricelift.llm.common import free_memory, store

WIDTH = 50
CORE = 34
BUCKET_HASHES = 4_000_000
LAST = np.iinfo("int64").max
SENT = "block long, bucket int, n int, hashes binary, extra binary"
MEASURES = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept_sha256": T.StringType()}

_MIX = np.random.default_rng(2).integers(0, 2 ** 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _join(a: np.ndarray, b: np.ndarray, shift: int, length: int) -> np.ndarray:
    """Hashes of strings made of ``a``'s and, ``shift`` bytes on, ``b``'s of ``length`` bytes."""
    n = len(b) - shift
    return a[:n] * np.uint64(pow(_BASE, length, 1 << 64)) + b[shift:shift + n]


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def suffix_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start of ``WIDTH`` bytes: the hash of that string, and of its sampled core.

    The core is the one with the least hash among the ``CORE``-byte strings inside.
    """
    n = max(len(text) - WIDTH + 1, 0)
    whole, core = np.empty(n, "u8"), np.empty(n, "u8")
    for at in range(0, n, 1 << 16):  # pieces that stay in the processor's cache
        h1 = _MIX[text[at:at + (1 << 16) + WIDTH - 1]]
        h2 = _join(h1, h1, 1, 1)
        h4 = _join(h2, h2, 2, 2)
        h8 = _join(h4, h4, 4, 4)
        h16 = _join(h8, h8, 8, 8)
        h32 = _join(h16, h16, 16, 16)
        h34 = _join(h32, h2, 32, 2)
        h50 = _join(h34, h16, 34, 16)
        least = _scrambled(h34)
        for step in (1, 2, 4, 8):
            least = np.minimum(least[:-step], least[step:])
        least = np.minimum(least[:-1], least[1:])
        whole[at:at + len(h50)], core[at:at + len(h50)] = _scrambled(h50), least
    return whole, core


def bucket_count(hashes: int) -> int:
    """Into how many buckets ``hashes`` go, so that none has more than about ``BUCKET_HASHES``.

    A block sends a row per bucket, so the number only changes in large steps."""
    buckets = 256
    while buckets * BUCKET_HASHES < hashes:
        buckets *= 8
    return buckets


def pack_numbers(a: np.ndarray) -> bytes:
    """Sorted or small numbers, compressed by byte planes."""
    return pa.compress(np.ascontiguousarray(a.astype("u8").view("u1").reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack_numbers(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), "u1")
    return np.ascontiguousarray(planes.reshape(8, n).T).view("u8").ravel()


class Keys:
    """Distinct hashes of a block, with the smallest document key that has each."""

    def __init__(self, hashes: np.ndarray, owner: np.ndarray):
        self.owner = owner  # ascending, so the first place of a hash has its smallest owner
        self.hashes, first, self.place = np.unique(hashes, return_index=True, return_inverse=True)
        self.least = owner[first]

    def earlier(self, bits: np.ndarray) -> np.ndarray:
        """Whether each hash also occurs in a smaller document; ``bits``: in another block's."""
        return bits[self.place] | (self.owner > self.least[self.place])

    def several(self) -> np.ndarray:
        """Whether a distinct hash occurs in more than one document of the block."""
        return np.bincount(self.place, self.owner > self.least[self.place], len(self.hashes)) > 0


class Block:
    """The texts of a block in key order, and its suffixes of at least ``WIDTH`` bytes."""

    def __init__(self, table: pa.Table, text: str, key: str, sample_bits: int):
        order = pc.fill_null(table[key].cast(pa.int64()), LAST).to_numpy()
        rows = np.argsort(order, kind="stable")
        self.table, self.order = table.take(rows), order[rows]
        texts = [b"" if x is None else x for x in self.table[text].cast(pa.binary()).to_pylist()]
        self.texts = texts
        self.lengths = np.fromiter(map(len, texts), "int64", len(texts))
        self.ends = np.cumsum(self.lengths)
        self.bytes = np.frombuffer(b"".join(texts), "u1")
        whole, core = suffix_hashes(self.bytes)
        doc = np.repeat(np.arange(len(texts), dtype="int32"), self.lengths)[:len(whole)]
        at = np.flatnonzero(np.arange(WIDTH, WIDTH + len(whole)) <= self.ends[doc]) if len(whole) else np.zeros(0, int)
        self.at, self.whole, self.doc = at, whole[at], doc[at]
        core = core[at]
        # Runs of neighbouring suffixes with one core, at most 32 long: their first and last
        # strings overlap and so determine the whole run.
        new = np.ones(len(at), bool)
        new[1:] = (core[1:] != core[:-1]) | (at[1:] != at[:-1] + 1) | (self.doc[1:] != self.doc[:-1])
        starts = np.flatnonzero(new)
        place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        self.starts = np.flatnonzero(place % 32 == 0)
        self.sizes = np.diff(np.append(self.starts, len(at)))
        self.samples = Keys(core[self.starts] >> np.uint64(64 - sample_bits), self.order[self.doc[self.starts]])

    def runs(self, shared: np.ndarray) -> tuple[np.ndarray, Keys]:
        """Which runs tie on a sample that several documents share, and their hashes."""
        chosen = np.flatnonzero(shared[self.samples.place])
        a, n = self.starts[chosen], self.sizes[chosen]
        h = _scrambled(self.whole[a] * np.uint64(_BASE) + self.whole[a + n - 1] + n.astype("u8"))
        return chosen, Keys(h, self.order[self.doc[a]])

    def singles(self, runs: np.ndarray) -> tuple[np.ndarray, Keys]:
        """The suffixes of some runs, and their hashes."""
        chosen = np.zeros(len(self.starts), bool)
        chosen[runs] = True
        at = np.flatnonzero(np.repeat(chosen, self.sizes))
        return at, Keys(self.whole[at], self.order[self.doc[at]])

    def without(self, starts: np.ndarray, text: str | None, names: list[str]) -> pa.Table:
        """The rows with measures, and with ``text`` if it is named, after removing ``WIDTH`` bytes at ``starts``."""
        edges = np.zeros(len(self.bytes) + 1, "int32")
        edges[starts] += 1
        edges[starts + WIDTH] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        kept, removed, spans = [], [], []
        for x, end, n in zip(self.texts, self.ends.tolist(), self.lengths.tolist(), strict=True):
            g = gone[end - n:end]
            removed.append(int(g.sum()))
            spans.append(int((g[1:] & ~g[:-1]).sum() + g[0]) if n else 0)
            kept.append(self.bytes[end - n:end][~g].tobytes() if removed[-1] else x)
        columns = {c: self.table[c] for c in self.table.column_names}
        if text:
            null = self.table[text].is_null().to_pylist()
            columns[text] = pa.array([None if no else k.decode("utf-8", "ignore") for k, no in zip(kept, null, strict=True)],
                                     pa.string())
        columns |= {"n_bytes": pa.array(self.lengths), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(
            spans, pa.int64()), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
        return pa.table({c: columns[c] for c in names})


def ask(sent: DataFrame, round_: int) -> DataFrame:
    """One bit for every hash the blocks sent, as ``block``, ``round``, ``bucket``, ``n`` and ``bits``.

    In round 1: is it in several documents? Later: is it in a smaller document? A
    bucket holds one range of the hashes and is resolved alone.
    """
    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = pdf["n"].to_numpy()
        hashes = np.concatenate([np.cumsum(unpack_numbers(d, k), dtype="u8") for d, k in zip(pdf["hashes"], n, strict=True)])
        extra = np.concatenate([unpack_numbers(d, k) for d, k in zip(pdf["extra"], n, strict=True)]).view("int64")
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(order)))
        bit = np.empty(len(order), bool)
        if round_ > 1:
            bit[order] = np.repeat(np.minimum.reduceat(extra[order], starts), sizes) < extra[order]
        else:
            bit[order] = np.repeat((sizes > 1) | (np.maximum.reduceat(extra[order], starts) > 0), sizes)
        answers = pdf[["block", "bucket", "n"]].assign(round=round_, bits=[
            np.packbits(b).tobytes() for b in np.split(bit, np.cumsum(n)[:-1])])
        if len(hashes) > BUCKET_HASHES // 4:
            del pdf, hashes, extra, order, new, starts, sizes, bit
            free_memory()
        return answers

    return sent.groupBy("bucket").applyInPandas(resolve, "block long, round int, bucket int, n int, bits binary")


def send(keys: Keys, block: int, buckets: int, bits: int, extra: np.ndarray) -> pd.DataFrame:
    """A block's hashes by bucket, as differences, which compress well."""
    cuts = np.searchsorted(keys.hashes, [np.uint64((1 << bits) * k // buckets) for k in range(1, buckets)])
    extra = extra.astype("int64")
    parts = [(k, h, e) for k, (h, e) in enumerate(zip(np.split(keys.hashes, cuts), np.split(extra, cuts), strict=True))
             if len(h)]
    return pd.DataFrame({"block": np.full(len(parts), block, "int64"), "bucket": np.array([k for k, *_ in parts], "int32"),
                         "n": np.array([len(h) for _, h, _ in parts], "int32"),
                         "hashes": [pack_numbers(np.diff(h, prepend=np.uint64(0))) for _, h, _ in parts],
                         "extra": [pack_numbers(e) for *_, e in parts]})


def received(answers: list[dict], round_: int) -> np.ndarray:
    """The bits of one round in the order of the block's sorted hashes."""
    parts = sorted((a["bucket"], a["n"], a["bits"]) for a in answers if a["round"] == round_)
    return np.concatenate([np.zeros(0, "u1"), *(np.unpackbits(np.frombuffer(b, "u1"))[:n] for _, n, b in parts)]).astype(bool)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` without ``text``, or with what is left of it, and with the removal's measures.

    ``n_bytes`` is the size of the whole text in UTF-8, ``n_removed`` and ``n_spans``
    count removed bytes and their maximal runs, ``kept_sha256`` is the digest of the
    bytes that stay. Matches are judged on the input and never cross documents; rows
    with equal keys do not remove each other's text. ``key`` is an integer, and null
    counts as larger than all others. A null text counts as empty, and stays null in
    the output. A character that loses some of its bytes is dropped from kept text.
    Columns named like the measures are replaced.
    """
    docs = docs.drop(*MEASURES)
    schema = T.StructType([*(f for f in docs.schema if keep_text or f.name != text),
                           *(T.StructField(c, t) for c, t in MEASURES.items())])
    with TextBlocks(docs, text) as blocks:
        samples = blocks.bytes // 9 + 1  # a sample is the least of 17, so every ninth position has one
        bits, buckets = min(63, samples.bit_length() + 10), bucket_count(samples)

        def samples_of(number: int, rows: pa.Table, _: list) -> pd.DataFrame:
            keys = Block(rows, text, key, bits).samples
            return send(keys, number, buckets, bits, keys.several())

        def runs_of(number: int, rows: pa.Table, answers: list) -> pd.DataFrame:
            block = Block(rows, text, key, bits)
            _, keys = block.runs(received(answers, 1))
            return send(keys, number, buckets, 64, keys.least)

        def singles_of(number: int, rows: pa.Table, answers: list) -> pd.DataFrame:
            block = Block(rows, text, key, bits)
            runs, keys = block.runs(received(answers, 1))
            _, keys = block.singles(runs[~keys.earlier(received(answers, 2))])
            return send(keys, number, many, 64, keys.least)

        def cut(_: int, rows: pa.Table, answers: list) -> pa.Table:
            block = Block(rows, text, key, bits)
            runs, keys = block.runs(received(answers, 1))
            gone = keys.earlier(received(answers, 2))
            whole = np.zeros(len(block.starts), bool)
            whole[runs[gone]] = True
            starts = np.repeat(whole, block.sizes)
            at, keys = block.singles(runs[~gone])
            starts[at[keys.earlier(received(answers, 3))]] = True
            return block.without(block.at[starts], text if keep_text else None, schema.names)

        answers = store(ask(blocks.map(samples_of, SENT), 1), "suffix-samples")
        answers = answers.union(store(ask(blocks.map(runs_of, SENT, answers), 2), "suffix-runs"))
        # A run has up to 32 suffixes, so single ones may need more buckets.
        runs = answers.where("round = 2").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        many = bucket_count(min(32 * runs, blocks.bytes))
        answers = answers.union(store(ask(blocks.map(singles_of, SENT, answers), 3), "suffixes"))
        return store(blocks.map(cut, schema, answers), "without-repeats")
