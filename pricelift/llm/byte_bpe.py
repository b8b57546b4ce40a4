"""Byte-level BPE: the distinct words of many texts are encoded together by folding ranked merges.

Texts are cut into pre-tokens ("words"). In each round every word merges its leftmost
pair of neighbours with the lowest rank, until no word has such a pair; only the two
pairs beside a merge are looked up again. Frequent words are encoded first and broadcast.
The others are encoded where they occur, so that neither texts nor words are shuffled.
Decoding concatenates the binary pieces of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from pricelift.llm.common import free_memory
from pricelift.llm.token_counts import TOGETHER, frequent_words
from pricelift.llm.word_tokens import SPACE, distinct_words, space_led_words

#: The split pattern of the rank files, with white space as Unicode defines it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
           .replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
#: Longer words, in bytes, are merged one by one: rounds over many words take as long as the longest needs.
LONG_WORD = 200
# The rank of a pair that is no piece.
NONE = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


class Merges:
    """The merges that a table of ranks allows. A piece's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {ranks[p[:i]] << 32 | ranks[p[i:]]: r for p, r in ranks.items() for i in range(1, len(p))
                 if p[:i] in ranks and p[i:] in ranks}
        self.pairs = np.array(sorted(pairs), "int64")
        self.merged = np.array([*map(pairs.get, self.pairs.tolist())], "int64")
        self.single = np.array([ranks[bytes([b])] for b in range(256)], "int64")
        pieces = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {r: p for p, r in ranks.items()}
        self.pieces = pa.array([pieces[i] for i in range(len(pieces))], pa.binary())
        self.decimals = pa.array(map(str, range(len(pieces))), pa.string())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours joined, or ``NONE``."""
        if not len(self.pairs):
            return np.full(len(left), NONE)
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each word has."""
        long = {i: self.encode_long(w) for i, w in enumerate(words) if len(w) > LONG_WORD}
        short = [b"" if i in long else w for i, w in enumerate(words)] if long else words
        ids = self.single[np.frombuffer(b"".join(short), "uint8")]
        word = np.repeat(np.arange(len(words)), [*map(len, short)])
        done = [(np.repeat(np.fromiter(long, "int64"), [*map(len, long.values())]), np.array([*chain(*long.values())], "int64"))]
        rank = np.full(len(ids), NONE)  # of each piece with the next one of its word
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            if not (open_ := lowest < NONE).all():
                done.append((word[~open_], ids[~open_]))
                ids, word, rank, lowest = ids[open_], word[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost of each word
            ids[at] = rank[at]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids, word, rank = ids[stays], word[stays], rank[stays]
            at -= np.arange(len(at))  # every word before has lost one piece
            beside = np.concatenate([at, at[at > 0] - 1])
            rank[beside] = NONE
            beside = beside[beside < len(ids) - 1]
            beside = beside[word[beside] == word[beside + 1]]
            rank[beside] = self.rank(ids[beside], ids[beside + 1])
        word, ids = map(np.concatenate, zip(*done, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode_long(self, word: bytes) -> list[int]:
        """The same merges for one word of any length, with the pairs in a heap."""
        ids = self.single[np.frombuffer(word, "uint8")]
        heap = [(r, i, i + 1) for i, r in enumerate(self.rank(ids[:-1], ids[1:]).tolist()) if r < NONE]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        known: dict[tuple[int, int], int] = {}
        current = {(i, j): r for r, i, j in heap}
        while heap:
            r, i, j = heapq.heappop(heap)
            if current.get((i, j)) != r:
                continue  # one of the two has been merged since
            for pair in ((before[i], i), (i, j), (j, after[j])):
                current.pop(pair, None)
            ids[i], ids[j], after[i] = r, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    if (pair := (ids[a], ids[b])) not in known:
                        known[pair] = int(self.rank(*(np.array([x], "int64") for x in pair))[0])
                    if known[pair] < NONE:
                        current[a, b] = known[pair]
                        heapq.heappush(heap, (known[pair], a, b))
        return [i for i in ids if i >= 0]

    def spell(self, words: pa.Array) -> pa.Table:
        """Space-led words with their ids, these as decimals joined by spaces, and the bytes that they decode to."""
        split = [*map(regex.compile(PATTERN).findall, words.to_pylist())]
        ids, sizes = self.encode([p.encode("utf-8", "replace") for p in chain.from_iterable(split)])
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, split)])]
        runs = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.table({"word": words, "ids": runs(pa.array(ids, pa.int32())),
                         "decimals": pc.binary_join(runs(self.decimals.take(pa.array(ids))), " "),
                         "bytes": pc.binary_join(runs(self.pieces.take(pa.array(ids))), b"")})


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                     frequent: int = 50_000, with_ids: bool = False) -> DataFrame:
    """``docs`` without ``text`` but with measures of its ids and of the text they decode to.

    ``n_tokens`` counts the ids, ``ids_sha256`` is the digest of their decimal forms
    joined by spaces, ``decoded_sha256`` that of the decoded bytes; ``with_ids`` adds
    the ids themselves. No special tokens are recognised. A null or empty text has no
    ids. Columns named like the results are replaced.
    """
    added = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    if with_ids:
        added["ids"] = T.ArrayType(T.IntegerType())
    docs = docs.drop(*added, "ids")
    schema = T.StructType([*(f for f in docs.schema if f.name != text), *(T.StructField(c, t) for c, t in added.items())])
    kept, names = [c for c in docs.columns if c != text], schema.names
    merges = Merges(ranks)
    shared = docs.sparkSession.sparkContext.broadcast(
        (merges, merges.spell(pa.array(frequent_words(docs, text, frequent), pa.string()))))

    def measured(texts: list[str | None]) -> dict[str, pa.Array]:
        merges, known = shared.value
        words = [space_led_words(x) if x else [] for x in texts]
        distinct, order = distinct_words(pa.array(chain.from_iterable(words), pa.string()))
        distinct = pa.array(distinct, pa.string())
        at = pc.index_in(distinct, known["word"].combine_chunks())
        new = pc.is_null(at).to_numpy(zero_copy_only=False)
        place = pc.fill_null(at, 0).to_numpy().astype("int64")
        place[new] = len(known) + np.arange(new.sum())
        spelled = pa.concat_tables([known, merges.spell(distinct.filter(pa.array(new)))]).combine_chunks().take(pa.array(place[order]))
        ends = np.cumsum([0, *map(len, words)])
        joined = lambda c, by: pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelled[c].combine_chunks()), by)
        digests = lambda c, by: pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in joined(c, by).cast(pa.binary())], pa.string())
        counts = np.append(0, np.cumsum(pc.list_value_length(spelled["ids"]).to_numpy()))[ends].astype("int64")
        out = {"n_tokens": pa.array(np.diff(counts)), "ids_sha256": digests("decimals", " "), "decoded_sha256": digests("bytes", b"")}
        if with_ids:
            out["ids"] = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pc.list_flatten(spelled["ids"]).combine_chunks())
        return out

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
            group = np.cumsum(sizes, dtype="int64") // TOGETHER
            for start, end in zip(bounds := [0, *np.flatnonzero(np.diff(group)) + 1], [*bounds[1:], len(group)], strict=True):
                some = batch.slice(start, end - start)
                columns = {c: some.column(c) for c in kept} | measured(some.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)
        free_memory()

    return docs.mapInArrow(encode, schema)
