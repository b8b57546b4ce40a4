"""Vector bin packing of training examples into sequences of fixed length.

A sequence has three limits: tokens, segments and loss-bearing tokens. An open
sequence always takes the example whose needs have the largest dot product with
what the sequence has left, until none fits. Examples are dealt evenly into
groups of bounded size that are packed independently, so work is spread over the
cluster and only the last sequences of a group can stay half empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import free_memory, free_name, store
from pricelift.llm.word_tokens import WordIds

#: Texts of about so many bytes are looked up together.
TOGETHER = 16_000_000

_CACHES: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, definition: str, end_id: int = 1, text: str = "text",
                 full: int = 2048, part: int = 1024) -> DataFrame:
    """The token ids of each text, followed by ``end_id``, cut into pieces.

    ``definition`` is the JSON text of a lower-casing tokenizer with word ends, see ``WordIds``.
    Returns ``docs`` without ``text`` and with ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers) and ``doc_tokens``; columns with
    these names are replaced. A document gives pieces of ``full`` ids and a rest,
    and a rest longer than ``part`` is cut there, as short pieces pack tightly. A
    null or empty text gives one piece that holds ``end_id`` alone.
    """
    added = {"start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType(), "doc_tokens": T.LongType()}
    keep = docs.drop(text, *added)
    body = free_name(keep, "_text")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end, names = np.array([end_id], "<u4").tobytes(), keep.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = shared.value
        if (key := hash(rules)) not in _CACHES:
            _CACHES[key] = WordIds(rules)
        for batch in batches:
            rows, pieces = [], []
            texts = pc.fill_null(batch.column(body), "")
            group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="int64") // TOGETHER
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
            for first, last in zip(bounds, bounds[1:], strict=False):
                for at, ids in enumerate(_CACHES[key](texts.slice(first, last - first)), first):
                    ids += end
                    n = len(ids) // 4
                    cuts = [*range(0, n, full), n]
                    if n - cuts[-2] > part and n - cuts[-2] < full:
                        cuts.insert(-1, cuts[-2] + part)
                    for a, b in zip(cuts, cuts[1:], strict=False):
                        rows.append(at)
                        pieces.append((a, b - a, zlib.crc32(ids[4 * a:4 * b]), n))
            kept = batch.select(names).take(pa.array(rows, pa.int64()))
            numbers = np.array(pieces, "int64").reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, numbers)], [*names, *added])
        free_memory()

    schema = T.StructType([*keep.schema.fields, *(T.StructField(c, t) for c, t in added.items())])
    return docs.select(*keep.columns, F.col(text).cast("string").alias(body)).mapInArrow(cut, schema)


def pack(examples: DataFrame, tokens: str = "length", loss_tokens: str | None = None,
         max_tokens: int = 2048, max_segments: int | None = None, max_loss_tokens: int | None = None,
         group: int = 4096) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset``, the tokens before it there.

    No sequence passes any of the three limits; ``loss_tokens`` names the column with
    each example's loss-bearing tokens (all of its tokens where None). Without a limit of
    their own, neither segments nor loss-bearing tokens close a sequence before its tokens do. A null size
    counts as 0. An example that no empty sequence could hold is an error: cut it
    first. Columns named ``sequence_id`` and ``offset`` are replaced. ``examples``
    are stored once, so keep them narrow.
    """
    examples = store(examples.drop("sequence_id", "offset", "_group"), "pack-examples")
    limits = np.array([max_tokens, max_segments or max_tokens, max_loss_tokens or max_tokens], "float64")
    n_groups = max(1, -(-examples.count() // group))
    schema = T.StructType([*examples.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def fill(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        size = pdf[tokens].fillna(0).to_numpy("int64")
        loss = pdf[loss_tokens].fillna(0).to_numpy("int64") if loss_tokens else size
        sequence, offset = pack_group(size, loss, limits)
        return pdf.drop(columns="_group").assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    # A fixed number of partitions, as small rows that take long would else share a task.
    tasks = min(n_groups, int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (examples.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(n_groups)))
            .repartition(tasks, "_group").groupBy("_group").applyInPandas(fill, schema))


def pack_group(size: np.ndarray, loss: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each example, by the dot-product rule.

    Examples with the same needs are alike, so the rule chooses among kinds.
    """
    kinds, kind_of = np.unique(np.stack([size, np.ones_like(size), loss], 1), axis=0, return_inverse=True)
    if len(kinds) and (kinds > limits).any():
        raise ValueError("an example is larger than a whole sequence")
    waiting = np.split(np.argsort(kind_of.ravel(), kind="stable"), np.cumsum(np.bincount(kind_of.ravel()))[:-1])
    waiting = [w.tolist() for w in waiting]
    needs = kinds / limits
    sequence, offset = np.zeros(len(size), "int64"), np.zeros(len(size), "int64")
    number, used, segments = 0, 0, 0
    left = np.ones(3)
    for _ in range(len(size)):
        fits = (needs <= left + 1e-12).all(axis=1)
        if not fits.any():
            number, used, segments, left = number + 1, 0, 0, np.ones(3)
            fits[:] = True
        kind = int(np.where(fits, needs @ left, -1).argmax())
        at = waiting[kind].pop()
        sequence[at], offset[at] = number, used
        used, segments = used + int(size[at]), segments + 1
        left = left - needs[kind]
        if not waiting[kind]:
            needs, waiting = np.delete(needs, kind, axis=0), waiting[:kind] + waiting[kind + 1:]
    return sequence, offset
