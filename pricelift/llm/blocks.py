"""Texts in compressed blocks that stay where they are while answers come to them.

Some operators ask the whole corpus about parts of a text. Moving the texts again for
every question would cost more than the questions, so they are stored once, in blocks
bucketed by number: later joins on ``block`` only move the answers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from pricelift.llm.common import free_memory
from pricelift.session import checkpoint_dir

BLOCK_BYTES = 1_000_000


def _packed(parts: list[pa.RecordBatch], number: int, size: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for part in parts:
            out.write_batch(part)
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
         pa.array([size], pa.int64())], ["block", "data", "size"])


class TextBlocks:
    """All columns of ``docs`` in blocks of neighbouring rows with about ``BLOCK_BYTES`` of ``text``.

    A longer text has a block of its own. Use it in a ``with`` statement: leaving it
    drops the table's name, while results must have been stored before.
    """

    def __init__(self, docs: DataFrame, text: str):
        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, held, size = TaskContext.get().partitionId() << 32, [], 0
            for batch in batches:
                start = 0
                for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist(), 1):
                    size += n
                    if size >= BLOCK_BYTES:
                        yield _packed([*held, batch.slice(start, i - start)], number, size)
                        number, held, size, start = number + 1, [], 0, i
                if start < batch.num_rows:
                    held.append(batch.slice(start))
            if held:
                yield _packed(held, number, size)
            free_memory()

        self.spark, self.name = docs.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
        path = f"{checkpoint_dir(self.spark)}/pricelift-llm/{self.name}"
        (docs.mapInArrow(gather, "block long, data binary, size long").write.format("parquet").option("path", path)
         .bucketBy(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(self.name))
        self.table = self.spark.table(self.name)
        self.bytes = self.table.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    def __enter__(self) -> TextBlocks:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def map(self, f: Callable[[int, pa.Table, list[dict]], pd.DataFrame | pa.Table], schema: T.StructType | str,
            answers: DataFrame | None = None) -> DataFrame:
        """``f`` of each block's number, rows and its rows of ``answers`` (as dicts)."""
        asked = answers is not None

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    rows = pa.ipc.open_stream(batch.column("data")[i].as_buffer()).read_all()
                    told = batch.column("answers")[i].as_py() if asked else None
                    out = f(batch.column("block")[i].as_py(), rows, told or [])
                    yield from (out if isinstance(out, pa.Table) else pa.Table.from_pandas(
                        out, preserve_index=False)).combine_chunks().to_batches()
                    del rows, told, out
            free_memory()

        blocks = self.table.select("block", "data")
        if asked:
            told = answers.groupBy("block").agg(F.collect_list(F.struct(
                *(c for c in answers.columns if c != "block"))).alias("answers"))
            blocks = blocks.join(told.hint("shuffle_merge"), "block", "left")
        return blocks.mapInArrow(each, schema)
