"""Blocks of whole documents, and questions that blocks put to the rest of the corpus.

Counting every word run of a corpus as a row of its own costs far more than the counting.
Here a block (some megabytes of whole documents, one row) sends each group of keys one
packed array; a group answers every block in the order asked; the answers meet the
block's documents again by its number. A question sends blocks x groups rows: on larger
executors use larger blocks, and the rows stay few.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftpanel.llm.storage import shared_folder
from shiftpanel.llm.words import buffers

#: Bytes of text in a block, if its documents allow.
BLOCK_BYTES = 4 << 20
#: Documents in a block at most, so that block << 16 | row numbers every document.
BLOCK_ROWS = 1 << 15


def pieces(batch: pa.RecordBatch, size: int = BLOCK_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch cut between rows into parts of about ``size`` bytes of text; a longer text stands alone."""
    bounds = buffers(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = min(at + BLOCK_ROWS, max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1))
        yield batch.slice(at, to - at)
        at = to


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.RecordBatch:
    """The documents of a block."""
    return pa.ipc.open_stream(packed).read_next_batch()


def blocks_of(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (with a column text) as a stored table of blocks: block, documents, text_bytes, rows.

    The table is bucketed by block, so that what is found out about documents can meet
    them again without moving their texts.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            for part in pieces(batch, size):
                yield pa.RecordBatch.from_pydict(
                    {"block": [number], "documents": [part.num_rows], "text_bytes": [int(buffers(part.column("text"))[1][-1])], "rows": [_pack(part)]}
                )
                number += 1

    spark, name = docs.sparkSession, f"blocks_{uuid.uuid4().hex}"
    made = docs.mapInArrow(packed, "block long, documents long, text_bytes long, rows binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made.write.bucketBy(parts, "block").option("path", f"{shared_folder(spark)}/{name}").option("compression", "none").saveAsTable(name)
    return spark.table(name)


def corpus_bytes(blocks: DataFrame) -> int:
    """Bytes of text in all blocks."""
    return blocks.agg(F.sum("text_bytes")).first()[0] or 0


def with_rows(blocks: DataFrame, about: DataFrame, run: Callable[[pa.RecordBatch, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``run`` for every block that ``about`` has rows for (by its column block): its documents, those rows."""

    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return empty
        return run(unpack(left.column("rows")[0].as_buffer()), right)

    return blocks.select("block", "rows").groupBy("block").cogroup(about.groupBy("block")).applyInArrow(meet, schema)


def asked(blocks: DataFrame, ask: Callable[[pa.RecordBatch], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """What every block asks: ``ask`` yields (group, packed keys) for the documents of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                made = list(ask(unpack(rows.as_buffer())))
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([g for g, _ in made], pa.int64()), "block": pa.array([block] * len(made), pa.int64()), "keys": pa.array([k for _, k in made], pa.binary())}
                )

    return blocks.select("block", "rows").mapInArrow(run, "part long, block long, keys binary")


def answered(questions: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """The answers of every group: ``answer`` gets the keys of all blocks and returns as many answers.

    One more answer is about the group as a whole, and is kept for block -1.
    """

    def run(table: pa.Table) -> pa.Table:
        found = answer([k.as_buffer() for k in table.column("keys")])
        about = [table.column("block").to_pylist(), table.column("part").to_pylist()]
        if len(found) > table.num_rows:
            about = [about[0] + [-1], about[1] + about[1][:1]]
        return pa.table({"block": about[0], "part": about[1], "found": pa.array(found, pa.binary())})

    return questions.groupBy("part").applyInArrow(run, "block long, part long, found binary")


def resolved(blocks: DataFrame, answers: DataFrame, finish: Callable[[pa.RecordBatch, dict[int, bytes]], pa.Table], schema: str) -> DataFrame:
    """``finish`` for every block, with its documents and its answers by group."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = dict(zip(right.column("part").to_pylist(), (x.as_buffer() for x in right.column("found"))))
        return finish(unpack(left.column("rows")[0].as_buffer()), found)

    return blocks.select("block", "rows").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def split_by(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(group, its rows of every column), rows keeping their order."""
    if not len(groups):
        return
    order = np.argsort(groups, kind="stable")
    sorted_groups = groups[order]
    cuts = np.flatnonzero(np.diff(sorted_groups)) + 1
    for rows in np.split(order, cuts):
        yield (int(groups[rows[0]]), *(c[rows] for c in columns))
