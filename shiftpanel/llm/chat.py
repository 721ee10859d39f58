"""Chat formatting at the level of tokens.

Every turn is encoded on its own and reserved ids are put between the pieces, so no text can
ever produce one. Control strings inside a text are escaped as well, so the formatted string
can be read back too. The loss mask follows from running sums of the pieces' lengths.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"
#: Their ids, beyond any vocabulary file.
START_ID, END_ID = 1_000_000, 1_000_001

FORMATTED = "conv_id long, n_turns long, formatted string, ids array<int>, loss array<boolean>"


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def escaped(text: str) -> str:
    """``text`` with one more backslash in everything that looks like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def formatted(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Conversations as a string, token ids and a loss mask over the assistant's texts.

    ``turns`` has conv_id, turn, role and text; ``vocabulary`` is a rank file that executors
    can read. Turns go by number, then role and text; repeated ones stay. Null texts and roles
    count as empty; null conv_ids form one conversation; an empty table gives an empty
    result; other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = encoding(vocabulary)
        for batch in batches:
            heads = [vocab.encode_ordinary(escaped(r) + "\n") for r in batch.column("role").to_pylist()]
            texts = [escaped(t) for t in batch.column("text").to_pylist()]
            columns = [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(heads, pa.list_(pa.int32())), pa.array([vocab.encode_ordinary(t) for t in texts], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "role", "text", "head", "body"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for conversation in batch.column("turns"):
                rows = conversation.as_py()
                pieces = [p for r in rows for p in ([START_ID], r["head"], r["body"], [END_ID])]
                ends = np.cumsum([len(p) for p in pieces])
                change = np.zeros(int(ends[-1]) + 1, np.int8)
                for i, r in enumerate(rows):
                    if r["role"] == "assistant":
                        change[ends[4 * i + 1]] += 1
                        change[ends[4 * i + 2]] -= 1
                out[0].append(len(rows))
                out[1].append("".join(f"{START}{escaped(r['role'])}\n{r['text']}{END}" for r in rows))
                out[2].append(np.concatenate(pieces).astype(np.int32))
                out[3].append(np.cumsum(change[:-1]) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.list_(pa.int32())), pa.array(out[3], pa.list_(pa.bool_()))],
                names=["conv_id", "n_turns", "formatted", "ids", "loss"],
            )

    encoded = turns.mapInArrow(encode, "conv_id long, turn long, role string, text string, head array<int>, body array<int>")
    gathered = encoded.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "head", "body"))).alias("turns"))
    return gathered.mapInArrow(assemble, FORMATTED)


def turns_of(ids: np.ndarray, vocab: tiktoken.Encoding) -> list[tuple[str, str]]:
    """Reads (role, text) of every turn back from token ids."""
    starts, ends = np.flatnonzero(ids == START_ID), np.flatnonzero(ids == END_ID)
    pieces = [vocab.decode(ids[a + 1 : b].tolist()).split("\n", 1) for a, b in zip(starts, ends)]
    return [(unescaped(role), unescaped(text)) for role, text in pieces]


def loss_text(ids: np.ndarray, loss: np.ndarray, vocab: tiktoken.Encoding) -> str:
    """All text under the loss mask, unescaped stretch by stretch."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]])))
    return "".join(unescaped(vocab.decode(ids[a:b].tolist())) for a, b in edges.reshape(-1, 2))
