"""Removal of long passages that repeat anywhere in a corpus, by prefix-partitioned suffix trees.

Every word position starts a suffix. Suffixes are dealt into groups by their first word, by
their first two where one word is too frequent for a group, and by their first four where
two are; a count over the whole corpus decides, and rare prefixes share a group. The
suffixes of a group form the subtree below its prefixes. Only nodes at least ``window``
words deep matter: suffixes meet in such a node exactly when their first ``window`` words
agree, so each travels as the fingerprint of those words and sorting a group finds its deep
nodes. Every suffix below a node with two or more leaves repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm import blocks as B
from shiftpanel.llm.words import Words, ranges, runs, words

#: Suffixes in a group, and prefix lengths to choose from.
GROUP_SUFFIXES = 1_000_000
PREFIX_WORDS = (1, 2, 4)
#: Counters per prefix length; the plan that tasks get has this fixed size.
SLOTS = 1 << 14

RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _starts(found: Words, window: int) -> np.ndarray:
    """Every word with at least ``window`` words from it to the end of its text."""
    return ranges(found.first[:-1], np.maximum(np.diff(found.first) - window + 1, 0))


def _slots(found: Words, starts: np.ndarray) -> list[np.ndarray]:
    return [(runs(found.hash, k)[starts] >> np.uint64(40)).astype(np.int64) % SLOTS for k in PREFIX_WORDS]


def _plan(blocks: DataFrame, window: int, group_suffixes: int) -> np.ndarray:
    """The group of every slot by prefix length; -1 where the prefix must be longer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIX_WORDS), SLOTS), np.int64)
        for batch in batches:
            for rows in batch.column("rows"):
                found = words(B.unpack(rows.as_buffer()).column("text"))
                starts = _starts(found, window)
                if len(starts):
                    for depth, slots in enumerate(_slots(found, starts)):
                        total[depth] += np.bincount(slots, minlength=SLOTS)
        slot = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_pydict({"slot": slot} | {f"n{d}": total[d][slot] for d in range(len(PREFIX_WORDS))})

    sums = [f"n{d}" for d in range(len(PREFIX_WORDS))]
    counts = blocks.select("rows").mapInArrow(count, "slot long, " + ", ".join(f"{c} long" for c in sums)).groupBy("slot").agg(*(F.sum(c).alias(c) for c in sums))
    sizes = np.zeros((len(PREFIX_WORDS), SLOTS), np.int64)
    for row in counts.collect():  # SLOTS rows at most
        sizes[:, row.slot] = row[1:]
    plan = np.full(sizes.shape, -1, np.int64)
    groups = 0
    for depth, size in enumerate(sizes):
        fits = size <= group_suffixes if depth < len(sizes) - 1 else np.ones(SLOTS, bool)
        filled = np.cumsum(np.where(fits, size, 0)) // group_suffixes
        plan[depth] = np.where(fits, groups + filled, -1)
        groups += int(filled[-1]) + 1
    return plan


def _suffixes(found: Words, starts: np.ndarray, window: int, plan: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints without repeats, their groups, how often each occurs here, and the order that sorts the starts by them."""
    prints = runs(found.hash, window)[starts]
    order = np.argsort(prints)
    prints = prints[order]
    heads = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
    slots = _slots(found, starts[order[heads]])
    groups = plan[0][slots[0]]
    for depth in range(1, len(slots)):
        groups = np.where(groups < 0, plan[depth][slots[depth]], groups)
    return prints[heads], groups, np.diff(np.append(heads, len(prints))), order


def without_repeats(docs: DataFrame, window: int = 35, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Every document without the words covered by a repeated window of ``window`` words.

    A window repeats if its word sequence also starts anywhere else, in the same document or
    another; the input decides, not what is left of it. Returns doc_id, n_words, n_removed
    and kept_text (kept words joined by one space). Null or empty texts have no
    words and keep the empty text; rows that repeat a doc_id are separate documents; other
    columns are ignored; an empty table gives an empty result.
    """
    blocks = B.blocks_of(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    plan = _plan(blocks, window, group_suffixes)

    def ask(rows: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        found = words(rows.column("text"))
        starts = _starts(found, window)
        if len(starts):
            prints, groups, _, _ = _suffixes(found, starts, window, plan)
            for group, keys in B.split_by(groups, prints):
                yield group, keys.tobytes()

    def deep_nodes(asked: list[bytes]) -> list[bytes]:
        keys = [np.frombuffer(k, np.uint64) for k in asked]
        leaves = np.sort(np.concatenate(keys))
        nodes = np.unique(leaves[1:][leaves[1:] == leaves[:-1]])
        if not len(nodes):
            return [np.packbits(np.zeros(len(k), bool)).tobytes() for k in keys]
        return [np.packbits(nodes[np.minimum(np.searchsorted(nodes, k), len(nodes) - 1)] == k).tobytes() for k in keys]

    def finish(rows: pa.RecordBatch, answers: dict[int, bytes]) -> pa.Table:
        found = words(rows.column("text"))
        starts = _starts(found, window)
        change = np.zeros(len(found.hash) + 1, np.int32)
        if len(starts):
            prints, groups, here, order = _suffixes(found, starts, window, plan)
            repeated = here > 1
            for group, at in B.split_by(groups, np.arange(len(prints))):
                repeated[at] |= np.unpackbits(np.frombuffer(answers[group], np.uint8), count=len(at)).astype(bool)
            hit = starts[order[np.repeat(repeated, here)]]
            np.add.at(change, hit, 1)
            np.add.at(change, hit + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts, removed = [], []
        for i, (a, b) in enumerate(zip(found.first, found.first[1:])):
            text = (rows.column("text")[i].as_py() or "").encode().split()
            here = kept[a:b]
            removed.append(len(here) - int(here.sum()))
            texts.append(b" ".join(text if not removed[-1] else [text[j] for j in np.flatnonzero(here)]))
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_words": np.diff(found.first),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    return B.resolved(blocks, B.answered(B.asked(blocks, ask), deep_nodes), finish, RESULT)
