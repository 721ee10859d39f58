"""Benchmark decontamination: short test items inside documents of any length.

Minhash signatures tell the similarity of sets, which says little about an item inside a
long document. So items are dealt by size, and for every size band the documents are read
in overlapping stretches of about that size: an item lies whole in one of them and is
similar to it. One common minimum makes a candidate; the exact share of the item's
shingles that the whole document contains decides. Items of a few shingles are too small a
part of any stretch for that; each of their shingles is looked up in the documents instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm.blocks import pieces
from shiftpanel.llm.words import ranges, shingle_sets, shingles, words

#: Minimum values in a signature.
PERMUTATIONS = 40
#: Shingles of the largest items that are looked up directly.
SHORT = 4
#: Items searched in one pass over the documents.
ITEMS = 20_000

_FACTORS = np.random.default_rng(11).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _index(items: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The items' sets, where each begins, for every band its stretch, the minima and their items; and the short items' shingles in order, with their items."""
    sets, first = shingle_sets(words(items.column("text").combine_chunks(), lower=True), k)
    size, bands = np.diff(first), []
    for band in np.unique(np.ceil(np.log2(size[size > SHORT]))):
        own = np.flatnonzero((size > SHORT) & (np.ceil(np.log2(np.maximum(size, 1))) == band))
        minima = np.array([[(sets[first[i] : first[i + 1]] * f).min() for i in own] for f in _FACTORS])
        bands.append((max(8, 2 ** int(band)), minima, own))
    short = np.flatnonzero(size <= SHORT)
    keys, owner = sets[ranges(first[short], size[short])], np.repeat(short, size[short])
    order = np.argsort(keys)
    return sets, first, bands, keys[order], owner[order]


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.75, k: int = 5) -> DataFrame:
    """(doc_id, item_id, containment) for items of which a document has that share of shingles or more.

    Shingles are of k lower-cased words; a shorter text is one shingle as a whole, so such an
    item is found only in a document that is nothing else. Null, empty and blank texts contain
    nothing and are nowhere. Repeated documents each count; an empty table on either side
    gives an empty result; other columns are ignored.
    """
    columns = lambda df, key: df.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text"))
    everything = columns(items, "item_id").withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(items.count() // ITEMS + 1)))
    passes = [_pass(columns(docs, "doc_id"), everything.where(F.col("pass") == r[0]).drop("pass").toArrow(), containment, k) for r in everything.select("pass").distinct().collect()]
    if not passes:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    found = passes[0]
    for other in passes[1:]:
        found = found.union(other)
    return found


def _pass(docs: DataFrame, items: pa.Table, containment: float, k: int) -> DataFrame:
    item_sets, item_first, bands, short, short_items = _index(items, k)
    ids = items.column("item_id").to_pylist()

    def candidates(every: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        a, b = np.searchsorted(short, every), np.searchsorted(short, every, "right")
        hits = np.flatnonzero(b > a)
        found = {(int(doc), int(i)) for s, doc in zip(hits, np.searchsorted(first, hits, "right") - 1) for i in short_items[a[s] : b[s]]}
        for stretch, minima, own in bands:
            counts = -(-np.diff(first) // stretch)
            before = np.cumsum(counts) - counts
            text = np.repeat(np.arange(len(counts)), counts)
            starts = first[text] + (np.arange(len(text)) - before[text]) * stretch
            if not len(starts):
                continue
            together = np.append(text[1:] == text[:-1], False)
            for factor, wanted in zip(_FACTORS, minima):
                least = np.minimum.reduceat(every * factor, starts)
                least[:-1] = np.where(together[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                order = np.argsort(wanted)
                a, b = np.searchsorted(wanted[order], least), np.searchsorted(wanted[order], least, "right")
                for s in np.flatnonzero(b > a):
                    found.update((int(text[s]), int(own[i])) for i in order[a[s] : b[s]])
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1 << 20):
                every, first = shingles(words(part.column("text"), lower=True), k)
                rows = []
                for doc, item in sorted(candidates(every, first)):
                    wanted = item_sets[item_first[item] : item_first[item + 1]]
                    share = float(np.isin(wanted, every[first[doc] : first[doc + 1]]).mean())
                    if share >= containment:
                        rows.append((doc, ids[item], share))
                docs_found, items_found, shares = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(pa.array(docs_found, pa.int64())), "item_id": pa.array(items_found, pa.int64()), "containment": pa.array(shares, pa.float64())})

    return docs.mapInArrow(run, "doc_id long, item_id long, containment double")
