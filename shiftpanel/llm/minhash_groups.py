"""Near-duplicate groups by banded minhash signatures, confirmed on whole shingle sets.

Each universal hash function leaves the least value that it takes over a document's
shingles. Documents meet where all minima of a band are equal: every pair at the threshold
does so in one band at least, but for about one pair in ten million. Equal sets count once.

A band's documents are not all paired. First each meets the band's smallest document only;
links found join groups. Bands whose documents are one group by then are settled. In the
others, documents outside the largest group meet everything of other groups: first their
likeliest partner is tried, so that groups grow, then every partner that remains.
Signatures and sketches rule out unlikely pairs; whole sets decide the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm import blocks as B
from shiftpanel.llm.stars import components
from shiftpanel.llm.storage import stored
from shiftpanel.llm.words import mixed, shingle_sets, words

#: Hash functions, and minima in a band.
HASHES, BAND = 200, 5
#: Places of a sketch.
PLACES = 2048
#: Shingles hashed at a time; keeps the temporary arrays in cache.
PIECE = 1 << 16
#: Documents of a band that one task compares with those outside the band's largest group.
CHUNK = 4096
#: Rows behind a task of comparisons.
GROUP_ROWS = 1 << 15

_FACTORS, _TERMS = np.random.default_rng(11).integers(1, 1 << 31, (2, HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SIGNED = "doc long, doc_id long, n_shingles long, one long, two long, mark binary, sketch binary, bands array<long>"


def minima(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of HASHES minima for every set; all ones for an empty set."""
    out = np.full((len(first) - 1, HASHES), 0xFFFFFFFF, np.uint32)
    small = (sets >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(first))
    at = 0
    while at < len(filled):
        to = max(at + 1, int(np.searchsorted(first[filled + 1], first[filled[at]] + PIECE, "right")))
        rows = filled[at:to]
        part, begin = small[first[rows[0]] : first[rows[-1] + 1]], first[rows] - first[rows[0]]
        for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            out[rows, i] = np.minimum.reduceat(part * factor + term, begin)
        at = to
    return out


def sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A bit for each of PLACES places: whether an odd number of the set's shingles fall there.

    Sets differ in at least as many shingles as their sketches in bits.
    """
    out = np.zeros((len(first) - 1, PLACES // 8), np.uint8)
    for at in range(0, len(out), 256):
        some = first[at : at + 257]
        place = (sets[some[0] : some[-1]] % np.uint64(PLACES)).astype(np.int64) + np.repeat(np.arange(len(some) - 1) * PLACES, np.diff(some))
        out[at : at + 256] = np.packbits(np.bincount(place, minlength=(len(some) - 1) * PLACES).astype(np.uint8) & 1).reshape(-1, PLACES // 8)
    return out


def _most_apart(total: np.ndarray, t: float) -> np.ndarray:
    """Bits in which the sketches of similar sets of ``total`` shingles together can differ.

    That is their largest difference or, where places fill up, what six standard deviations allow.
    """
    differ = np.floor((1 - t) / (1 + t) * total + 1e-6)
    odd = PLACES / 2 * -np.expm1(-2 * differ / PLACES)
    return np.minimum(differ, odd + 6 * np.sqrt(odd * (1 - odd / PLACES)))


def _signed(blocks: DataFrame, k: int) -> DataFrame:
    """A row for every document: its number, a digest of its set, minima cut to a byte each, its sketch and bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("rows")):
                rows = B.unpack(packed.as_buffer())
                sets, first = shingle_sets(words(rows.column("text"), lower=True), k)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(sets ^ np.uint64(seed)))]) for seed in (0, 0x5851F42D4C957F2D)]
                one, two = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
                least = minima(sets, first)
                bands = np.zeros((len(least), HASHES // BAND), np.uint64) + np.arange(HASHES // BAND, dtype=np.uint64)
                for i in range(BAND):
                    bands = mixed(bands ^ least[:, i::BAND])
                marks = mixed(least.astype(np.uint64)).astype(np.uint8)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc": (block << 16) + np.arange(rows.num_rows),
                        "doc_id": rows.column("doc_id"),
                        "n_shingles": np.diff(first),
                        "one": one,
                        "two": two,
                        "mark": pa.array([m.tobytes() for m in marks], pa.binary()),
                        "sketch": pa.array([m.tobytes() for m in sketches(sets, first)], pa.binary()),
                        "bands": pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1], bands.view(np.int64).ravel()),
                    }
                )

    return stored(blocks.select("block", "rows").mapInArrow(run, SIGNED), "signed")


def _least_equal(t: float) -> float:
    """Equal minima below which a pair of similarity ``t`` falls less than once in a million times."""
    return HASHES * t - 5 * math.sqrt(HASHES * t * (1 - t))


def _likely(pairs: DataFrame, marks: DataFrame, t: float) -> DataFrame:
    """The pairs (a, b) that set sizes and signatures don't rule out."""
    of = lambda end: marks.select(F.col("doc").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("mark").alias(f"mark_{end}"))
    sized = pairs.join(of("a"), "a").join(of("b"), "b").where(F.least("n_a", "n_b") >= F.lit(t - 1e-9) * F.greatest("n_a", "n_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_stacked(batch.column(c), HASHES) for c in ("mark_a", "mark_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= _least_equal(t)))

    return sized.select("a", "b", "mark_a", "mark_b").mapInArrow(run, "a long, b long")


def _stacked(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _verified(blocks: DataFrame, pairs: DataFrame, t: float, k: int) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of ``t`` or more.

    The set of ``a`` travels once to each block that holds some of its partners.
    """

    def send(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        a = right.column("a").to_numpy()
        index, back = np.unique(a & 0xFFFF, return_inverse=True)
        sets, first = shingle_sets(words(rows.column("text").take(pa.array(index)), lower=True), k)
        packed = pa.array([sets[x:y].tobytes() for x, y in zip(first, first[1:])], pa.binary())
        return pa.table({"block": right.column("to"), "a": a, "with": right.column("with").cast(pa.list_(pa.field("element", pa.int64()))), "other": packed.take(pa.array(back))})

    def compare(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        partners = right.column("with").combine_chunks()
        offsets, b = partners.offsets.to_numpy(), partners.values.to_numpy()
        index, back = np.unique(b & 0xFFFF, return_inverse=True)
        sets, first = shingle_sets(words(rows.column("text").take(pa.array(index)), lower=True), k)
        linked = np.zeros(len(b), bool)
        for i, other in enumerate(right.column("other")):
            x = np.frombuffer(other.as_buffer(), np.uint64)
            for j in range(offsets[i], offsets[i + 1]):
                y = sets[first[back[j]] : first[back[j] + 1]]
                common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                linked[j] = 100 * common >= round(100 * t) * (len(x) + len(y) - common)
        return pa.table({"a": np.repeat(right.column("a").to_numpy(), np.diff(offsets))[linked], "b": b[linked]})

    asked = pairs.groupBy("a", F.shiftright("b", 16).alias("to")).agg(F.collect_set("b").alias("with"))
    sent = B.with_rows(blocks, asked.withColumn("block", F.shiftright("a", 16)), send, "block long, a long, with array<long>, other binary")
    return stored(B.with_rows(blocks, sent, compare, "a long, b long"), "verified")


def _outside(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of bands that still hold several groups, in chunks.

    ``asks`` marks documents outside the band's largest group. They go to every chunk of the
    band, all others to one (``home``), so each pair to be looked at meets in one place.
    """
    named = shared.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("label", F.coalesce("label", "doc"))
    groups = named.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    open_bands = groups.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("held"), F.count(F.lit(1)).alias("groups"))
    open_bands = open_bands.where("groups > 1 and held > 2").select("band", "main", F.ceil(F.col("held") / CHUNK).alias("chunks"))
    rows = named.join(open_bands, "band").withColumn("asks", F.col("label") != F.col("main")).withColumn("home", F.pmod(F.xxhash64("doc"), "chunks"))
    places = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array("home"))
    dealt = rows.select("band", "doc", "label", "asks", "home", (F.col("doc") == F.col("pivot")).alias("met"), F.explode(places).alias("chunk"))
    return stored(dealt, "outside")


def _partners(t: float, nearest: bool) -> Callable[[pa.Table], pa.Table]:
    """Finds likely pairs of an asking document and one of another group in the same chunk of a band.

    With ``nearest``, each asking document keeps its likeliest partner only. Pairs with the
    band's first document are known already.
    """

    def look(table: pa.Table) -> pa.Table:
        band, chunk, home, docs, labels, sizes, asks, met = (table.column(c).to_numpy() for c in ("band", "chunk", "home", "doc", "label", "n_shingles", "asks", "met"))
        marks, bits = _stacked(table.column("mark"), HASHES), _stacked(table.column("sketch"), PLACES // 8).view(np.uint64)
        order = np.lexsort((docs, chunk, band))
        cuts = np.flatnonzero((np.diff(band[order]) != 0) | (np.diff(chunk[order]) != 0)) + 1
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in np.split(order, cuts):
            there = rows[(home[rows] == chunk[rows]) & ~met[rows]]
            for x in rows[asks[rows] & ~met[rows]]:
                y = there[(labels[there] != labels[x]) & (np.minimum(sizes[there], sizes[x]) >= t * np.maximum(sizes[there], sizes[x]) - 1e-9)]
                y = y[np.bitwise_count(bits[y] ^ bits[x]).sum(1, dtype=np.int64) <= _most_apart(sizes[y] + sizes[x], t)]
                equal = (marks[y] == marks[x]).sum(1)
                y, equal = y[equal >= _least_equal(t)], equal[equal >= _least_equal(t)]
                if nearest and len(y):
                    y = y[[int(np.argmax(equal))]]
                a.append(np.full(len(y), docs[x]))
                b.append(docs[y])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return look


def near_duplicates(docs: DataFrame, t: float = 0.8, k: int = 2) -> DataFrame:
    """The group of every document under links of Jaccard similarity ``t`` or more (in whole hundredths).

    Sets hold the k-word shingles of the lower-cased text; a text of fewer than k words has
    its whole sequence as its only shingle. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links reach. Null, empty and blank texts have no shingles and are
    their own group; rows that repeat a doc_id count as separate documents; a null doc_id is
    the smallest of its group only if all are null; an empty table gives an empty result;
    other columns are ignored.
    """
    blocks = B.blocks_of(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    signed, key = _signed(blocks, k), ["n_shingles", "one", "two"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc").alias("doc"), F.min("doc_id").alias("least_id")), "classes")
    marks = signed.join(classes.select("doc"), "doc", "left_semi")
    banded = marks.select("doc", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("doc").alias("pivot"), F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = stored(banded.join(met, "band").select("band", "doc", "pivot"), "shared")

    links = _verified(blocks, _likely(shared.where("doc > pivot").select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct(), marks, t), t, k)
    labels = components(links)
    for nearest in (True, False):
        rows = _outside(shared, labels)
        parts = max(1, rows.count() // GROUP_ROWS)
        dealt = rows.join(marks.select("doc", "n_shingles", "mark", "sketch"), "doc").withColumn("part", F.pmod(F.xxhash64("band", "chunk"), F.lit(parts)))
        found = dealt.groupBy("part").applyInArrow(_partners(t, nearest), "a long, b long")
        links = _verified(blocks, stored(found.distinct(), "partners"), t, k)
        labels = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(links))

    least = labels.join(classes.select(F.col("doc").alias("node"), "least_id"), "node").groupBy("label").agg(F.min("least_id").alias("component_id"))
    grouped = classes.join(labels.join(least, "label").select(F.col("node").alias("doc"), "component_id"), "doc", "left")
    found = signed.join(grouped.select(*key, F.coalesce("component_id", "least_id").alias("component_id")), key, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
