"""Exact Jaccard join of documents on word shingles, by partitioning the shingles' universe.

Two sets r and s (s the smaller) of Jaccard similarity t or more differ in at most
``(1 - t) / (1 + t) * (|r| + |s|)`` shingles. Hashing all shingles into segments therefore
leaves some segment in which they agree as soon as r fills more segments than that. The
number of segments is fitted to a band of set sizes; a set takes part in its own band and,
if a partner may be smaller than that, in the one below. A set that fills too few segments
adds another partition of the universe; sets of few shingles take part in several, so that
a partner that adds one meets them there.

What a segment holds is its signature. Popular signatures (shared passages) would join
everything with everything, so their documents are first joined with a few of the others,
again and again, as long as that connects groups. A signature stays open until all its
pairs between different groups are compared or its documents are one group. Of the open
ones, documents outside the group of a signature's first document are compared with that
whole group, whose members travel once and not for every signature. Among themselves they meet
through signatures: a set that keeps enough other signatures needs no open ones, every other set
chooses as many of its least popular open ones as a similar set cannot lack altogether. A
shared passage fills many signatures, mostly with the same first document; documents meet once
for that document, not for each signature.
Sizes and sketches rule out most of these pairs.

Candidates are verified on the whole sets. Equal sets are joined once, as a class, and pairs
already known to be connected are not verified again, so the work does not grow with the
square of a group of copies. Every link reported is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm import blocks as B
from shiftpanel.llm.components import components
from shiftpanel.llm.storage import stored
from shiftpanel.llm.words import mixed, ranges, shingle_sets, words

#: Components that may share a signature before it counts as popular.
POPULAR = 3
#: Text bytes behind a group of signatures.
GROUP_BYTES = 8 << 20
BAND = 1.6
#: Sets of up to so many shingles take part in so many partitions of the universe.
SMALL, PARTITIONS = 32, 6
#: Documents of a group that one task compares with those outside it.
CHUNK = 4096


def _bands(t: float) -> np.ndarray:
    """The smallest set size of every band, the first for sizes from 1."""
    sizes = [0, 1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, math.ceil(sizes[-1] * BAND)))
    return np.array(sizes)


def _differ(size: np.ndarray, t: float) -> np.ndarray:
    """Shingles in which a set and a similar one, not larger, differ at most."""
    return np.floor(2 * size * (1 - t) / (1 + t) + 1e-9).astype(np.int64)


def _segments(bands: np.ndarray, t: float) -> np.ndarray:
    """Segments by band: as many as its largest sets fill, with some to spare, to exceed the difference."""
    out = []
    for upper in np.append(bands[1:], bands[-1] * 2):
        size = max(1.0, (upper - 1) / t)
        need = 2 * size * (1 - t) / (1 + t) + 1
        m = max(1.0, need)
        while m * -math.expm1(-size / m) < need + 1.5 * math.sqrt(0.06 * m) and m < 4 * need + 8:
            m *= 1.03
        out.append(math.ceil(m))
    return np.array(out)


def signatures(sets: np.ndarray, first: np.ndarray, t: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of every set: the signature, its set, and the band that it decides for.

    That is 1 for the set's own band, 2 for the one below and 0 for a partition that the set
    doesn't rely on: it leaves it too empty, or relies on an earlier one. Where the last column is 1 (or 2) often enough, a similar
    set, not larger, shares one of these signatures.
    """
    bands, size = _bands(t), np.diff(first)
    segments = _segments(bands, t)
    own = np.searchsorted(bands, size, "right") - 1
    below = np.searchsorted(bands, np.ceil(t * size - 1e-9).astype(np.int64), "right") - 1
    needed = _differ(size, t) + 1
    out: list[tuple] = []
    for which, band, rows in ((1, own, np.flatnonzero(size > 0)), (2, below, np.flatnonzero((size > 0) & (below < own)))):
        settled = np.zeros(len(size), bool)
        for seed in range(64):
            if not len(rows):
                break
            n, m = size[rows], segments[band[rows]]
            at = ranges(first[rows], n)
            tokens = mixed(sets[at] + np.uint64(seed * 2_654_435_761 + 97))
            offset = np.concatenate([[0], np.cumsum(m)])
            place = np.repeat(offset[:-1], n) + ((tokens >> np.uint64(33)) % np.repeat(m, n).astype(np.uint64)).astype(np.int64)
            total = np.zeros(offset[-1], np.uint64)
            np.add.at(total, place, tokens)
            held = np.bincount(place, minlength=offset[-1])
            owner = np.repeat(np.arange(len(rows)), m)
            tag = mixed((np.arange(offset[-1]) - offset[owner]).astype(np.uint64) * np.uint64(1 << 20) + (band[rows][owner] * 64 + seed).astype(np.uint64))
            filled = held > 0
            enough = (np.add.reduceat(filled, offset[:-1], dtype=np.int64) >= needed[rows]) | (seed == 63)
            filled = np.flatnonzero(filled)
            relied = enough & ~settled[rows]
            out.append((mixed(total[filled] ^ tag[filled]), rows[owner[filled]], which * relied[owner[filled]]))
            settled[rows[enough]] = True
            rows = rows[~settled[rows] | ((n <= SMALL) & (seed + 1 < PARTITIONS))]
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


def _sets(rows: pa.RecordBatch, index: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(words(rows.column("text").take(pa.array(index)), lower=True), k)


def _sketch(own: np.ndarray) -> bytes:
    """A bit for each of at least four places a shingle: whether an odd number of shingles fall there.

    Sets differ in at least as many shingles as their sketches in bits.
    """
    places = 1 << max(6, (4 * len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1).tobytes()


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """The same sets' sketches of ``width`` 64-bit words."""
    return np.bitwise_xor.reduce(sketches.reshape(*sketches.shape[:-1], -1, width), -2)


def _brief(sketch: bytes) -> bytes:
    """The same set's sketch at a quarter of the length: it travels with every pair, and still tells unrelated sets apart."""
    bits = np.frombuffer(sketch, np.uint64)
    return _folded(bits, max(1, len(bits) // 4)).tobytes()


def _described(blocks: DataFrame, k: int) -> DataFrame:
    """One row per document: doc (its number), doc_id, n_shingles, a 128-bit digest of its set, its sketch and a brief one."""

    def run(batches):
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("rows")):
                rows = B.unpack(packed.as_buffer())
                sets, first = shingle_sets(words(rows.column("text"), lower=True), k)
                sums = [np.zeros(len(sets) + 1, np.uint64) for _ in range(2)]
                np.cumsum(mixed(sets), out=sums[0][1:])
                np.cumsum(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1][1:])
                one, two = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
                sketches = [_sketch(sets[a:b]) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_pydict({"doc": (block << 16) + np.arange(rows.num_rows), "doc_id": rows.column("doc_id"), "n_shingles": np.diff(first), "one": one, "two": two, "sketch": pa.array(sketches, pa.binary()), "brief": pa.array(map(_brief, sketches), pa.binary())})

    return stored(blocks.select("block", "rows").mapInArrow(run, "doc long, doc_id long, n_shingles long, one long, two long, sketch binary, brief binary"), "sets")


def _pairs(sigs: np.ndarray, docs: np.ndarray, labels: np.ndarray, most: int, held: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Pairs of documents with a common signature and different labels; the rows whose signature stays open, how many hold it, and its first document.

    A signature stays open if more than ``most`` labels or eight times as many documents have
    it. Its documents are paired with the first of the first label and of the label before
    theirs: no more pairs than rows, which join what belongs together, so that the next look
    finds fewer labels. Of the first document's label, only that document is returned: others
    are compared with the whole label in the end. All other signatures are paired in full.
    ``held`` says how many documents had the signature at first.
    """
    order = np.lexsort((docs, labels, sigs))
    sigs, labels, docs_in_order = sigs[order], labels[order], docs[order]
    new = np.concatenate([[True], sigs[1:] != sigs[:-1]])
    new_label = new | np.concatenate([[True], labels[1:] != labels[:-1]])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(sigs)))
    distinct = np.add.reduceat(new_label, begin, dtype=np.int64)
    all_held = size if held is None else held[order][begin]
    few = (distinct > 1) & (distinct <= most) & (size <= 8 * most) & (size == all_held)
    linear = (distinct > 1) & ~few
    a, b = [], []
    for i in range(1, size[few].max(initial=0)):
        for j in range(i):
            at = begin[few & (size > i)]
            at = at[labels[at + i] != labels[at + j]]
            a.append(order[at + j])
            b.append(order[at + i])
    rows = np.flatnonzero(np.repeat(linear, size))
    start = np.flatnonzero(new_label)
    group, run = np.cumsum(new_label)[rows] - 1, np.repeat(begin, size)[rows]
    later = start[group] > run
    for other in (run[later], start[group[later] - 1]):
        a.append(order[other])
        b.append(order[rows[later]])
    after = start[np.minimum(group[~later] + 1, len(start) - 1)]
    a.append(order[after])
    b.append(order[rows[~later]])
    lead = np.lexsort((docs_in_order, sigs))[begin]
    follows = (labels == np.repeat(labels[lead], size)) & (docs_in_order != np.repeat(docs_in_order[lead], size))
    left = rows[~follows[rows]]
    return *_distinct(docs[np.concatenate(a)], docs[np.concatenate(b)]), order[left], np.repeat(all_held, size)[left], np.repeat(docs_in_order[lead], size)[left]


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair once, its smaller end first."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    by = np.lexsort((high, low))
    low, high = low[by], high[by]
    kept = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])[: len(low)]
    return low[kept], high[kept]


def _across(table: pa.Table, t: float, nearest: bool) -> pa.Table:
    """Pairs of a document that chose a signature and one, not larger, that holds it, with different labels.

    Sizes and sketches leave out pairs that cannot be similar. With ``nearest``, only the pair
    with the most similar sketch is returned for each document and signature.
    """
    docs, sigs, labels, sizes, chose = (table.column(c).to_numpy() for c in ("doc", "sig", "label", "n_shingles", "chose"))
    sketches = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("sketch")]
    widths = np.array([len(x) for x in sketches])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    order = np.lexsort((docs, sigs))
    for rows in np.split(order, np.flatnonzero(np.diff(sigs[order])) + 1):
        if not chose[rows].any() or (labels[rows] == labels[rows[0]]).all():
            continue
        for width in np.unique(widths[rows[chose[rows]]]):
            x = rows[chose[rows] & (widths[rows] == width)]
            for narrow in np.unique(widths[rows[(widths[rows] <= width) & (2 * widths[rows] >= width)]]):
                y = rows[widths[rows] == narrow]
                left, right = _folded(np.stack([sketches[i] for i in x]), narrow), np.stack([sketches[i] for i in y])
                step = max(1, (1 << 20) // len(y))
                for at in range(0, len(x), step):
                    size = sizes[x[at : at + step], None]
                    i, j = np.nonzero((labels[x[at : at + step], None] != labels[y]) & (sizes[y] <= size) & (sizes[y] >= t * size - 1e-9))
                    apart = np.zeros(len(i), np.int64)
                    for word in range(narrow):
                        apart += np.bitwise_count(left[at + i, word] ^ right[j, word])
                    possible = apart <= np.floor((1 - t) / (1 + t) * (sizes[x[at + i]] + sizes[y[j]]) + 1e-6)
                    i, j, apart = i[possible], j[possible], apart[possible]
                    if nearest:
                        by = np.lexsort((j, apart, i))
                        by = by[np.concatenate([[True], np.diff(i[by]) > 0])[: len(by)]]
                        i, j = i[by], j[by]
                    a.append(docs[x[at + i]])
                    b.append(docs[y[j]])
    a, b = _distinct(np.concatenate(a), np.concatenate(b))
    return pa.table({"a": a, "b": b})


def _possible(pairs: DataFrame, described: DataFrame, t: float) -> DataFrame:
    """The pairs that sizes and brief sketches don't rule out."""
    of = lambda end: described.select(F.col("doc").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("brief").alias(f"sketch_{end}"))
    allowed = F.floor(F.lit((1 - t) / (1 + t)) * (F.col("n_a") + F.col("n_b")) + 1e-6)

    def run(batches):
        for batch in batches:
            sketches = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("sketch_a", "sketch_b"))
            apart = np.array([np.bitwise_count(_folded(x, n) ^ _folded(y, n)).sum(dtype=np.int64) for x, y in zip(*sketches) for n in [min(len(x), len(y))]], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= batch.column("allowed").to_numpy()))

    sized = pairs.join(of("a"), "a").join(of("b"), "b").where(F.least("n_a", "n_b") >= F.lit(t - 1e-9) * F.greatest("n_a", "n_b"))
    return stored(sized.select("a", "b", "sketch_a", "sketch_b", allowed.alias("allowed")).mapInArrow(run, "a long, b long"), "possible")


def _verified(blocks: DataFrame, pairs: DataFrame, t: float, k: int) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of ``t`` or more."""

    def send(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        a = right.column("a").to_numpy()
        index, back = np.unique(a & 0xFFFF, return_inverse=True)
        sets, first = _sets(rows, index, k)
        packed = pa.array([sets[x:y].tobytes() for x, y in zip(first, first[1:])], pa.binary())
        b = right.column("b").to_numpy()
        return pa.table({"block": b >> 16, "a": a, "b": b, "other": packed.take(pa.array(back))})

    def compare(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        b = right.column("b").to_numpy()
        index, back = np.unique(b & 0xFFFF, return_inverse=True)
        sets, first = _sets(rows, index, k)
        linked = []
        for other, at in zip(right.column("other"), back):
            x, y = np.frombuffer(other.as_buffer(), np.uint64), sets[first[at] : first[at + 1]]
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(y) else 0
            linked.append(100 * common >= round(100 * t) * (len(x) + len(y) - common))
        return right.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sent = B.with_rows(blocks, pairs.select(F.shiftright("a", 16).alias("block"), "a", "b"), send, "block long, a long, b long, other binary")
    return stored(B.with_rows(blocks, sent, compare, "a long, b long"), "verified")


CANDIDATES = "a long, b long, sig long, held long, lead long"


def _candidates(sigs: np.ndarray, docs: np.ndarray, labels: np.ndarray, most: int, before: np.ndarray | None = None) -> pa.Table:
    """Pairs (a, b), and (a, null, signature, documents that hold it, the first of them) for open ones."""
    a, b, left, held, lead = _pairs(sigs, docs, labels, most, before)
    none = np.zeros(len(a), np.int64)
    return pa.table(
        {
            "a": np.concatenate([a, docs[left]]),
            "b": pa.array(np.concatenate([b, left]), mask=np.arange(len(a) + len(left)) >= len(a)),
            "sig": np.concatenate([none, sigs[left].view(np.int64)]),
            "held": np.concatenate([none, held]),
            "lead": np.concatenate([none, lead]),
        }
    )


def near_copies(docs: DataFrame, t: float = 0.75, k: int = 5, most: int = POPULAR) -> DataFrame:
    """The component of every document under links of Jaccard similarity ``t`` or more (in whole hundredths).

    Sets hold the k-word shingles of the lower-cased text; a text of fewer than k words has
    its whole sequence as its only shingle. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links reach. Null, empty and blank texts have no shingles and are
    their own component; rows that repeat a doc_id count as separate documents; an empty
    table gives an empty result; other columns are ignored. ``most`` labels may share a
    signature before it is popular; the result does not depend on it.
    """
    blocks = B.blocks_of(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    described = _described(blocks, k)
    key = ["n_shingles", "one", "two"]
    classes = stored(described.where("n_shingles > 0").groupBy(*key).agg(F.min("doc").alias("doc"), F.min("doc_id").alias("least_id")), "classes")
    parts = max(1, B.corpus_bytes(blocks) // GROUP_BYTES)
    labels = judged = None

    def emit(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        """Signatures of the wanted documents by group."""
        wanted = np.sort(right.column("doc").to_numpy())
        sigs, owner, _ = signatures(*_sets(rows, wanted & 0xFFFF, k), t)
        made = [(g, s.tobytes() + o.astype(np.uint16).tobytes()) for g, s, o in B.split_by((sigs % np.uint64(parts)).astype(np.int64), sigs, wanted[owner] & 0xFFFF)]
        return pa.table({"part": pa.array([g for g, _ in made], pa.int64()), "block": [int(wanted[0]) >> 16] * len(made), "keys": pa.array([x for _, x in made], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        sigs, docs = [], []
        for block, keys in zip(table.column("block").to_pylist(), (x.as_buffer() for x in table.column("keys"))):
            n = keys.size // 10
            sigs.append(np.frombuffer(keys, np.uint64, n))
            docs.append((block << 16) + np.frombuffer(keys, np.uint16, offset=8 * n).astype(np.int64))
        docs = np.concatenate(docs)
        return _candidates(np.concatenate(sigs), docs, docs, most)

    def rematch(table: pa.Table) -> pa.Table:
        sigs, docs, label, held = (table.column(c).to_numpy() for c in ("sig", "doc", "label", "held"))
        return _candidates(sigs.view(np.uint64), docs, label, 4 * most, held)

    def labelled(rows: DataFrame) -> DataFrame:
        """``rows`` with the label of their doc, by default the doc itself."""
        if labels is None:
            return rows.withColumn("label", F.col("doc"))
        return rows.join(labels.select(F.col("node").alias("doc"), "label"), "doc", "left").withColumn("label", F.coalesce("label", "doc"))

    def link(pairs: DataFrame) -> None:
        """Verifies the pairs and joins the labels that they link."""
        nonlocal labels
        new = _verified(blocks, pairs, t, k)
        if labels is None:
            labels = None if new.isEmpty() else components(new)
            return
        of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))
        known = new.join(of("a"), "a", "left").join(of("b"), "b", "left")
        between = stored(known.select(F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")).where("a <> b"), "between")
        if not between.isEmpty():
            joined = components(between)
            moved = labels.join(joined.select(F.col("node").alias("label"), F.col("label").alias("to")), "label", "left")
            fresh = joined.join(labels.select("node"), "node", "left_anti")
            labels = stored(moved.select("node", F.coalesce("to", "label").alias("label")).union(fresh.select("node", "label")), "labels")

    def looked(found: DataFrame) -> DataFrame:
        """Links the pairs found, but for those of earlier looks; returns the open signatures."""
        nonlocal judged
        found = stored(found, "candidates")
        pairs = found.where("b is not null").select("a", "b").distinct()
        link(_possible(pairs if judged is None else pairs.join(judged, ["a", "b"], "left_anti"), described, t))
        judged = pairs if judged is None else judged.union(pairs)
        return found.where("b is null").select(F.col("a").alias("doc"), "sig", "held", "lead")

    def seat(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        """The first documents of each document's open signatures, and whether it chose one of these.

        It chooses those of which a similar set, not larger, has one if it has none of the others.
        """
        holder, lead = right.column("doc").to_numpy(), right.column("lead").to_numpy()
        docs = np.unique(holder)
        sets, first = _sets(rows, docs & 0xFFFF, k)
        sigs, owner, band = signatures(sets, first, t)
        common, at = np.unique(right.column("sig").to_numpy().view(np.uint64), return_index=True)
        place = np.minimum(np.searchsorted(common, sigs), len(common) - 1)
        held = np.where(common[place] == sigs, right.column("held").to_numpy()[at][place], 0)
        chosen = []
        for b in (1, 2):
            own = np.flatnonzero(band == b)
            own = own[np.lexsort((sigs[own], held[own], owner[own]))]
            rank = np.arange(len(own)) - np.searchsorted(owner[own], owner[own])
            chosen.append(own[(rank <= _differ(np.diff(first), t)[owner[own]]) & (held[own] > 0)])
        chosen = np.concatenate(chosen)
        doc, lead = np.concatenate([docs[owner[chosen]], holder]), np.concatenate([lead[at][place[chosen]], lead])
        order = np.lexsort((np.arange(len(doc)), lead, doc))
        once = order[np.concatenate([[True], (np.diff(doc[order]) != 0) | (np.diff(lead[order]) != 0)])]
        return pa.table({"doc": doc[once], "lead": lead[once], "chose": once < len(chosen)})

    sent = B.with_rows(blocks, classes.select("doc", F.shiftright("doc", 16).alias("block")), emit, "part long, block long, keys binary")
    left = looked(sent.groupBy("part").applyInArrow(match, CANDIDATES))
    before = None
    while labels is not before and not left.isEmpty():  # as long as new links join labels
        before = labels
        again = labelled(left.drop("lead")).withColumn("part", F.pmod("sig", F.lit(parts)))
        left = looked(again.groupBy("part").applyInArrow(rematch, CANDIDATES))

    def places() -> DataFrame:
        """Where the holders of open signatures meet documents outside their group: doc, sig (the place), whether it chose to, its size and sketch."""
        seats = stored(B.with_rows(blocks, left.withColumn("block", F.shiftright("doc", 16)), seat, "doc long, lead long, chose boolean"), "seats")
        # A lead without links is a group of one: it meets the others as they do each other.
        groups = labels.select(F.col("node").alias("lead"), F.col("label").alias("main")) if labels is not None else seats.select("lead", F.lit(None).cast("long").alias("main")).distinct()
        outside = stored(labelled(seats).join(groups, "lead", "left").where("main is null or label <> main").select("doc", "lead", "chose", "main"), "outside")
        holders = outside.join(outside.where("chose").select("lead").distinct(), "lead", "left_semi").select("doc", F.xxhash64("lead").alias("sig"), "chose")

        asks = outside.where("main is not null").select("doc", "main").distinct()
        asked = asks.select("main").distinct()
        group = labelled(classes.select("doc")).join(asked, F.col("label") == F.col("main"), "left_semi")
        chunks = group.groupBy(F.col("label").alias("main")).agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
        place = lambda chunk: F.xxhash64("main", chunk).alias("sig")
        asking = asks.join(chunks, "main").select("doc", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
        there = group.withColumnRenamed("label", "main").join(chunks, "main").select("doc", place(F.pmod(F.xxhash64("doc"), "chunks")))
        meeting = asking.select("doc", place(F.col("chunk"))).union(there).withColumn("chose", F.lit(True))
        return stored(holders.union(meeting).join(described.select("doc", "n_shingles", "sketch"), "doc"), "places")

    def across(nearest: bool) -> DataFrame:
        """Pairs of documents of different groups that meet."""
        whole = labelled(met).withColumn("part", F.pmod("sig", F.lit(parts)))
        return stored(whole.groupBy("part").applyInArrow(lambda table: _across(table, t, nearest), "a long, b long"), "across").distinct()

    if not left.isEmpty():
        met, before = places(), None
        while labels is not before:
            before = labels
            link(across(True))
        link(across(False))
    members = described.join(classes.select(*key, F.col("doc").alias("class"), "least_id"), key, "left")
    if labels is None:
        return members.select("doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))
    known = labels.withColumnRenamed("node", "doc")
    least = classes.join(known, "doc").groupBy("label").agg(F.min("least_id").alias("component_id"))
    reached = known.join(least, "label").select(F.col("doc").alias("class"), "component_id")
    return members.join(reached, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "least_id", "doc_id").alias("component_id"))
