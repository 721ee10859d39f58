"""Which tokens of one tokenizer stand where which tokens of another do, counted over a corpus.

A text, behind a space, is cut by byte offsets at which both tokenizers end a token. All
tokens of one side are linked with all of the other side within such a group. The count of
a pair of ids is the number of documents that hold it linked.

Counting: tasks align their documents and note the distinct pairs. These get a minimal
perfect hash function, so that counts are dense vectors without keys, which are summed as a
tree. A second pass aligns the documents again and looks up every link; stored keys confirm
each look-up. Pairs are dealt over cells by hash, and as many cells as fit a bound are sent
to the tasks at a time, so memory stays bounded for any number of pairs.

Neither tokenizer joins bytes across a single space before a word, so every distinct
stretch between such spaces is encoded and aligned only once in a few megabytes of text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm import perfect_hash
from shiftpanel.llm.blocks import pieces
from shiftpanel.llm.storage import stored
from shiftpanel.llm.words import buffers, mixed, ranges

#: How the byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cells that pairs are dealt over by hash.
CELLS = 256
#: Vectors that one task sums.
FAN = 64
#: Bytes of pairs and counts sent to every task at a time.
SENT_BYTES = 96 << 20
#: Stretches encoded as one text; longer texts cost more than their length.
TOGETHER = 64
#: Bytes of text that are aligned together.
PIECE_BYTES = 8 << 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
#: First bytes of characters that may be white space, besides ASCII.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]) | (np.arange(256) <= 0x20)


class Tokenizers(NamedTuple):
    """Both tokenizers, the bytes of their tokens and the lengths of these."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    a_length: np.ndarray
    b_length: np.ndarray


@functools.cache
def opened(a_path: str, b_path: str) -> Tokenizers:
    """A byte-level BPE tokenizer (lines of token and rank) and a sentencepiece model."""
    with open(a_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    a, b = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_bytes, pieces_of_b = [b""] * (max(ranks.values()) + 1), [b.id_to_piece(i) for i in range(b.get_piece_size())]
    for token, rank in ranks.items():
        a_bytes[rank] = token
    if any(re.search("[^▁]▁", p) for p in pieces_of_b):
        raise ValueError(f"{b_path} has tokens that go on behind a space")
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces_of_b]
    return Tokenizers(a, b, a_bytes, b_bytes, *(np.array([len(x) for x in size], np.int64) for size in (a_bytes, b_bytes)))


class Aligned(NamedTuple):
    """Texts as stretches, and what is known about each distinct stretch.

    Text i consists of ``stretch[first[i]]`` to ``stretch[first[i + 1]]``. Stretch s has
    ``n_a[s]``, ``n_b[s]`` tokens in ``n_groups[s]`` groups; its links are the pairs at
    ``links[link_first[s]]`` to ``links[link_first[s + 1]]``. A pair is a's id << 32 | b's id.
    ``right`` is false if its tokens don't give its bytes.
    """

    stretch: np.ndarray
    first: np.ndarray
    right: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    link_first: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray


def _stretches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts, each behind a space, cut before single spaces that words follow; where each text begins."""
    raw, bounds = buffers(texts)
    filled = np.diff(bounds) > 0
    spaced = np.insert(raw, bounds[:-1][filled], 0x20)
    begin = (bounds[:-1] + np.cumsum(filled) - filled)[filled]
    cut = np.zeros(len(spaced) + 1, bool)
    cut[1:-2] = (spaced[1:-1] == 0x20) & (spaced[:-2] != 0x20) & ~_MAYBE_SPACE[spaced[2:]]
    cut[begin] = cut[-1] = True
    at = np.flatnonzero(cut) if len(spaced) else np.zeros(1, np.int64)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(spaced))
    first = np.concatenate([np.searchsorted(at, bounds[:-1] + np.cumsum(filled) - filled), [len(at) - 1]])
    return parts.dictionary_encode(), first


def _encoded(distinct: pa.Array, both: Tokenizers) -> tuple[np.ndarray, np.ndarray, bool]:
    """The ids of all stretches by both tokenizers, and whether they give all bytes.

    Stretches behind one another keep their tokens, unless white space meets white space.
    ``distinct`` has those where it could at its end, and they are encoded one by one.
    """
    data, bounds = buffers(distinct)
    alone = _meets_space(data, bounds)
    joined = len(alone) - int(alone.sum())
    cuts = [*bounds[:joined:TOGETHER].tolist(), *bounds[joined:].tolist()]
    texts, whole = [data[x:y].tobytes().decode() for x, y in zip(cuts, cuts[1:])], data.tobytes()
    a = np.concatenate([np.zeros(0, np.int64), *(both.a.encode_to_numpy(t, disallowed_special=()) for t in texts)]).astype(np.int64)
    b = np.array([i for ids in both.b.encode([t[1:] for t in texts], num_threads=1) for i in ids], np.int64)
    given = (b"".join(map(of.__getitem__, ids.tolist())) for of, ids in ((both.a_bytes, a), (both.b_bytes, b)))
    return a, b, all(x == whole for x in given)


def _meets_space(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a stretch begins with more than one white space or ends with one."""
    if len(bounds) < 2:
        return np.zeros(0, bool)
    second = np.minimum(bounds[:-1] + 1, bounds[1:] - 1)
    return _MAYBE_SPACE[data[second]] | (data[bounds[1:] - 1] == 0x20)


def aligned(texts: pa.Array, both: Tokenizers) -> Aligned:
    """The texts' stretches and the alignment of each distinct one."""
    coded, first = _stretches(texts)
    order = np.argsort(_meets_space(*buffers(coded.dictionary)), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    distinct, right = coded.dictionary.take(pa.array(order)), np.ones(len(order), bool)
    size = np.diff(buffers(distinct)[1])
    a_ids, b_ids, whole = _encoded(distinct, both)
    if not whole:
        right = np.array([_encoded(distinct.slice(i, 1), both)[2] for i in range(len(distinct))], bool)
        a_ids, b_ids, _ = _encoded(distinct.filter(pa.array(right)), both)
    a_end, b_end = np.cumsum(both.a_length[a_ids]), np.cumsum(both.b_length[b_ids])
    ends = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
    in_a, in_b = (np.bincount(g, minlength=len(ends)) for g in (a_group, b_group))
    partners = in_b[a_group]
    links = pa.array(np.repeat(a_ids, partners) << 32 | b_ids[ranges((np.cumsum(in_b) - in_b)[a_group], partners)]).dictionary_encode()
    upto = np.cumsum(np.where(right, size, 0))
    n_a, n_b, n_groups = (np.diff(np.searchsorted(x, upto, "right"), prepend=0) for x in (a_end, b_end, ends))
    link_first = np.concatenate([[0], np.cumsum(in_a * in_b)])[np.concatenate([[0], np.cumsum(n_groups)])]
    return Aligned(rank[coded.indices.to_numpy()], first, right, n_a, n_b, n_groups, links.dictionary.to_numpy(), links.indices.to_numpy(), link_first, a_ids, b_ids, a_group, b_group)


def _of_texts(found: Aligned) -> np.ndarray:
    """Whether each text has tokens: it isn't empty and they give its bytes."""
    wrong = np.concatenate([[0], np.cumsum(~found.right[found.stretch])])
    return (np.diff(found.first) > 0) & (wrong[found.first[1:]] == wrong[found.first[:-1]])


def _text_links(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """All links of all texts that have tokens, and the text of each."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    kept = _of_texts(found)[text]
    text, stretch = text[kept], found.stretch[found.first[0] :][kept]
    n = np.diff(found.link_first)[stretch]
    return found.links[ranges(found.link_first[stretch], n)], np.repeat(text, n)


def _cell(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs.astype(np.uint64)) % np.uint64(CELLS)).astype(np.int64)


def _packed(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for every cell that has pairs."""
    cell = _cell(pairs)
    order = np.argsort(cell, kind="stable")
    cells, begin = np.unique(cell[order], return_index=True)
    rows = list(zip(np.split(pairs[order], begin[1:]), np.split(counts[order], begin[1:]))) if len(cells) else []
    return pa.RecordBatch.from_pydict(
        {"cell": cells, "pairs": pa.array([p.astype(np.int64).tobytes() for p, _ in rows], pa.binary()), "counts": pa.array([c.astype(np.int64).tobytes() for _, c in rows], pa.binary())}
    )


def _longs(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int64)


def _as_tree(rows: DataFrame, schema: str, join: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """One row for each cell: ``join`` makes one of up to about FAN rows, then of those, and so on."""
    most = rows.groupBy("cell").count().agg(F.max("count")).first()[0] or 1
    while True:
        most = -(-most // FAN)
        rows = stored(rows.groupBy("cell", F.pmod(F.xxhash64(*rows.columns), F.lit(most)).alias("branch")).applyInArrow(join, schema), "tree")
        if most == 1:
            return rows


def _functions(seen: DataFrame) -> DataFrame:
    """Every cell's distinct pairs in the order of their numbers, and the perfect hash function that gives these."""

    def distinct(table: pa.Table) -> pa.Table:
        pairs = np.unique(np.concatenate([_longs(x) for x in table.column("pairs")]))
        return pa.table({"cell": table.column("cell")[:1], "pairs": pa.array([pairs.tobytes()], pa.binary())})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for value in batch.column("pairs"):
                pairs = _longs(value)
                function = perfect_hash.built(pairs.view(np.uint64))
                in_order = np.zeros(len(pairs), np.int64)
                in_order[perfect_hash.numbers(function, pairs.view(np.uint64))] = pairs
                made.append((in_order, *function))
            columns = zip(*((x.tobytes() for x in row) for row in made)) if made else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("cell"), *(pa.array(list(c), pa.binary()) for c in columns)], names=["cell", "pairs", "sizes", "settled", "before"])

    return stored(_as_tree(seen.select("cell", "pairs"), "cell long, pairs binary", distinct).mapInArrow(hashed, "cell long, pairs binary, sizes binary, settled binary, before binary"), "functions")


def _function(row) -> perfect_hash.PerfectHash:
    return perfect_hash.PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["settled"], np.uint8), np.frombuffer(row["before"], np.int64))


def _counted(seen: DataFrame, functions: DataFrame) -> DataFrame:
    """Every cell's counts: a dense vector in the order of its pairs' numbers."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [perfect_hash.numbers(_function(row), np.frombuffer(row["seen"], np.uint64)) for row in batch.select(["seen", "sizes", "settled", "before"]).to_pylist()]
            yield batch.select(["cell", "counts", "size"]).append_column("at", pa.array([x.tobytes() for x in at], pa.binary()))

    def summed(table: pa.Table) -> pa.Table:
        total = np.zeros(table.column("size")[0].as_py(), np.int64)
        for at, counts in zip(table.column("at"), table.column("counts")):
            counts = _longs(counts)
            if at.is_valid:
                total[_longs(at)] += counts
            else:
                total += counts
        return pa.table({"cell": table.column("cell")[:1], "counts": pa.array([total.tobytes()], pa.binary()), "size": table.column("size")[:1], "at": pa.array([None], pa.binary())})

    schema = "cell long, counts binary, size long, at binary"
    met = seen.withColumnRenamed("pairs", "seen").join(functions.withColumn("size", (F.length("pairs") / 8).cast("long")).drop("pairs"), "cell")
    return functions.join(_as_tree(met.mapInArrow(numbered, schema), schema, summed).select("cell", "counts"), "cell")


def _highest(counted: DataFrame, ids: int) -> np.ndarray:
    """The highest count of any pair by a's id."""

    def by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = np.zeros(ids, np.int64)
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
                np.maximum.at(highest, _longs(pairs) >> 32, _longs(counts))
        held = np.flatnonzero(highest)
        yield pa.RecordBatch.from_pydict({"id": held, "highest": highest[held]})

    out = np.zeros(ids, np.int64)
    for row in counted.select("pairs", "counts").mapInArrow(by_id, "id long, highest long").groupBy("id").agg(F.max("highest").alias("highest")).collect():
        out[row["id"]] = row["highest"]
    return out


def _digests(found: Aligned, kept: np.ndarray) -> list[str]:
    """For every text a digest of its groups, written as a1,a2|b1;a3|b2,b3."""
    sides = []
    for ids, group in ((found.a_ids, found.a_group), (found.b_ids, found.b_group)):
        begin = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]]) if len(group) else np.zeros(1, np.int64)
        lists = pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(ids).cast(pa.string()))
        sides.append(pa.compute.binary_join(lists, ","))
    groups = pa.compute.binary_join_element_wise(*sides, "|")
    upto = np.concatenate([[0], np.cumsum(found.n_groups)]).astype(np.int32)
    written = pa.compute.binary_join(pa.ListArray.from_arrays(upto, groups), ";").to_pylist()
    out = []
    for i, ok in enumerate(kept):
        own = found.stretch[found.first[i] : found.first[i + 1]].tolist()
        out.append(hashlib.sha256(";".join([written[s] for s in own]).encode()).hexdigest() if ok else "")
    return out


def alignment_counts(docs: DataFrame, a_path: str, b_path: str, sent_bytes: int = SENT_BYTES) -> DataFrame:
    """Every document's tokens by both tokenizers, their common groups and links, and how common the links are.

    ``a_path`` is a byte-level BPE tokenizer (lines of token and rank), ``b_path`` a sentencepiece model that adds the
    space itself. Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair has the
    highest count of any pair with a's id), count_sum (of all links) and groups_sha256 (of
    a1,a2|b1;a3|b2,b3 ...). Null and empty texts, and texts that a tokenizer doesn't give back
    byte for byte, have no tokens: zeros and an empty digest. Rows that repeat a doc_id count as
    separate documents; an empty table gives an empty result; other columns are ignored. Both
    files must be readable by every task.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = opened(a_path, b_path)
        for batch in batches:
            for part in pieces(batch, PIECE_BYTES):
                found = aligned(part.column("text"), both)
                number, text = _text_links(found)
                once = pa.array(text * max(1, len(found.pairs)) + number).unique().to_numpy()
                counts = np.bincount(once % max(1, len(found.pairs)), minlength=len(found.pairs))
                yield _packed(found.pairs[counts > 0], counts[counts > 0])

    seen = stored(docs.select("text").mapInArrow(note, "cell long, pairs binary, counts binary"), "seen")
    counted = stored(_counted(seen, _functions(seen)), "counted")
    highest = docs.sparkSession.sparkContext.broadcast(_highest(counted, len(opened(a_path, b_path).a_bytes)))

    def look_up(cells) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both = opened(a_path, b_path)
            tables = {row["cell"]: (_function(row), np.frombuffer(row["pairs"], np.int64), np.frombuffer(row["counts"], np.int64)) for row in cells.value}
            for batch in batches:
                for part in pieces(batch, PIECE_BYTES):
                    found = aligned(part.column("text"), both)
                    number, text = _text_links(found)
                    held = np.bincount(number, minlength=len(found.pairs)) > 0
                    pairs = found.pairs
                    counts, cell = np.zeros(len(pairs), np.int64), np.where(held, _cell(pairs), -1)
                    for c in np.unique(cell).tolist():
                        if c in tables:
                            function, keys, values = tables[c]
                            rows = np.flatnonzero(cell == c)
                            at = perfect_hash.numbers(function, pairs[rows].view(np.uint64))
                            if (at < 0).any() or (keys[at] != pairs[rows]).any():
                                raise RuntimeError("a pair of tokens was not there in the first pass; the documents have changed")
                            counts[rows] = values[at]
                    best = (counts > 0) & (counts == highest.value[found.pairs >> 32])
                    kept = _of_texts(found)
                    total = lambda x: np.where(kept, np.diff(np.concatenate([[0], np.cumsum(x[found.stretch])])[found.first]), 0)
                    by_text = lambda x: np.bincount(text, weights=x, minlength=len(kept)).astype(np.int64)
                    now = [total(found.n_a), total(found.n_b), total(found.n_groups), np.bincount(text, minlength=len(kept)), by_text(best[number]), by_text(counts[number])]
                    earlier = [part.column(c).to_numpy() for c in ("n_best", "count_sum")]
                    now[4:] = [x + y for x, y in zip(now[4:], earlier)]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in now), pa.array(_digests(found, kept), pa.string()), part.column("text")], names=names)

        return run

    names = [c.split()[0] for c in ALIGNED.split(", ")] + ["text"]
    sizes = counted.select("cell", sum(F.length(c) for c in ("pairs", "sizes", "settled", "before", "counts")).alias("size")).orderBy("cell").collect()
    shares: list[list[int]] = [[]]
    room = sent_bytes
    for row in sizes:
        if row["size"] > room and shares[-1]:
            shares.append([])
            room = sent_bytes
        shares[-1].append(row["cell"])
        room -= row["size"]
    found = docs.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i, share in enumerate(shares):
        cells = docs.sparkSession.sparkContext.broadcast([row.asDict() for row in counted.where(F.col("cell").isin(share)).collect()])
        found = found.select("doc_id", "text", "n_best", "count_sum").mapInArrow(look_up(cells), ALIGNED + ", text string")
        if i + 1 < len(shares):
            found = stored(found, "aligned")
    return found.drop("text")
