"""Hierarchical Pitman-Yor language model over a corpus of any size.

Every word seated after a context is a customer of that context's restaurant; its tables
are customers of the parent restaurant that all contexts share, and the parent's tables
draw from a uniform distribution over the vocabulary and one unknown word. All customers of
a dish are taken out and seated again a number of times, given what the training tokens of
the whole corpus lead to expect of the rest, and the predictive probabilities are averaged
over these samples: they are linear in the numbers of tables, so the means of those are all
that has to be kept.

Words are counted first, in training texts only. Word pairs are spread evenly by their
fingerprint, whatever their context, so a frequent context burdens no task. Blocks send each
of their pairs once, with its count and the weight that a new table has by the counts of
both words; then the numbers of tables by context and by word are summed in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm import blocks as B
from shiftpanel.llm.storage import stored
from shiftpanel.llm.words import mixed, words

#: The token after the last word of a text, and the context of the first.
END = np.uint64(0x2545F4914F6CDD1D)
#: Text bytes behind a group of word pairs, and behind a group of words.
PAIR_BYTES, WORD_BYTES = 8 << 20, 64 << 20
#: Text bytes that a training token stands for when groups are sized.
TOKEN_BYTES = 6

RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Seating(NamedTuple):
    """Discounts and strengths of the contexts and of their parent; samples of the seating."""

    discount: float = 0.7
    strength: float = 1.0
    parent_discount: float = 0.5
    parent_strength: float = 10.0
    sweeps: int = 5


def expected_tables(customers: np.ndarray, discount: float, strength: float) -> np.ndarray:
    """The tables that so many customers of one restaurant are expected to fill."""
    grown = (customers + strength + (discount - 1) / 2) ** discount * math.gamma(strength + 1) / math.gamma(strength + discount)
    return np.clip((grown - strength) / discount, np.minimum(customers, 1), customers)


def _packed(*columns: np.ndarray) -> bytes:
    """The columns' length, then all of them compressed: a column's first bytes stand together, then its second ones."""
    planes = [np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes() for x in columns]
    return len(columns[0]).to_bytes(8, "little") + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpacked(data: pa.Buffer, *kinds: type) -> list[np.ndarray]:
    """The packed columns, which are of these kinds."""
    n, widths = int.from_bytes(data[:8], "little"), [np.dtype(kind).itemsize for kind in kinds]
    planes = np.frombuffer(pa.decompress(data[8:], n * sum(widths), "zstd"), np.uint8).reshape(-1, n)
    return [np.ascontiguousarray(x.T).view(kind).ravel() for x, kind in zip(np.split(planes, np.cumsum(widths)[:-1]), kinds)]


def _steps(keys: np.ndarray, parts: np.uint64) -> np.ndarray:
    """Ascending keys of one group as the first one and the steps from each to the next.

    All keys of a group leave the same remainder by ``parts``, so steps are counted in parts; they have far fewer bits than keys.
    """
    return np.concatenate([keys[:1], np.diff(keys) // parts])


def _from_steps(steps: np.ndarray, parts: np.uint64) -> np.ndarray:
    return np.cumsum(np.concatenate([steps[:1], steps[1:] * parts]))


def _asked(questions: list[pa.Buffer], parts: np.uint64, *kinds: type) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The keys that all blocks ask a group about, the other columns of their questions, and where each block's begin and end."""
    found = [_unpacked(x, np.uint64, *kinds) for x in questions]
    keys = np.concatenate([_from_steps(x[0], parts) for x in found])
    return keys, [np.concatenate(x) for x in list(zip(*found))[1:]], np.cumsum([0, *(len(x[0]) for x in found)])


def tables(customers: np.ndarray, weight: np.ndarray, discount: float, sweeps: int, seed: int) -> np.ndarray:
    """Mean number of tables over ``sweeps`` seatings of each dish's customers.

    A customer opens a table in proportion to ``weight`` and joins the others in proportion to
    their number, less the discount for each table. After the first eight, customers come in
    parties of an eighth of those seated, within which the proportions stand still.
    """
    total = np.zeros(len(customers))
    several = np.flatnonzero(customers > 1)
    rng = np.random.default_rng(seed)
    for _ in range(sweeps):
        active, left, seated, t = several, customers[several] - 1, 1, np.ones(len(several))
        while len(active):
            party = np.minimum(max(1, seated // 8), left)
            new = weight[active] / (weight[active] + seated - discount * t)
            t += rng.random(len(t)) < new if seated < 16 else rng.binomial(party, new)
            left = left - party
            seated += max(1, seated // 8)
            done = left <= 0
            total[active[done]] += t[done]
            active, left, t = active[~done], left[~done], t[~done]
    return np.where(customers > 1, total / sweeps, customers)


def _seed(keys: np.ndarray, customers: np.ndarray) -> int:
    """A seed that depends on the keys with customers only."""
    held = keys[customers > 0]
    return int(held[0] % np.uint64(1 << 31)) if len(held) else 0


class _Tokens(NamedTuple):
    """A block's tokens: distinct ones, each position's, its context's, and the distinct pairs."""

    first: np.ndarray
    train: np.ndarray
    distinct: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    sample: np.ndarray


def _tokens(rows: pa.RecordBatch) -> _Tokens:
    found = words(rows.column("text"), lower=True)
    stream = np.insert(found.hash, found.first[1:], END)
    first = found.first + np.arange(len(found.first))
    distinct, word = np.unique(stream, return_inverse=True)
    context = np.concatenate([word[-1:], word[:-1]])  # every text ends with END, so the last token stands before the first text
    order = np.argsort(keys := mixed(distinct[context] * np.uint64(0x9E3779B97F4A7C15) + stream))
    heads = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    pair = np.empty(len(keys), np.int64)
    pair[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(keys))))
    train = np.repeat(~rows.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
    return _Tokens(first, train, distinct, word, context, keys[order[heads]], pair, order[heads])


def scored(docs: DataFrame, held_out: str, seating: Seating = Seating()) -> DataFrame:
    """The log10 probability of every text under a model of the documents that aren't held out.

    ``held_out`` is a Boolean SQL expression over the columns of ``docs``; null counts as false.
    Tokens are the words of the text with A-Z in lower case, and one end. Returns doc_id, held_out,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score (of add-one
    smoothed word frequencies) and score. Null and empty texts have the end as their only
    token; rows that repeat a doc_id are separate documents; other columns are ignored; an
    empty table gives an empty result. The same rows give the same scores, but for rounding,
    however they are dealt over partitions; a held-out text changes no other score.
    """
    text = F.col("text").cast("string").alias("text")
    blocks = B.blocks_of(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out")))
    count_parts = np.uint64(B.corpus_bytes(blocks) // WORD_BYTES + 1)
    d, strength = seating.discount, seating.strength

    def ask_counts(rows: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        t = _tokens(rows)
        count = np.bincount(t.word, t.train, len(t.distinct)).astype(np.uint32)
        for part, keys, counts in B.split_by((t.distinct % count_parts).astype(np.int64), t.distinct, count):
            yield part, _packed(_steps(keys, count_parts), counts)

    def add_counts(asked: list) -> list[bytes]:
        keys, (counts,), cuts = _asked(asked, count_parts, np.uint32)
        _, at = np.unique(keys, return_inverse=True)
        total = np.bincount(at, counts)
        return [_packed(total[at[a:b]].astype(np.float32)) for a, b in zip(cuts, cuts[1:])] + [np.array([total.sum(), (total > 0).sum()]).tobytes()]

    count_answers = stored(B.answered(B.asked(blocks, ask_counts), add_counts), "counts")
    if count_answers.isEmpty():
        return docs.sparkSession.createDataFrame([], RESULT)
    totals = count_answers.where("block = -1").select("found").toLocalIterator()  # one row for each group of words
    train_tokens, vocabulary = np.sum([np.frombuffer(r.found, float) for r in totals], 0)
    pair_parts, word_parts = (np.uint64(int(train_tokens) * TOKEN_BYTES // n + 1) for n in (PAIR_BYTES, WORD_BYTES))

    def counted(t: _Tokens, answers: dict[int, pa.Buffer]) -> np.ndarray:
        """How often the block's distinct words occur in all training texts."""
        count = np.zeros(len(t.distinct))
        for part, at in B.split_by((t.distinct % count_parts).astype(np.int64), np.arange(len(t.distinct))):
            (count[at],) = _unpacked(answers[part], np.float32)
        return count

    def ask_pairs(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        t = _tokens(rows)
        words_counted = counted(t, dict(zip(right.column("part").to_pylist(), (x.as_buffer() for x in right.column("found")))))
        count = np.bincount(t.pair, t.train, len(t.pairs)).astype(np.uint32)
        filled = expected_tables(words_counted, d, strength)
        weight = (strength + d * filled[t.context[t.sample]]) * ((words_counted + 1) / (train_tokens + vocabulary + 1))[t.word[t.sample]]
        level = np.clip(np.round(8 * np.log2(weight)) + 192, 0, 255).astype(np.uint8)
        made = [(part, _packed(_steps(keys, pair_parts), counts, levels)) for part, keys, counts, levels in B.split_by((t.pairs % pair_parts).astype(np.int64), t.pairs, count, level)]
        return pa.table({"part": [p for p, _ in made], "block": [right.column("block")[0].as_py()] * len(made), "keys": pa.array([k for _, k in made], pa.binary())})

    def seat_pairs(asked: list) -> list[bytes]:
        keys, (counts, levels), cuts = _asked(asked, pair_parts, np.uint32, np.uint8)
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        customers = np.add.reduceat(counts[order].astype(np.int64), heads)
        weight = np.exp2((np.maximum.reduceat(levels[order], heads).astype(float) - 192) / 8)
        seated = tables(customers, weight, d, seating.sweeps, _seed(keys[order[heads]], customers))
        dish = np.empty(len(keys), np.int64)
        dish[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(keys))))
        opened = np.rint(seated * seating.sweeps).astype(np.int64)  # in all sweeps: whole numbers compress better than means
        own = np.zeros(len(keys), np.uint8)
        own[order[heads]] = 1
        return [_packed(customers[dish[a:b]], opened[dish[a:b]], own[a:b]) for a, b in zip(cuts, cuts[1:])]

    def of_pairs(t: _Tokens, answers: dict[int, pa.Buffer]) -> tuple[np.ndarray, np.ndarray]:
        """For the block's pairs, the customers beyond the discount; and the tables of those it counts for the corpus."""
        joined, own = np.zeros(len(t.pairs), np.float32), np.zeros(len(t.pairs), np.float32)
        for part, at in B.split_by((t.pairs % pair_parts).astype(np.int64), np.arange(len(t.pairs))):
            customers, opened, counted_here = _unpacked(answers[part], np.int64, np.int64, np.uint8)
            seated = opened / seating.sweeps
            joined[at], own[at] = customers - d * seated, seated * counted_here
        return joined, own

    def ask_words(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        t = _tokens(rows)
        _, own = of_pairs(t, dict(zip(right.column("part").to_pylist(), (x.as_buffer() for x in right.column("found")))))
        n = len(t.distinct)
        sums = [np.bincount(t.context[t.sample], own, n), np.bincount(t.word[t.sample], own, n)]
        made = [(part, _packed(_steps(k, word_parts), *(x.astype(np.float32) for x in values))) for part, k, *values in B.split_by((t.distinct % word_parts).astype(np.int64), t.distinct, *sums)]
        return pa.table({"part": [p for p, _ in made], "block": [right.column("block")[0].as_py()] * len(made), "keys": pa.array([k for _, k in made], pa.binary())})

    def seat_words(asked: list) -> list[bytes]:
        keys, sums, cuts = _asked(asked, word_parts, np.float32, np.float32)
        distinct, at = np.unique(keys, return_inverse=True)
        opened, customers = (np.bincount(at, x) for x in sums)
        weight = np.full(len(distinct), (seating.parent_strength + seating.parent_discount * vocabulary) / (vocabulary + 1))
        whole = np.ceil(customers).astype(np.int64)
        seated = tables(whole, weight, seating.parent_discount, seating.sweeps, _seed(distinct, whole))
        seated = np.minimum(seated, customers)
        totals = np.array([customers.sum(), seated.sum()])
        values = [x.astype(np.float32)[at] for x in (opened, customers - seating.parent_discount * seated)]
        return [_packed(*(x[a:b] for x in values)) for a, b in zip(cuts, cuts[1:])] + [totals.tobytes()]

    own_counts = count_answers.where("block >= 0")
    pair_answers = stored(B.answered(B.with_rows(blocks, own_counts, ask_pairs, "part long, block long, keys binary"), seat_pairs), "pairs")
    word_answers = stored(B.answered(B.with_rows(blocks, pair_answers, ask_words, "part long, block long, keys binary"), seat_words), "words")
    decoded = word_answers.where("block = -1").select("found").toLocalIterator()  # one row for each group of words
    customers, seated = np.sum([np.frombuffer(r.found, float) for r in decoded], 0)

    def finish(rows: pa.RecordBatch, right: pa.Table) -> pa.Table:
        t = _tokens(rows)
        answers: tuple[dict, dict, dict] = ({}, {}, {})
        for kind, part, found in zip(right.column("kind").to_pylist(), right.column("part").to_pylist(), right.column("found")):
            answers[kind][part] = found.as_buffer()
        joined, _ = of_pairs(t, answers[0])
        count = counted(t, answers[2])
        opened, parent = np.zeros((2, len(t.distinct)))
        for part, at in B.split_by((t.distinct % word_parts).astype(np.int64), np.arange(len(t.distinct))):
            opened[at], parent[at] = _unpacked(answers[1][part], np.float32, np.float32)
        fresh = (seating.parent_strength + seating.parent_discount * seated) / (vocabulary + 1)
        shared = (parent + fresh) / (seating.parent_strength + customers)
        u = t.context
        p = (joined[t.pair] + (strength + d * opened[u]) * shared[t.word]) / (strength + count[u])
        base = np.log10((count + 1) / (train_tokens + vocabulary + 1))[t.word]
        total = lambda x: np.add.reduceat(x, t.first[:-1])
        n = rows.num_rows
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "held_out": rows.column("held_out"),
                "n_tokens": np.diff(t.first),
                "n_known": total((count > 0)[t.word].astype(np.int64)),
                "train_tokens": np.full(n, int(train_tokens)),
                "base_score": total(base),
                "score": total(np.log10(p)),
            }
        )

    both = pair_answers.withColumn("kind", F.lit(0)).union(word_answers.where("block >= 0").withColumn("kind", F.lit(1))).union(own_counts.withColumn("kind", F.lit(2)))
    return B.with_rows(blocks, both, finish, RESULT)
