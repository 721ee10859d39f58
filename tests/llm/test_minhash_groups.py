"""Near-duplicate groups and their star components against plain versions."""

from __future__ import annotations

import collections
import random

import pytest

from shiftpanel.llm import minhash_groups, stars


def pair_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def groups(rows, linked):
    """The label of every row: the smallest position that links reach."""
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if label[i] != label[j] and linked(rows[i], rows[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of edited copies, texts that share a passage, repeats and odd rows."""
    rng, texts = random.Random(8), []
    passage = [f"p{i}" for i in range(60)]
    for size in (3, 8, 30, 150, 700):
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        for copy in range(25):
            edited = list(base)
            for _ in range(rng.randrange(1 + size // 8)):
                edited[rng.randrange(size)] = f"x{rng.randrange(99)}"
            texts.append(" ".join(edited))
    texts += [" ".join(passage + [f"own{i}_{j}" for j in range(3 + i % 20)]) for i in range(60)]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "one", "ONE", "one two"]
    made = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[40], None, None), (None, "no id", None, None)]


def test_groups_are_those_of_all_pairs(spark, rows):
    sets = [pair_set(r[1]) for r in rows]
    label = groups(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b))
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    want = collections.Counter((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label))
    df = spark.createDataFrame(rows, "doc_id long, text string, label string, doc long").repartition(3)
    assert collections.Counter(tuple(r) for r in minhash_groups.near_duplicates(df).collect()) == want
    assert minhash_groups.near_duplicates(df.limit(0)).count() == 0


def test_small_chunks_lose_no_pair(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash_groups, "CHUNK", 5)
    df = spark.createDataFrame([r for r in rows if r[0] is not None], "doc_id long, text string, label string, doc long")
    small = minhash_groups.near_duplicates(df).collect()
    monkeypatch.undo()
    assert sorted(small) == sorted(minhash_groups.near_duplicates(df).collect())


def test_sketches_never_rule_out_similar_sets():
    import numpy as np

    rng = np.random.default_rng(1)
    for size in (10, 300, 3000, 30_000):
        common, apart = size * 8 // 10, size - size * 8 // 10
        for _ in range(20):
            values = np.unique(rng.integers(0, 2**63, size + 10, dtype=np.uint64))[:size]
            rng.shuffle(values)
            a, b = values[: common + apart // 2], np.concatenate([values[:common], values[common + apart // 2 :]])
            one, two = (minhash_groups.sketches(np.sort(x), np.array([0, len(x)])) for x in (a, b))
            assert np.bitwise_count(one ^ two).sum() <= minhash_groups._most_apart(np.array([len(a) + len(b)]), 0.8)[0]


@pytest.mark.parametrize("links", [[], [(1, 1), (None, 2)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)] + [(50, 51), (51, 50)]])
def test_stars_end_at_the_smallest_node(spark, links):
    got = {r.node: r.label for r in stars.components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = sorted({x for a, b in links if a != b and a is not None for x in (a, b)})
    label = groups(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    assert got == {n: nodes[x] for n, x in zip(nodes, label)}
