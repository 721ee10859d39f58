"""Alignment of two tokenizers, and perfect hashing, against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers

from shiftpanel.llm import perfect_hash, token_alignment


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def groups_of(text, plain, both):
    """The groups of a text token by token, or None if it has no tokens."""
    a, b = plain.encode(f" {text}", add_special_tokens=False).ids, both.b.encode(text or "")
    sides = [[both.a_bytes[i] for i in a], [both.b_bytes[i] for i in b]]
    if not text or {b"".join(x) for x in sides} != {f" {text}".encode()}:
        return None
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in sides]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [([i for i, e in zip(a, ends[0]) if x < e <= y], [i for i, e in zip(b, ends[1]) if x < e <= y]) for x, y in zip([0, *cuts], cuts)]


def test_counts_are_those_of_token_by_token_alignment(spark, files, monkeypatch):
    # Made-up texts: odd white space, several scripts, and the tokenizers' own control strings.
    rng = random.Random(6)
    syllables = ["an", "the", "ción", "ß", "чем", "中", "\U0001f600", "'s", "12", "--"]
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    texts += ["a   b  c\n\n  d 　g", " ", "  lead  ", "▁x y", "x  y", None, "", "it's <|endoftext|> </s> </s", texts[0], "\t\n", "é" * 3000, "x" * 5000]
    both, plain = token_alignment.opened(*files), tokenizers.Tokenizer.from_file(files[0].replace("tiktoken", "json"))
    plain.encode_special_tokens = True
    found = [groups_of(t, plain, both) for t in texts]
    links = [[(x, y) for a, b in groups or [] for x in a for y in b] for groups in found]
    counts = collections.Counter(pair for own in links for pair in set(own))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    want = []
    for i, (groups, own) in enumerate(zip(found, links)):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups or [])
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[side]) for g in groups or []) for side in (0, 1)]
        want.append((i, *sizes, len(groups or []), len(own), sum(counts[p] == highest[p[0]] for p in own), sum(counts[p] for p in own), digest))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    assert sorted(tuple(r) for r in token_alignment.alignment_counts(df, *files).collect()) == want
    monkeypatch.setattr(token_alignment, "FAN", 2)
    assert sorted(tuple(r) for r in token_alignment.alignment_counts(df, *files, sent_bytes=30_000).collect()) == want
    assert token_alignment.alignment_counts(df.limit(0), *files).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
    assert np.sort(perfect_hash.numbers(perfect_hash.built(keys), keys)).tolist() == list(range(len(keys)))
