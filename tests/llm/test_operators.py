"""Corpus operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import pathlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftpanel.llm import decontamination, fingerprints, language_model, licences, mixing, near_copies, private_data, quality, repeats, storage

SCHEMA = "doc_id long, text string, source string, block string, label string"


def prose(rng, n, words=400):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, a shared line, and odd rows."""
    rng, out = random.Random(3), []
    line = prose(rng, 40, 9)
    for size in (4, 7, 25, 60, 200):
        base = prose(rng, size)
        for copy in range(7):
            edited = list(base)
            for _ in range(copy // 2):
                edited[rng.randrange(size)] = f"x{rng.randrange(99)}"
            out.append(" ".join((line if copy % 3 == 0 else []) + edited))
    return [*out, None, "", "  \n\t", "one", "ONE", " ".join(line * 3), "é" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "abc"[i % 3] if i % 7 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "a", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("most", [1, 3])
def test_near_copies_are_those_of_all_pairs(docs, empty, most):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min((rows[i][0] for i, y in enumerate(label) if y == x and rows[i][0] is not None), default=None) for x in label}
    want = collections.Counter((d, len(s), least[label[i]]) for i, (d, s) in enumerate(rows))
    assert collections.Counter(tuple(r) for r in near_copies.near_copies(docs, most=most).collect()) == want
    assert near_copies.near_copies(empty).count() == 0


def test_texts_that_share_a_passage_meet_through_the_shortest(spark):
    """Own parts of 2 to 31 words behind one passage: a text belongs to the group if the shortest is similar."""
    passage = [f"p{i}" for i in range(80)]
    texts = [" ".join(passage + [f"own{i}_{j}" for j in range(2 + (7 * i) % 30)]) for i in range(60)]
    sets = [shingle_set(t) for t in texts]
    shortest = min(sets, key=len)
    near = {i for i, s in enumerate(sets) if 100 * len(s & shortest) >= 75 * len(s | shortest)}
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert 0 < len(near) < len(texts)
    assert {r.doc_id: r.component_id for r in got} == {i: min(near) if i in near else i for i in range(len(texts))}


def test_families_meet_through_one_pair_behind_a_passage(spark):
    """Two families of 100 texts hold one passage; only member 17 of one and 23 of the other are similar."""
    texts = []
    for family, link in (("a", 17), ("b", 23)):
        for member in range(100):
            own = [] if member == link else [f"{family}{member}_{j}" for j in range(12)]
            texts.append(" ".join([f"p{i}" for i in range(80)] + [f"{family}{i}" for i in range(10)] + own))
    sets = [shingle_set(x) for x in texts]
    across = {(i, j) for i in range(100) for j in range(100, 200) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert across == {(17, 123)}
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_texts_behind_a_passage_meet_for_its_first_texts_not_for_each_signature(spark, monkeypatch):
    """100 texts hold one passage of 200 words and 60 words of their own: none is similar to another."""
    stored, met = near_copies.stored, []

    def watched(rows, purpose):
        table = stored(rows, purpose)
        if purpose == "outside":
            met.append(table.count())
        return table

    monkeypatch.setattr(near_copies, "stored", watched)
    texts = [" ".join([f"p{i}" for i in range(200)] + [f"own{n}_{j}" for j in range(60)]) for n in range(100)]
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {n: n for n in range(100)}
    assert 0 < sum(met) <= 10 * len(texts)


def test_short_sets_at_the_threshold_share_a_signature():
    """A set and three quarters of it, for sizes at which the larger one often adds a partition."""
    rng = np.random.default_rng(1)
    for size, n in ((4, 60_000), (5, 20_000), (8, 5000), (20, 5000)):
        larger, part = rng.integers(0, 2**63, (n, size), dtype=np.uint64), math.ceil(0.75 * size)
        found = []
        for some in (larger, larger[:, :part]):
            sigs, owner, _ = near_copies.signatures(np.sort(some, 1).ravel(), np.arange(n + 1) * some.shape[1], 0.75)
            found.append((sigs ^ (owner.astype(np.uint64) << np.uint64(40)), owner))
        assert len(np.unique(found[1][1][np.isin(found[1][0], found[0][0])])) == n


def test_repeats_leave_what_occurs_once(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = collections.Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = collections.Counter()
    for doc, w in rows:
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        want[doc, len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep) if k).decode()] += 1
    for group in (50, 1_000_000):
        assert collections.Counter(tuple(r) for r in repeats.without_repeats(docs, group_suffixes=group).collect()) == want
    assert repeats.without_repeats(empty).count() == 0


def test_language_model_beats_word_frequencies(spark, empty):
    rng = random.Random(1)
    chains = [" ".join(f"c{(s + i) % 50}" for i in range(60)) for s in (rng.randrange(50) for _ in range(60))]
    df = spark.createDataFrame(list(enumerate([*chains, None, ""])), "doc_id long, text string")
    got = language_model.scored(df, "doc_id % 5 = 0").collect()
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in got if r.doc_id >= 60} == {1}
    assert sorted(got) == sorted(language_model.scored(df, "doc_id % 5 = 0").collect())
    assert language_model.scored(empty, "false").count() == 0


def test_scores_depend_on_training_texts_alone(spark):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, rng.randrange(1, 90), 60)) for _ in range(120)]
    score = lambda some, parts: {r.doc_id: r for r in language_model.scored(spark.createDataFrame(list(enumerate(some)), "doc_id long, text string").repartition(parts), "doc_id % 5 = 0").collect()}
    one, many = score(texts, 1), score(texts, 7)
    other = score([t if i % 5 else "other words in " + t for i, t in enumerate(texts)], 3)
    train = collections.Counter(w for i, t in enumerate(texts) if i % 5 for w in [*t.split(), None])
    for i, text in enumerate(texts):
        assert many[i].score == pytest.approx(one[i].score, rel=1e-5)
        assert i % 5 == 0 or other[i].score == pytest.approx(one[i].score, rel=1e-5)
        tokens = [*text.split(), None]
        plain = sum(math.log10((train[w] + 1) / (train.total() + len(train) + 1)) for w in tokens)
        assert (one[i].base_score, one[i].n_tokens, one[i].train_tokens) == (pytest.approx(plain), len(tokens), train.total())


def bytes_under(folders, pattern):
    return sum(f.stat().st_size for folder in folders for f in pathlib.Path(folder).rglob(pattern))


def test_stored_tables_keep_no_shuffle_files(spark):
    folders = spark.sparkContext.parallelize([0], 1).map(lambda _: os.environ["SPARK_LOCAL_DIRS"]).first().split(",")
    before = bytes_under(folders, "shuffle_*.data")
    df = storage.stored(spark.range(200_000).repartition(5, "id"), "numbers")
    for _ in range(50):  # Spark removes the files in the background
        if (left := bytes_under(folders, "shuffle_*.data")) <= before:
            break
        time.sleep(0.1)
    assert left <= before and df.count() == 200_000


def test_answers_about_word_pairs_take_little_room(spark):
    rng = random.Random(8)
    texts = [" ".join(f"word{int(rng.paretovariate(0.7)) % 50_000}" for _ in range(400)) for _ in range(1500)]
    folder = [storage.shared_folder(spark).removeprefix("file:")]
    before = bytes_under(folder, "pairs-*/*.parquet")
    df = language_model.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), "doc_id % 7 = 2")
    assert df.count() == len(texts)
    assert 0 < bytes_under(folder, "pairs-*/*.parquet") - before < 0.2 * 400 * len(texts)


def test_leaks_are_those_of_exact_containment(spark, docs, empty):
    rng = random.Random(9)
    items = [" ".join(prose(rng, n)) for n in (6, 12, 45, 3)] + [None, ""]
    long = [" ".join(prose(rng, 3000) + items[i % 4].split() + prose(rng, 2000)) for i in range(4)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate([*long, items[3]])], "doc_id long, text string"))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    sets = {i: shingle_set(t) for i, t in enumerate(items)}
    want = {(r.doc_id, i) for r in df.collect() for i, s in sets.items() if s and len(s & shingle_set(r.text)) >= 0.75 * len(s)}
    got = decontamination.contained_items(df, bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) >= 4
    assert decontamination.contained_items(empty, bench).count() == decontamination.contained_items(df, bench.limit(0)).count() == 0


def test_shortest_items_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    items = [" ".join(f"i{n}_{j}" for j in range(5 + n // 40)) for n in range(80)]
    texts = [" ".join(prose(rng, 150) + [items[i % 80]] + prose(rng, 150)) for i in range(800)]
    df, bench = (spark.createDataFrame(list(enumerate(x)), f"{key} long, text string") for x, key in ((texts, "doc_id"), (items, "item_id")))
    got = decontamination.contained_items(df, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i % 80) for i in range(800)]


def test_private_data_by_plain_patterns(spark, empty):
    # Addresses and numbers made up for the test.
    rows = ["a@b.c_d@e.f a@b..c x@y.z-1", "1.2.3.4.5.6.7.8 256.1.1.1", "é😀 +1 (555) 123-4567. +1 2", "4111 1111-1111 1111, 4111111111111112", None, "", "1 " * 9000 + "a@b.co"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = private_data.with_spans(df, private_data.learned(df))
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    for r in found.collect():
        for kind, pattern in plain.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, r.text or "") if kind == "email" or max(map(int, m[0].split("."))) < 256]
            assert [(s.start, s.end) for s in r.base_spans if s.kind == kind] == want
        assert set(r.base_spans) <= set(r.spans)
    clean = [r[0] for r in found.select(private_data.redacted(F.col("text"), F.col("base_spans"))).collect()]
    assert clean[2:6] == ["é😀 <phone>. +1 2", "<card>, 4111111111111112", None, ""]
    assert private_data.with_spans(empty, private_data.learned(empty)).count() == 0


def test_secrets_of_any_length(spark):
    # Keys made up for the test.
    keys = ["k9" * 20, "Ab3" * 60, "x" * 80 + "7" + "Q" * 40, "eyJ" + "a1-_" * 300]
    df = spark.createDataFrame([(i, f'token="{k}" and more') for i, k in enumerate(keys)], "doc_id long, text string")
    found = private_data.with_spans(df, private_data.learned(df))
    clean = found.orderBy("doc_id").select(private_data.redacted(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in clean] == ['token="<secret>" and more'] * len(keys)


def plain_finds(text):
    """Strict finds of a text by plain loops."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    )
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found)


def test_long_texts_full_of_numbers(spark):
    """All kinds of finds against plain loops, with thousands of matches in one text."""
    # Numbers and addresses made up for the test.
    rng = random.Random(8)
    makers = (
        lambda: ".".join(str(rng.randrange(290)) for _ in range(rng.choice((4, 4, 5)))),
        lambda: f"é{rng.randrange(99)}@mail{rng.randrange(9)}.example",
        lambda: rng.choice(("4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004")),
        lambda: f"+{rng.randrange(99)} ({rng.randrange(999)}) {rng.randrange(10**6, 10**7)}",
        lambda: str(rng.randrange(10**7, 10**9)),
        lambda: rng.choice(("word", "+", "1.2", "token=", "a1b2c3d4e5f6a7b8c9")),
    )
    texts = [rng.choice((" ", ", ", "\n")).join(rng.choice(makers)() for _ in range(n)) for n in (3, 40, 255, 256, 257, 600, 40_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.with_spans(df, private_data.learned(df))
    for r in found.withColumn("clean", private_data.redacted(F.col("text"), F.col("spans"))).collect():
        assert [(s.start, s.rank, s.end, s.kind) for s in r.base_spans] == plain_finds(r.text)
        ends, out = 0, []
        for s in r.spans:
            assert r.text[s.start : s.end] == s.match
            if s.start >= ends:
                out += [r.text[ends : s.start], f"<{s.kind}>"]
            ends = max(ends, s.end)
        assert r.clean == "".join(out) + r.text[ends:]
        added = set(r.spans) - set(r.base_spans)
        taken = np.zeros(len(r.text) + 1, bool)
        for s in r.base_spans:
            taken[s.start : s.end] = True
        assert not any(taken[s.start : s.end].any() for s in added)


def test_mix_meets_targets(docs, empty):
    rows = mixing.mixed(docs, share=1.0).collect()
    assert all(0 <= r.copies <= 2 for r in rows) and len(rows) == docs.count()
    by_source = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        by_source[r.source][0] += r.size
        by_source[r.source][1] = r.target
        assert r.size == len((r.text or "").encode().split())
    assert sum(t for _, t in by_source.values()) == pytest.approx(sum(s for s, _ in by_source.values()))
    assert all(t <= 2 * s + 1e-6 for s, t in by_source.values())
    assert mixing.mixed(empty).count() == 0


def test_quality_model_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    good = lambda i: i % 3 > 0
    rows = [(i, " ".join(w if good(i) else w + "###" for w in prose(rng, 30))) for i in range(300)]
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good(i))) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.learned(df, labels, F.expr("doc_id % 4 = 2"))
    got = {r.doc_id: r.quality_score for r in quality.scored(df, model).collect()}
    assert sum((got[i] > 0.5) == good(i) for i in range(2, 300, 4)) > 70
    assert 0 <= got[900] == got[901] <= 1
    assert quality.scored(empty, quality.learned(empty, labels.limit(0), F.lit(False))).count() == 0


def test_fingerprints_estimate_similarity(docs, empty):
    marks = fingerprints.with_fingerprints(docs.select("doc_id", "text"), {"text": "mark"})
    a, b = (marks.select(F.col("doc_id").alias(x), F.col("mark").alias(f"mark_{x}")) for x in "ab")
    near = a.join(b, F.expr("a < b")).select("a", "b", fingerprints.likeness(F.col("mark_a"), F.col("mark_b")).alias("near")).collect()
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    for r in near:
        if sets[r.a] and sets[r.b]:
            assert abs(r.near - len(sets[r.a] & sets[r.b]) / len(sets[r.a] | sets[r.b])) < 0.25
    for r in fingerprints.similar(docs).collect():
        assert r.similarity == pytest.approx(len(sets[r.doc_id] & sets[r.least_id]) / len(sets[r.doc_id] | sets[r.least_id]))
    assert fingerprints.similar(empty).count() == 0


def test_licences_by_family(spark, empty):
    """Notices as they stand in files, wrapped over lines, and sentences made up for the test that only sound alike."""
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nint x;"
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
    rows = ["intro\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "my driver license is new", None, "", "plain", mpl, gpl,
            "my driving licence expired yesterday", "Licensed under the Farm Software License, Version 7.1.", "Some words. All rights reserved.\nAll rights reserved.", "My license is new. And of the anes, or distributed of the ing."]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {(r.doc_id, r.family): r.n_paragraphs for r in licences.notices_found(df).collect()}
    assert got == {(0, "mit"): 1, (1, "apache-2.0"): 1, (6, "mpl-2.0"): 2, (7, "gpl-3.0"): 3, (9, "unknown"): 1, (10, "all-rights-reserved"): 2}
    assert licences.notices_found(empty).count() == 0


def test_licence_threshold_parts_sentences_kept_apart():
    families, grams, weights, threshold = licences.trained()
    for notice, some in licences.APART.items():
        for sentence in some:
            own = [g in licences._grams(sentence) for g in grams]
            odds = np.exp(np.array(own, float) @ weights[:-1] / np.sqrt(max(sum(own), 1)) + weights[-1])
            assert (1 - odds[-1] / odds.sum() >= threshold) == notice, sentence


def test_every_licence_notice_has_ngrams_of_its_own():
    assert all(own for _, _, own in licences.templates())
