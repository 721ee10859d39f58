"""Personal data in whole texts, found and redacted with DataFrame functions only.

Strict patterns with a check (number ranges, check digits) find e-mail and IP addresses,
card and telephone numbers. Generous patterns propose more, overlapping spans: numbers in
groups, and long opaque tokens such as access keys. Boosted trees on the format and context
of a proposal learn what tells checked finds from the other proposals of the same corpus.
They are fitted on counts by feature values, a small table however large the corpus is, and
run as one SQL expression. A proposal is selected from a threshold on, which is set so that
at most a given share of those selected are unlike the checked finds.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kind, pattern and check of the strict finds, in the order that equal starts are listed in.
#: Possessive repeats and the conditions in front only spare the search hopeless starts.
STRICT = (
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")),
    ("card", r"[0-9]++(?:[\x20-][0-9]++)*+", lambda m: _digits(m).between(14, 19) & F.call_function("luhn_check", F.regexp_replace(m, r"[\x20-]", ""))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: _digits(m).between(10, 15)),
)
#: Kind and pattern of the proposals.
GENEROUS = (
    ("number", r"(?<![A-Za-z0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}(?![A-Za-z0-9])"),
    ("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"),
)
#: What stands before a value that the text itself calls secret; such proposals count as checked.
ASSIGNED = r"(?i)(token|key|secret|password)\s?[=:]\s?[\"']?$"
#: Characters of context before a proposal.
CONTEXT = 12
#: Spans handled together; see ``_running``.
PART = 256


def _digits(m: Column) -> Column:
    return F.length(F.regexp_replace(m, "[^0-9]", ""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where ``use`` reads it for every item."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step(last result, item)`` gives for every item in turn.

    Arrays are copied whenever they grow, so results are gathered by part and the parts
    put together at the end; the time is then about linear in the number of items.
    """
    last = lambda results: F.element_at(results, -1)
    within = lambda part, before: F.aggregate(part, F.array(before), lambda done, item: F.concat(done, F.array(step(last(done), item))))
    parts = F.aggregate(_parts(items), F.array(F.array(start)), lambda done, part: F.concat(done, F.array(within(part, last(last(done))))))
    return F.flatten(F.transform(parts, lambda part: F.slice(part, 2, F.size(part))))


def _parts(items: Column) -> Column:
    """``items`` in arrays of up to PART."""

    def split(all_items: Column) -> Column:
        starts = F.when(F.size(all_items) > 0, F.sequence(F.lit(1), F.size(all_items), F.lit(PART))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(all_items, i, F.lit(PART)))

    return _once(items, split)


def _spans(gaps: Column, matches: Column, kind: str, rank: int) -> Column:
    """All matches as (start, rank, end, kind, match, before); positions count code points."""
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    ends = _running(pairs, F.lit(0), lambda end, pair: end + F.length(pair["gap"]) + F.length(pair["match"]))

    def span(pair: Column, end: Column) -> Column:
        start = end - F.length(pair["match"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))

    return F.zip_with(pairs, ends, span)


def _features(s: Column) -> dict[str, Column]:
    """A proposal's format and context, in a few steps each."""
    m, before = s["match"], s["before"]
    return {
        "digits": F.least(_digits(m), F.lit(20)),
        "letters": F.least(F.length(F.regexp_replace(m, "[^A-Za-z]", "")), F.lit(20)) / 4,
        "groups": F.least(F.size(F.split(m, r"[\x20().-]+")), F.lit(6)),
        "plus": m.startswith("+").cast("int"),
        "dots": F.least(F.length(F.regexp_replace(m, "[^.]", "")), F.lit(4)),
        "named": before.rlike(r"(?i)(token|key|secret|password|phone|tel|card|account)\W*$").cast("int"),
        "quoted": before.rlike("[\"'=:]\\s*$").cast("int"),
    }


class Trees(NamedTuple):
    """Boosted trees of two splits each: (feature, bound, feature, bound, four values), and the threshold on their sum."""

    trees: list[tuple]
    prior: float
    threshold: float


def boosted(cells: list[tuple[tuple[int, ...], int, int]], names: list[str], rounds: int = 12, rate: float = 0.5, unlike: float = 0.1) -> Trees:
    """Fits trees to (feature values, proposals, checked finds among them) by Newton boosting.

    The threshold is the lowest at which no more than ``unlike`` of the selected proposals are
    unchecked; without such a threshold nothing is selected.
    """
    total, good = sum(n for _, n, _ in cells), sum(k for _, _, k in cells)
    if not good:
        return Trees([], 0.0, math.inf)
    prior = math.log((good + 1) / (total - good + 1))
    score, trees = [prior] * len(cells), []
    splits = [(j, v) for j in range(len(names)) for v in sorted({x[j] for x, _, _ in cells})[:-1]]
    for _ in range(rounds):
        p = [1 / (1 + math.exp(-s)) for s in score]
        grad = [k - n * q for (_, n, k), q in zip(cells, p)]
        hess = [n * q * (1 - q) for (_, n, _), q in zip(cells, p)]

        def gain(leaf_of) -> tuple[float, dict]:
            sums: dict = {}
            for (x, _, _), g, h in zip(cells, grad, hess):
                a = sums.setdefault(leaf_of(x), [0.0, 1.0])
                a[0] += g
                a[1] += h
            return sum(g * g / h for g, h in sums.values()), {leaf: rate * g / h for leaf, (g, h) in sums.items()}

        if not splits:
            break
        first = max(splits, key=lambda s: gain(lambda x: x[s[0]] > s[1])[0])
        second = max(splits, key=lambda s: gain(lambda x: (x[first[0]] > first[1], x[s[0]] > s[1]))[0])
        leaf_of = lambda x: (x[first[0]] > first[1], x[second[0]] > second[1])
        values = gain(leaf_of)[1]
        score = [s + values[leaf_of(x)] for (x, _, _), s in zip(cells, score)]
        trees.append((names[first[0]], first[1], names[second[0]], second[1], values))
    threshold, chosen, checked = math.inf, 0, 0
    for s, n, k in sorted(((s, n, k) for s, (_, n, k) in zip(score, cells)), reverse=True):
        chosen, checked = chosen + n, checked + k
        if chosen - checked <= unlike * chosen:
            threshold = s - 1e-9
    return Trees(trees, prior, threshold)


def _selected(s: Column, model: Trees) -> Column:
    if model.threshold == math.inf:
        return F.lit(False)
    features, total = {k: F.floor(v) for k, v in _features(s).items()}, F.lit(model.prior)
    for a, x, b, y, values in model.trees:
        leaf = lambda p, q: F.lit(values.get((p, q), 0.0))
        total = total + F.when(features[a] > x, F.when(features[b] > y, leaf(True, True)).otherwise(leaf(True, False))).otherwise(F.when(features[b] > y, leaf(False, True)).otherwise(leaf(False, False)))
    return total >= model.threshold


def _checked(spans: Column, check: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: check(s["match"]))


def count(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _proposals(docs: DataFrame) -> DataFrame:
    """``docs`` with base_spans and proposals. Searches are columns of their own, so that each runs once."""
    text, none = F.coalesce(F.col("text").cast("string"), F.lit("")), F.array().cast("array<string>")
    kinds = [k[0] for k in STRICT + GENEROUS]
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    searched = docs.withColumn("has_digits", text.rlike("[0-9]"))
    for part, search in (("matches", lambda p: F.regexp_extract_all(text, F.lit(p), F.lit(0))), ("gaps", lambda p: F.split(text, p, -1))):
        hint = lambda k: F.size(f"{k}_matches") > 0 if part == "gaps" else hints.get(k, F.col("has_digits"))
        searched = searched.withColumns({f"{k}_{part}": F.when(hint(k), search(p)).otherwise(none) for k, p, *_ in STRICT + GENEROUS})
    spans = [_spans(F.col(f"{k}_gaps"), F.col(f"{k}_matches"), k, i) for i, k in enumerate(kinds)]
    strict = [_checked(s, check) for s, (_, _, check) in zip(spans, STRICT)]
    return searched.select(*docs.columns, F.array_sort(F.concat(*strict)).alias("base_spans"), F.concat(*spans[len(STRICT) :]).alias("proposals"))


def _reach(spans: Column) -> Column:
    """For spans in order, how far each and those before it extend."""
    return _running(spans, F.lit(0), lambda reach, s: F.greatest(reach, s["end"]))


def _beside_base(use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(meets)``, where ``meets(span)`` tells whether a span overlaps one of base_spans."""

    def with_known(known: Column) -> Column:
        base, n = known["base"], F.size(known["base"])

        def meets(s: Column) -> Column:  # the last that starts before its end is found by bisection
            later = lambda at, half: F.when((at + half <= n) & (F.get(base, at + half - 1)["start"] < s["end"]), at + half).otherwise(at)
            return F.coalesce(F.get(known["reach"], F.aggregate(known["halves"], F.lit(0), later) - 1) > s["start"], F.lit(False))

        return use(meets)

    base = F.col("base_spans")
    halves = F.transform(F.sequence(F.ceil(F.log2(F.size(base) + 1)).cast("int"), F.lit(0)), lambda i: F.call_function("shiftleft", F.lit(1), i))
    return _once(F.struct(base.alias("base"), _reach(base).alias("reach"), halves.alias("halves")), with_known)


def learned(docs: DataFrame) -> Trees:
    """Trees fitted to the proposals of all ``docs``."""
    found = _proposals(docs.select("text"))
    judged = _beside_base(lambda meets: F.transform("proposals", lambda s: F.struct(s.alias("s"), (meets(s) | s["before"].rlike(ASSIGNED)).alias("good"))))
    rows = found.select(F.explode_outer(judged).alias("p")).where("p is not null")  # explode would add a filter that computes all spans again
    features = _features(F.col("p.s"))
    cells = rows.select(*(F.floor(v).cast("int").alias(k) for k, v in features.items()), "p.good").groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("k"))
    return boosted(sorted((tuple(r[:-2]), r.n, r.k) for r in cells.collect()), list(features))  # as many rows as feature values


def with_spans(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` with base_spans (strict finds) and spans (these and the selected proposals), each by start, then kind.

    A selected proposal that meets a strict find adds nothing and is left out. Null and empty
    texts have no spans; rows that repeat are treated alike; an empty table stays empty;
    columns of those names are replaced.
    """
    found = _proposals(docs.drop("base_spans", "spans", "proposals"))
    added = _beside_base(lambda meets: F.filter("proposals", lambda s: ~meets(s) & _selected(s, model)))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", added))).drop("proposals")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; null stays null.

    Of spans that overlap, the first gives its kind and all are taken out.
    """
    cut = lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind"))

    def piece(part: Column) -> Column:
        first, last = F.get(part, F.lit(0))["at"], F.element_at(part, -1)["start"]
        own = F.array(F.struct(first.alias("first"), text.substr(first + 1, last - first).alias("text")))  # so that no cut reads the whole text
        return F.array_join(F.flatten(F.transform(own, lambda o: F.transform(part, lambda c: F.concat(o["text"].substr(c["at"] - o["first"] + 1, c["start"] - c["at"]), F.lit("<"), c["kind"], F.lit(">"))))), "")

    def put_together(reach: Column) -> Column:
        cuts = F.filter(F.zip_with(spans, F.slice(reach, 1, F.size(spans)), cut), lambda c: c["start"] >= c["at"])
        return F.concat(F.array_join(F.transform(_parts(cuts), piece), ""), text.substr(F.element_at(reach, -1) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _once(F.concat(F.array(F.lit(0)), _reach(spans)), put_together)).otherwise(text)
