"""Comparing and mixing sources, against plain Python.  All texts are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np

from cardstream.llm import divergence, mixing

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def made_up_documents(rng, n):
    words = ["Tree", "tree", "ÉTÉ", "été", "a1b", "don't", "naïve", "x", " ", "日本", "stone", "bread"]
    for i in range(n):
        source = rng.choice(["a", "b", "", None, "ü"])
        text = rng.choice([None, "", " 12 "]) if rng.random() < .1 else " ".join(
            rng.choices(words[:6 + len(source or "")] + words[8:], k=rng.randrange(30)))
        yield i, text, rng.choice(["en", "de", None]), source, "x"


def brute_force(rows, min_documents):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, frequency in docs.items():
        kept = {t for t, n in frequency.items() if n >= min_documents}
        groups = {s: counts[key] for key in counts for s in [key[1]] if key[0] == lang}

        def shares(number):
            total = sum(number[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (number[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))

        def f(a, b):
            return (a - b) * (a - b) // (a + b)

        for s in groups:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, f(p[s][t], whole[t])) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(out)


def test_divergences_equal_brute_force(spark, monkeypatch):
    rows = list(made_up_documents(random.Random(5), 400))
    # A rare language whose terms are all too rare to be kept.
    rows += [(1000, "seldom words", "fr", "a", "x"), (1001, "", "fr", "b", "x"), (1002, None, "es", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")
    monkeypatch.setattr(divergence, "BLOCK", 4)
    got = divergence.divergences(docs.repartition(5), top=10)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]


def test_stripes_leave_a_full_task_whole(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 5)
    import pyarrow as pa
    texts = [b"a b c", b"a a d e f", b"g", b"a"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "source": ["s", "s", "t", "t"], "text": texts})
    total, documents = Counter(), Counter()
    for row in itertools.chain(*(b.to_pylist() for b in divergence._stripes([batch]))):
        (documents if row["source"] is None else total)[row["term"]] += row["count"]
    assert total == Counter(b" ".join(texts).split()) + Counter({b"": 4})
    assert documents == Counter(itertools.chain(*(set(text.split()) for text in texts)))


def test_divergences_of_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_proportions_stay_exact_for_large_counts():
    count, total = 7 * 10**14 + 1, 9 * 10**14 + 7
    assert divergence.proportion(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total


def test_fill_meets_the_budget_or_comes_nearest():
    rng = random.Random(2)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 40), rng.randrange(1, 5)), reverse=True))
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(int((lengths * counts).sum()))
        taken = mixing._nearest_sum(lengths, counts, budget)
        assert ((0 <= taken) & (taken <= counts)).all()
        sums = {int(np.dot(lengths, c)) for c in itertools.product(*(range(n + 1) for n in counts))}
        assert abs(int(np.dot(lengths, taken)) - budget) == min(abs(s - budget) for s in sums)
    lengths, counts = np.arange(3000, 0, -1), np.full(3000, 50)
    taken = mixing.fill(lengths, counts, 100_000_001)
    assert np.dot(lengths, taken) == 100_000_001 and (taken <= counts).all()


def expected_targets(sizes):
    """Sharing by hand: give by weight, cut at three times the size, share what is left again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    given, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in given]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return given | share
        for s in above:
            given[s] = 3 * sizes[s]
            left -= given[s]


def test_mix_reaches_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DRAWN_TOGETHER", 40)
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([1, 2, 3, 7, 7, 7, 50]), rng.choice([None, "", "a", "b", "b", "b", "b", "c"]), 1)
            for i in range(600)]
    rows += [(900 + i, text, "tiny", 1) for i, text in enumerate(["one two", None, "", " "])]
    rows += [(None, "x y", "b", 1), (None, "x y", "b", 1), (950, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = sorted(mixing.mix(docs.repartition(4)).collect(), key=str)
    again = sorted(mixing.mix(docs.repartition(3)).collect(), key=str)
    assert got == again and len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"] and r.taken % max(1, r["size"]) == 0
        name = source[r.doc_id] if r.doc_id is not None else "b"
        sizes[name] += r["size"]
        taken[name] += r.taken
        target[name] = r.target
    want = expected_targets(sizes)
    assert set(target) == set(want)
    for name in want:
        assert abs(target[name] - want[name]) < 1e-6
        assert abs(taken[name] - target[name]) <= 1


def test_mix_of_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
