"""Duplicate and repeat removal, against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cardstream.llm.exact_duplicates import CuckooFilter, exact_duplicates, text_digests, update_index
from cardstream.llm.near_duplicates import near_duplicates
from cardstream.llm.repeated_bytes import without_repeated_bytes
from cardstream.llm.repeated_words import without_repeated_words
from cardstream.llm.tables import among, without
from cardstream.llm.words import find_words, run_hashes, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, body string, token int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts with copies, edited copies, shared passages, and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=20))
    out: dict[int, str | None] = {}
    for i in range(150):
        text = rng.choices(words, k=rng.randint(1, 120))
        if i > 20 and i % 3 == 0:
            text = (out[rng.randrange(i)] or "x").split()
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
        if i % 7 == 0:
            text.insert(len(text) // 2, passage)
        out[i] = rng.choice([" ", "  ", "\n"]).join(text)
    out |= {150: None, 151: "", 152: "  \t ", 153: "a" * 400, 154: "b" + "a" * 300, 155: "One two", 156: "one TWO",
            157: " ".join(rng.choices(words, k=5000))}
    out[158] = out[157]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "another column", 1) for i, t in texts.items()], SCHEMA).repartition(5)


def removed(texts, length, split, join):
    """(symbols removed, hash of the rest) of each text that loses something."""
    first, parts = {}, {i: split(t or "") for i, t in texts.items()}
    windows = {i: [tuple(s[k:k + length]) for k in range(len(s) - length + 1)] for i, s in parts.items()}
    for i in sorted(windows):
        for w in windows[i]:
            first.setdefault(w, i)
    out = {}
    for i, own in windows.items():
        gone = {k + j for k, w in enumerate(own) if first[w] < i for j in range(length)}
        if gone:
            rest = join([s for k, s in enumerate(parts[i]) if k not in gone])
            out[i] = (len(gone), hashlib.sha256(rest).hexdigest())
    return out


def test_repeated_bytes_match_brute_force(docs, texts):
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in without_repeated_bytes(docs).collect()}
    assert found == removed(texts, 50, lambda t: t.encode(), bytes)


def test_repeated_words_match_brute_force(docs, texts):
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in without_repeated_words(docs).collect()}
    assert found == removed(texts, 13, lambda t: [w.encode() for w in WORD.findall(t)], b" ".join)


@pytest.mark.parametrize("block_documents", [1024, 4])
def test_near_duplicates_match_brute_force(docs, texts, block_documents):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates(docs, 3, 85, block_documents).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_index_takes_insertions_and_deletions(spark):
    def digests(rows):
        return text_digests(spark.createDataFrame(rows, "doc_id long, text string"))

    index = update_index(digests([(1, "a"), (2, "b"), (3, "a")]))
    index = update_index(digests([(4, "b"), (5, "c")]), index, removed=digests([(0, "a")]).select("digest"))
    assert sorted((r.keep_id, r.group_size) for r in index.collect()) == [(4, 2), (5, 1)]


def test_cuckoo_filter_never_forgets_a_live_digest():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3500)]
    cuckoo = CuckooFilter(1024)
    assert all(cuckoo.insert(d) for d in digests)
    for d in digests[::2]:
        cuckoo.delete(d)
    assert all(d in cuckoo for d in digests[1::2])
    assert sum(d in cuckoo for d in digests[::2]) < 20


@pytest.mark.parametrize("operator", [without_repeated_bytes, without_repeated_words, near_duplicates, exact_duplicates])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_words_with_regular_patterns_differ(spark):
    """Two words of 1,024 letters, made up so that sums with any multiplier modulo 2**64 are equal."""
    one = "".join("ab"[bin(k).count("1") % 2] for k in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    hashes = find_words(next(slices([pa.RecordBatch.from_pydict({"text": [f"{one} {other} {one}x", one]})]))[1]).hash
    assert len(set(hashes.tolist())) == 3 and hashes[0] == hashes[3]
    words = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"{one} {words}"), (2, f"{other} {words}")], "doc_id long, text string")
    assert without_repeated_words(docs).collect() == []
    pairs = spark.createDataFrame([(1, f"{one} {other}"), (2, f"{other} {one}")], "doc_id long, text string")
    assert all(r.kept for r in near_duplicates(pairs).collect())


def test_hashes_of_runs_depend_on_their_bytes_only():
    data = np.frombuffer(b"abcdefgh-abcdefgh\0-abcdefghi-a-abcdefgh", np.uint8)
    start = np.array([0, 9, 19, 29, 31])
    end = np.array([8, 18, 28, 30, 39])
    hashes = run_hashes(data, start, end)
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4


def test_rows_are_found_and_left_out_by_id(spark):
    rows = spark.createDataFrame([(k if k else None, str(k)) for k in range(5000)], "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in range(0, 6000, 7)], "doc_id long")
    inside = {k for k in range(7, 5000, 7)}
    found = {r.doc_id for r in among(rows, ids).collect()}
    assert inside <= found and None not in found and len(found) < 2500
    assert {r.doc_id for r in without(rows, ids).collect()} == set(range(1, 5000)) - inside | {None}
    assert without(rows, ids.limit(0)).count() == 5000 and among(rows, ids.limit(0)).count() == 0
