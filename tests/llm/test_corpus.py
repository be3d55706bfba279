"""Scoring, extraction, counting and packing over small tables.  All names, numbers and insults are made up."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from cardstream.llm import contamination, languages, packing, personal_data, token_counts, toxicity

DOCS = "doc_id long, text string, score string, tokens string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(1)
    words = ["tree", "house", "river", "cloud", "stone", "bread"]
    texts, labels = [], []
    for i in range(200):
        sentences = [" ".join(rng.choices(words, k=6)) for _ in range(8)]
        if i % 2:
            sentences[rng.randrange(8)] += " you blorptard"
        texts.append(". ".join(sentences))
        labels.append(i % 2)
    model = toxicity.train(texts, labels)
    rows = toxicity.toxicity_scores(table(spark, ["Tree house. Blorptards stink! River", "tree river", None, ""]),
                                    model).orderBy("doc_id").collect()
    assert rows[0].score > 0.5 and [(s.start, s.end) for s in rows[0].sentences] == [(11, 28)]
    assert all(r.score < 0.5 and not r.sentences for r in rows[1:])


def test_languages_by_cross_parsing(spark):
    model = languages.train({"en": "the cat and the dog are in the house with the other animals " * 5,
                             "de": "die katze und der hund sind mit den anderen tieren in dem haus " * 5})
    texts = ["the dog with the cat", "der hund und die katze", None, "", "123 ...", "the house " * 2000, "½ ²", "Ⅷ ①"]
    rows = languages.identify_languages(table(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "und", "en", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 1, 3, 1, 2]
    moves = languages.suffix_automaton(text)
    inside = {tuple(text[a:b]) for a in range(9) for b in range(a, 10)}

    def accepts(word):
        state = 0
        for symbol in word:
            if symbol not in moves[state]:
                return False
            state = moves[state][symbol]
        return True

    assert all(accepts(w) for w in inside)
    assert not any(accepts((a, b, c)) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3) if (a, b, c) not in inside)


def test_fixed_kinds_of_personal_data(spark):
    text = "é ann@site.example.com, 10.0.0.255 or 10.0.0.256, 4539 5787 6362 1486, +1 (201) 555-0123."
    row = personal_data.personal_data(table(spark, [text, None, "a" * 50_000 + "@b" + ".c" * 20_000])) \
        .orderBy("doc_id").collect()
    assert row[0].spans == "email:2:22,ip:24:34,card:50:69,phone:71:88"
    assert (row[1].spans, row[2].n_email) == ("", 1)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _fixed_kinds(text):
    """All valid spans, read with plain patterns."""
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and _luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_fixed_kinds_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["@", ".", "-", " ", "+", "a", "é", "😀", "(", "10.0.0.1", "1.2.3", "256", "x@y.z", "4539 5787 6362 1486",
             "+1 201 555 0123", "0", "7", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    # More matches than one block holds, of two kinds in turn.
    texts.append("call 10.1.2.3 or x@y.z now, " * (2 * personal_data.BLOCK))
    rows = personal_data.personal_data(table(spark, texts)).collect()
    fixed = {r.doc_id: [s for s in r.spans.split(",") if s] for r in rows if not r.n_learned}
    assert len(fixed) > 1000 and len(texts) - 1 in fixed
    assert all(",".join(spans) == _fixed_kinds(texts[i]) for i, spans in fixed.items())


def test_identifiers_are_learned_from_the_context_of_known_ones(spark):
    known = [f"please call number +1 201 555 {i:04d} today" for i in range(20)]
    rows = personal_data.personal_data(table(spark, [*known, "please call number ext-77410 now", "lot size 123456"])) \
        .orderBy("doc_id").collect()
    assert rows[20].spans == "phone:19:28"
    assert rows[21].spans == ""


def test_questions_with_other_parameters_are_found(spark):
    items = spark.createDataFrame([(7, "A train with Anna leaves at 9 and travels 120 km before it meets Bob at the "
                                       "old bridge near the river after 9 minutes of rest")], "item_id long, text string")
    texts = ["Quiz: a train with Maria leaves at 8 and travels 95 km before it meets Tom at the old bridge near the "
             "river after 8 minutes of rest. Done", "a train with Anna leaves at 9", None, "",
             "A train with Maria leaves at 8 and travels 95 km before it meets Tom at the old bridge near the "
             "river after 3 minutes of rest"]
    rows = contamination.contaminated(table(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id, r.new_values) for r in rows] == [(0, 7, True)]


def test_values_may_become_equal_and_one_may_change_alone(spark):
    rest = "in a box at home and gives some of them to a friend who lives at the end of the long street"
    items = spark.createDataFrame([(1, f"he keeps 3 pens and 5 books {rest}"), (2, f"she hides 3 pens and 3 books {rest}")],
                                  "item_id long, text string")
    texts = [f"he keeps 4 pens and 4 books {rest}", f"she hides 3 pens and 4 books {rest}"]
    rows = contamination.contaminated(table(spark, texts), items).collect()
    assert {(0, 1), (1, 2)} <= {(r.doc_id, r.item_id) for r in rows}
    assert next(r.percent for r in rows if (r.doc_id, r.item_id) == (1, 2)) < 100


def test_short_questions_and_longer_names_are_found_at_every_offset(spark):
    story = ("then Maria walks home along the river and meets a friend who sells fresh bread near the market")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who wrote Hamlet?"), (3, story),
                                   (4, "the green lamp hums softly"), (5, "42")], "item_id long, text string")
    before = [" ".join(["word"] * n) for n in range(6)]
    texts = [f"{b} what is the capital of France? {b}" for b in before] + [f"{b} who wrote Hamlet? {b}" for b in before]
    texts += [story.replace("Maria", "Anna Lee"), "the green lamp sings softly", "he has 17", "he has 42",
              "so Anna Lee said who wrote Hamlet"]
    rows = contamination.contaminated(table(spark, texts), items).collect()
    expected = {(i, 1) for i in range(6)} | {(i, 2) for i in range(6, 12)} | {(12, 3), (13, 4), (15, 5), (16, 2)}
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert {r.doc_id: r.first_word for r in rows} == {
        **{i: i % 6 for i in range(12)}, 12: 0, 13: 0, 15: 2, 16: 4}


def test_token_totals_follow_signed_changes(spark, scratch):
    schema = "doc_id long, text string, source string, lang string, deleted boolean"
    ledger = token_counts.TokenLedger(spark, scratch)
    first = spark.createDataFrame([(1, "one two", "a", "en", False), (2, "three", "a", "en", False),
                                   (3, None, None, None, False)], schema)
    second = spark.createDataFrame([(1, "one two three", "b", "en", False), (2, None, None, None, True)], schema)
    for batch, changes in ((0, first), (0, first), (1, second), (1, second)):
        ledger.commit(batch, changes)
    assert {(r.source, r.documents, r.tokens) for r in ledger.totals().collect()} == {("b", 1, 3), (None, 1, 0)}


def test_packing_is_gapless_and_tokens_are_the_tokenizers_own(spark):
    rng = random.Random(2)
    texts = ["word " * rng.randint(0, 90) + "é!" for _ in range(300)] + [None, ""]
    rows = packing.pack(table(spark, texts), size=64).orderBy("sequence_id", "offset").collect()
    at: dict[int, int] = {}
    for r in rows:
        assert r.offset == at.get(r.sequence_id, 0) and (r.piece == 0 or r.length == 64)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 64 and len(at) <= 1.05 * sum(at.values()) / 64 + 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = sum(1 + len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts)
    assert sum(at.values()) == own


def test_added_tokens_in_a_text_are_single_tokens():
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("one<|endoftext|> two", "<|endoftext|>", "<|endoftext| >", "a" * 2_000_000 + "<|endoftext|>"):
        ids = packing.byte_tokenizer(folder).encode(text)
        assert ids == exact.encode(text, add_special_tokens=False).ids
        assert ids.count(exact.token_to_id("<|endoftext|>")) == text.count("<|endoftext|>")


@pytest.mark.parametrize("histogram", [{}, {3: 5}, {1: 100, 10: 3, 7: 9}, {k: k % 7 + 1 for k in range(1, 11)}])
def test_plan_gives_every_piece_one_place(histogram):
    slots, sequences = packing.plan(histogram, 10)
    cells = set()
    for s in slots:
        for i in range(s.count):
            start = s.offset + i % s.each * s.length
            new = {(s.sequence + i // s.each, start + k) for k in range(s.length)}
            assert not new & cells and start + s.length <= 10 and s.sequence + i // s.each < sequences
            cells |= new
    assert len(cells) == sum(length * count for length, count in histogram.items())
