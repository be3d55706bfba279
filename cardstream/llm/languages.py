"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text knows all its
substrings.  A text is parsed greedily into the longest phrases that the
automaton accepts; text in the same language needs fewer phrases.  The phrase
count times log2 of the training length, per character, estimates the cross
entropy; the language with the smallest wins.

Parsing needs only forward transitions, so an automaton becomes a table of
next states in which a missing transition starts a new phrase.  Many blocks of
text step through the table together.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardstream.llm.tables import fold, id_texts, stored
from cardstream.session import read_table

#: Training text per language: documents looked at, and characters used.
TRAINING_DOCUMENTS = 60
TRAINING_CHARACTERS = 40_000
#: Characters with a symbol of their own; rarer ones share one.
ALPHABET = 60
#: Texts are parsed in blocks of this many characters; each block begins a phrase.
BLOCK = 1_000
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    languages: list[str]
    symbols: dict[int, int]
    tables: list[np.ndarray]
    lengths: list[int]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state != -1:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state != -1 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


def parsing_table(symbols: list[int], width: int) -> np.ndarray:
    """Next state by state and symbol, negative (minus one) where a new phrase begins."""
    moves = suffix_automaton(symbols)
    start = np.array([moves[0].get(s, 0) for s in range(width)], np.int32)
    table = np.tile(-1 - start, (len(moves), 1))
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


def letters_only(text: str | None) -> str:
    """Lower-case letters with one space for anything between them; nothing if there is no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Word characters that are no letters, such as fractions, count only beside letters.
    return words if any(map(str.isalpha, words)) else ""


def train(samples: dict[str, str]) -> LanguageModel:
    """One automaton per language from its sample text."""
    languages = sorted(samples)
    common = Counter("".join(samples.values())).most_common(ALPHABET)
    symbols = {ord(c): i + 1 for i, (c, _) in enumerate(common)}
    coded = [[symbols.get(ord(c), 0) for c in samples[name]] for name in languages]
    return LanguageModel(languages, symbols, [parsing_table(c, len(symbols) + 1) for c in coded],
                         [max(2, len(c)) for c in coded])


def phrase_counts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Phrases that each text needs in each language."""
    owner, blocks = [], []
    for i, text in enumerate(texts):
        for start in range(0, len(text), BLOCK):
            owner.append(i)
            blocks.append(text[start:start + BLOCK])
    out = np.zeros((len(texts), len(model.languages)))
    if not blocks:
        return out
    sizes = np.array([len(b) for b in blocks])
    order = np.argsort(-sizes, kind="stable")
    codes = np.frombuffer("".join(blocks).encode("utf-32-le", "surrogatepass"), np.uint32)
    lookup = np.zeros(max(0x3000, *model.symbols) + 1, np.int64)
    lookup[list(model.symbols)] = list(model.symbols.values())
    codes = lookup[np.where(codes < len(lookup), codes, 0)]
    grid = np.zeros((sizes.max(), len(blocks)), np.int64)
    starts = np.append(0, np.cumsum(sizes))
    for column, block in enumerate(order):
        grid[:sizes[block], column] = codes[starts[block]:starts[block + 1]]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
    for k, table in enumerate(model.tables):
        flat, width = table.ravel(), table.shape[1]
        state, phrases = np.zeros(len(blocks), np.int64), np.ones(len(blocks))
        for symbols, count in zip(grid, active):
            step = flat[state[:count] * width + symbols[:count]]
            new = step < 0
            phrases[:count] += new
            state[:count] = np.where(new, -1 - step, step)
        out[:, k] = np.bincount(np.array(owner)[order], phrases, len(texts))
    return out


def fit_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
                  characters: int = TRAINING_CHARACTERS) -> LanguageModel:
    """Learn from docs (doc_id, text, lang) with a language and a text.

    Each language gives at most `documents` documents, those with the smallest
    hash of their doc_id, and `characters` characters of these.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    chosen = (known.select("doc_id", "lang").distinct()
              .withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("place") <= documents).select("doc_id", "lang", "place"))
    # Stored, the choice is known to be small, and the texts stay where they are.
    rows = id_texts(known).join(stored(chosen, "language_samples"), "doc_id").select("lang", "place", "text").toPandas().sort_values("place")
    samples = {lang: " ".join(map(letters_only, texts))[:characters] for lang, texts in rows.groupby("lang")["text"]}
    return train({lang: text for lang, text in samples.items() if text.strip()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of docs (doc_id, text).

    A text that is null or has no letter gets 'und' with score 0.  The score
    tells how far the winner's entropy lies below that of the second best, as
    a share of it: 0 for a tie.  Ties go to the first language in
    alphabetical order.  Other columns are not read.
    """
    rates = np.log2(model.lengths)

    def run(frames):
        for frame in frames:
            for first in range(0, len(frame), 500):
                part = frame.iloc[first:first + 500]
                texts = [letters_only(t) for t in part["text"]]
                entropy = phrase_counts(model, texts) * rates
                names, scores = [], []
                for text, row in zip(texts, entropy):
                    if not text or not len(row):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    best = int(np.argmin(row))
                    second = min(np.delete(row, best), default=np.inf)
                    names.append(model.languages[best])
                    scores.append(float(1 - row[best] / second))
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "lang_pred": names, "score": scores})
    return id_texts(docs).mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
