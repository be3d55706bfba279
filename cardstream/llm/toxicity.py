"""Toxic documents, scored sentence by sentence.

Only whole documents are labelled, so the model learns which sentences offend
by itself (multiple-instance learning): each sentence gets a probability from
its words and word stems, and a document is toxic if at least one sentence is (noisy-or).
The gradient of the document's likelihood reaches the sentences in proportion
to their share in it.  Scoring a text also tells where its offending sentences
stand.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.tables import fold, id_texts, stored
from cardstream.session import read_table

#: Labelled documents that training reads at most; more change the weights little.
TRAINING_DOCUMENTS = 6_000
#: A feature needs this many toxic training documents to get a weight.
LEAST_DOCUMENTS = 5
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Longer words also count by their first letters, which inflected and compound forms share.
STEM = 4


def features(lowered: str) -> set[str]:
    """Distinct words of a lower-case text, and the stems of the longer ones marked with a star."""
    words = set(_WORD.findall(lowered))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


class ToxicityModel(NamedTuple):
    """Log-odds of a sentence: the bias plus the weights of its distinct known features."""

    weights: dict[str, float]
    bias: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of each sentence that has a feature with a weight."""
        known, out = self.weights.keys(), []
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters grow when lowered, which would shift the spans
            lowered = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        if known.isdisjoint(features(lowered)):
            return out
        for span in _SENTENCE.finditer(lowered):
            found = known & features(span[0])
            if found:
                odds = self.bias + sum(self.weights[w] for w in sorted(found))
                out.append((span.start(), span.end(), float(1 / (1 + np.exp(-odds)))))
        return out

    def score(self, text: str | None) -> float:
        """Probability that at least one sentence of the text is toxic."""
        clean = 1.0
        for _, _, p in self.sentences(text or ""):
            clean *= 1 - p
        return 1 - clean


def train(texts: list[str], toxic: list[int], rounds: int = 400, rate: float = 0.1,
          shrink: float = 2e-4) -> ToxicityModel:
    """Fit the noisy-or likelihood of document labels by gradient steps (Adam with an L1 penalty).

    Only features seen more often in toxic documents than chance explains get
    a weight; sentences without any of them count as harmless.
    """
    lowered = [(t or "").lower() for t in texts]
    hits = Counter(w for t, y in zip(lowered, toxic) if y for w in features(t))
    hits = {w: n for w, n in hits.items() if n >= LEAST_DOCUMENTS}
    counts = Counter(w for t in lowered for w in features(t) & hits.keys())
    share = sum(toxic) / max(1, len(toxic))
    marked = sorted(w for w, n in counts.items() if hits[w] > n * share + 3 * (n * share * (1 - share)) ** 0.5)
    place = {w: i for i, w in enumerate(marked)}
    word, sentence, owner = [], [], []
    for doc, text in enumerate(lowered):
        for s in _SENTENCE.findall(text):
            found = [place[w] for w in features(s) & place.keys()]
            if found:
                word += found
                sentence += [len(owner)] * len(found)
                owner.append(doc)
    if not owner:
        return ToxicityModel({}, -20.0)
    word, sentence, owner = map(np.array, (word, sentence, owner))
    label = np.array(toxic, float)
    theta = np.append(np.zeros(len(marked)), -3.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = theta[-1] + np.bincount(sentence, theta[word], len(owner))
        p = 1 / (1 + np.exp(-odds))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(label))
        document = np.clip(-np.expm1(clean), 1e-6, 1)
        # d log-likelihood / d odds of a sentence
        pull = np.where(label[owner] == 1, (1 - document[owner]) / document[owner], -1.0) * p
        slope = np.append(np.bincount(word, pull[sentence], len(marked)), pull.sum()) / len(label)
        slope[:-1] -= shrink * np.sign(theta[:-1])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = {w: float(x) for w, x in zip(marked, theta) if abs(x) > 0.05}
    return ToxicityModel(weights, float(theta[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most `limit` rows of docs (doc_id, text) that labels (doc_id, toxic) covers.

    The rows with the smallest hash of their doc_id are taken, so the choice
    depends neither on order nor on partitioning.  Null texts count as empty.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # Stored, the choice is known to be small, and the texts stay where they are.
    rows = id_texts(docs).join(stored(chosen, "toxicity_labels"), "doc_id").select("text", "toxic").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, sentences) for each row of docs (doc_id, text).

    `sentences` lists the start, end and score of those at 0.5 or above, in
    characters.  Null and empty texts score 0.  Other columns are not read.
    """
    def run(frames):
        for frame in frames:
            found = [model.sentences(t or "") for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"),
                "score": [1 - float(np.prod([1 - p for _, _, p in s])) for s in found],
                "sentences": [[dict(start=a, end=b, score=p) for a, b, p in s if p >= 0.5] for s in found]})
    return id_texts(docs).mapInPandas(
        run, "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences")
