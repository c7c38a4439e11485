"""Toxic texts by a linear classifier of character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.arrays import sum_arrays
from hostpulse.llm.common import documents, map_texts
from hostpulse.sources.tables import read_table

NGRAMS = (3, 4, 5)
HASH_BITS = 20
# Features that the classifier keeps, those whose ratio is furthest from chance.
FEATURES = 1 << 14
# Labelled texts that it is fitted on at most, and those that one task fits.
TRAINING_TEXTS = 20_000
TEXTS_PER_TASK = 5_000
EPOCHS = 8
RATE = 0.3
DECAY = 1e-4
# Characters whose n-grams are hashed at once; bounds memory on very long texts.
CHARS_AT_ONCE = 1 << 18


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashed character n-grams of the lower-cased text, repeats included, in arrays of limited length."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[at : at + CHARS_AT_ONCE + max(NGRAMS) - 1]
        mixed = np.zeros(len(part), np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            if len(part) < n:
                break
            mixed = mixed[: len(part) - n + 1] * np.uint32(0x9E3779B1) + part[n - 1 :] + np.uint32(n)
            if n in NGRAMS:
                yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS)


@dataclass
class Model:
    """A linear model: ``number`` maps a hash to its feature (0: none), and a text's features add their ``weights``.

    The sum is divided by the root of their number, so that long texts don't score higher for their length.
    """

    number: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, text: str) -> np.ndarray:
        """The distinct features in ``text``."""
        found = [self.number[h] for h in ngram_hashes(text)]
        found = np.concatenate(found) if found else np.zeros(0, self.number.dtype)
        seen = np.zeros(len(self.weights), bool)
        seen[found] = True
        seen[0] = False
        return np.flatnonzero(seen)

    def score(self, text: str) -> float:
        """The probability that ``text`` is toxic."""
        found = self.features(text)
        margin = self.bias + float(self.weights[found].sum()) / np.sqrt(len(found) or 1)
        return float(1 / (1 + np.exp(-np.clip(margin, -40, 40))))


def _counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Texts of each label in which each hash occurs, and their numbers."""
    counts = np.zeros((2, (1 << HASH_BITS) + 1), np.float32)
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = list(ngram_hashes(text or ""))
            if hashes:
                counts[label][np.unique(np.concatenate(hashes))] += 1
            counts[label][-1] += 1
    return counts.ravel()


def _selected(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash-to-feature table and log-count ratio of the features whose ratio is furthest from chance."""
    clean, toxic = counts.reshape(2, -1)
    ratio = np.log((toxic[:-1] + 1) / (toxic[-1] + 2)) - np.log((clean[:-1] + 1) / (clean[-1] + 2))
    surprise = np.abs(ratio) / np.sqrt(1 / (toxic[:-1] + 1) + 1 / (clean[:-1] + 1))
    best = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])
    number = np.zeros(1 << HASH_BITS, np.uint16)
    number[best] = np.arange(1, len(best) + 1)
    return number, np.concatenate([[0], ratio[best]]).astype(np.float32)


def _fit(rows: list[tuple[np.ndarray, int]], ratio: np.ndarray) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on the scaled features, by AdaGrad."""
    weights, bent, bias, bias_bent = np.zeros(len(ratio)), np.full(len(ratio), 1e-2), 0.0, 1e-2
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            found, label = rows[i]
            x = ratio[found] / np.sqrt(len(found) or 1)
            gap = 1 / (1 + np.exp(-np.clip(bias + x @ weights[found], -40, 40))) - label
            slope = gap * x + DECAY * weights[found]
            bent[found] += slope * slope
            weights[found] -= RATE * slope / np.sqrt(bent[found])
            bias_bent += gap * gap
            bias -= RATE * gap / np.sqrt(bias_bent)
    return np.append(weights, bias)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model of the texts that ``labels`` (an id and 0 or 1) marks.

    It is fitted on TRAINING_TEXTS labelled texts at most, chosen by a hash of
    their ids. Null labels and ids are left out. Parts of the sample are fitted
    apart and their weights averaged. Without labels every score is 0.5.
    """
    sample = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    sample = sample.orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_TEXTS).checkpoint()
    tasks = max(1, ceil(sample.count() / TEXTS_PER_TASK))
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(F.broadcast(sample), id_col)
    texts = texts.select("_text", "_label").repartition(tasks).checkpoint()
    number, ratio = _selected(sum_arrays(texts, _counts, 2 * ((1 << HASH_BITS) + 1)))
    model = Model(number, np.zeros(len(ratio), np.float32), 0.0)

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rows = [(model.features(text or ""), label) for b in batches for text, label in zip(*(c.to_pylist() for c in b.columns))]
        return np.append(_fit(rows, ratio), 1)

    *weights, bias, fitted = sum_arrays(texts, of_task, len(ratio) + 2)
    return Model(number, np.array(weights, np.float32) * ratio / max(fitted, 1), float(bias / max(fitted, 1)))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``: the probability that its whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, text_col, lambda texts: [[shared.value.score(t) for t in texts]], "score double")


def held_out(id_col: str):
    """Whether a row is kept from training: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """A model of ``docs`` by the labels table's ``toxic`` marks, without the rows held out."""
    return train(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a model trained on three quarters of the labels."""
    docs = documents(spark, data_dir)
    scored = score_texts(docs, train_on_labels(spark, docs, data_dir))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
