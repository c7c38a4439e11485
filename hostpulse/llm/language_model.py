"""Scores of texts under a maximum-entropy language model trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hostpulse.llm.arrays import sum_arrays
from hostpulse.llm.common import documents

# Word classes: the end of a text, the most frequent words one by one, and the others by their last letters.
CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
END = 0
SINGLE = 10
SUFFIX_BYTES = 2
# Rows of the weight table, which hashed features share.
BUCKETS = 1 << 14
FEATURES = 3
RATE = 0.4
TOKENS_AT_ONCE = 1 << 12
ROUNDS = 2
# Keeps exponentials finite.
LARGEST_SCORE = 60
# Words with a larger share of all tokens are sent to every task: fewer than 1 / share, at 16 bytes each.
FREQUENT_SHARE = 2.0**-22
# Training tasks for each core; each returns a whole weight table.
TASKS_PER_CORE = 2
# Tokens that a task counts before it passes them on, words that a Python worker remembers, texts per output batch.
COUNTED_TOKENS = 1 << 21
REMEMBERED = 400_000
TEXTS_AT_ONCE = 500


@dataclass
class Words(dict):
    """Codes of words by their bytes: a 57-bit hash, then the word's class. ``single`` has the classes of frequent words by hash."""

    single: dict[int, int] = field(default_factory=dict)

    def __missing__(self, word: bytes) -> int:
        key = xxh64_intdigest(word) >> 7
        at = self.single.get(key)
        code = key << CLASS_BITS | (1 + SINGLE + crc32(word[-SUFFIX_BYTES:]) % (CLASSES - SINGLE - 1) if at is None else at)
        self[word] = code
        return code

    def codes(self, text: str | None) -> np.ndarray:
        """The codes of a text's lower-cased words (A-Z only) and its end, whose hash is 0."""
        if len(self) > REMEMBERED:
            self.clear()
        return np.array([*map(self.__getitem__, (text or "").encode().lower().split()), END], np.int64)


def _contexts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every token the buckets of its features: the word before it, the two words before it, and the one before that (a skip).

    ``starts`` marks the first token of each text, whose context is empty.
    """
    back = np.concatenate([[0], codes[:-1]])
    back[starts] = 0
    far = np.concatenate([[0], back[:-1]])
    far[starts] = 0
    bucket = lambda x: ((x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.uint16)
    return np.stack([bucket(back * 2 + 1), bucket(back * 31 + far * 7 + 2), bucket(far * 2 + 3)])


def _class_chances(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """The softmax over the classes for each column of ``contexts``."""
    scores = weights.take(contexts[0], 0)
    for row in contexts[1:]:
        scores += weights.take(row, 0)
    scores += weights[BUCKETS]
    np.exp(np.minimum(scores, LARGEST_SCORE, out=scores), out=scores)
    scores /= (scores @ np.ones(CLASSES, np.float32))[:, None]
    return scores


def _learn(weights: np.ndarray, bent: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> None:
    """One pass of AdaGrad over the tokens, in place; ``bent`` holds each row's sum of squared slopes."""
    contexts, classes = _contexts(codes, starts), codes & (CLASSES - 1)
    for at in range(0, len(codes), TOKENS_AT_ONCE):
        part, right = contexts[:, at : at + TOKENS_AT_ONCE], classes[at : at + TOKENS_AT_ONCE]
        slope = _class_chances(weights, part)
        slope[np.arange(len(right)), right] -= 1
        for row in part:
            order = np.argsort(row, kind="stable")
            ordered = row[order]
            firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            sums = np.add.reduceat(slope.take(order, 0), firsts, axis=0)
            touched = ordered[firsts]
            bent[touched] += np.einsum("ij,ij->i", sums, sums)
            weights[touched] -= RATE * sums / np.sqrt(bent[touched])[:, None]
        total = slope.sum(0)
        bent[BUCKETS] += total @ total
        weights[BUCKETS] -= RATE * total / np.sqrt(bent[BUCKETS])


def _joined(words: Words, texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, and where each begins."""
    codes = [words.codes(t) for t in texts]
    return np.concatenate(codes), np.cumsum([0, *map(len, codes[:-1])])


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of TEXTS_AT_ONCE at most."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def count_words(texts: DataFrame) -> DataFrame:
    """``(key, class, n)``: how often each word occurs in the column ``text``, by the word's hash."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(), [], 0

        def counted() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes >> CLASS_BITS), pa.array((codes & (CLASSES - 1)).astype(np.int32)), pa.array(n)], ["key", "class", "n"])

        for batch in _text_batches(batches):
            codes, _ = _joined(words, batch.column(0).to_pylist())
            held.append(codes)
            size += len(codes)
            if size >= COUNTED_TOKENS:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    counted = texts.select("text").mapInArrow(of_batches, "key long, class int, n long")
    return counted.groupBy("key").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Model:
    """A trained model: word counts as a table, and what every task needs for scoring."""

    counts: DataFrame
    tokens: int
    distinct: int
    single: dict[int, int]
    weights: np.ndarray
    # log10 of what the counts in each class are divided by.
    class_sizes: np.ndarray
    # Hashes of the frequent words, sorted, and their counts.
    frequent: tuple[np.ndarray, np.ndarray]


def _train_weights(texts: DataFrame, single: dict[int, int]) -> np.ndarray:
    """Class weights after one pass over ``texts`` (id, text), each of ROUNDS rounds taking its share of them.

    In a round every task learns from its own texts, starting from the shared
    weights. A row of the table then moves by the mean of what the tasks that
    used it have learned.
    """
    context = texts.sparkSession.sparkContext
    shape = (BUCKETS + 1, CLASSES)
    weights, bent = np.zeros(shape, np.float32), np.full(BUCKETS + 1, 1e-2, np.float32)
    for number in range(ROUNDS):
        shared = context.broadcast((weights, bent))

        def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            words = Words(single=single)
            before, bent_before = shared.value
            learned, bent_now = before.copy(), bent_before.copy()
            for batch in _text_batches(batches):
                _learn(learned, bent_now, *_joined(words, batch.column(0).to_pylist()))
            return np.concatenate([(learned - before).ravel(), bent_now - bent_before, bent_now != bent_before])

        share = texts.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == number).select("text").coalesce(TASKS_PER_CORE * context.defaultParallelism)
        change = sum_arrays(share, of_task, (BUCKETS + 1) * (CLASSES + 2))
        moved, bent_more, users = np.split(change, [weights.size, weights.size + len(bent)])
        users = np.maximum(users, 1)
        weights = weights + moved.reshape(shape) / users[:, None]
        bent = bent + bent_more / users
    return weights


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model of all texts in ``docs``; null counts as empty.

    The chance of a word is that of its class after the preceding words, by a
    softmax over hashed n-gram and skip features, times its chance within the
    class. The latter softmax has one weight per word, for which its smoothed
    share of the class is the best value, so that it needs no training; it does
    not depend on the preceding words. All contexts share BUCKETS rows of
    weights, however large the corpus is.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = count_words(texts).checkpoint()
    by_class = {r["class"]: (r.n, r.words) for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    tokens, distinct = (sum(v[i] for v in by_class.values()) for i in (0, 1))
    top = counts.where("key <> 0").orderBy(F.desc("n"), "key").limit(SINGLE).collect()
    single = {r.key: i + 1 for i, r in enumerate(top)}

    sizes = np.zeros((CLASSES, 2))
    for number, of_class in by_class.items():
        sizes[number] += of_class
    for r in top:
        sizes[r["class"]] -= (r.n, 1)
    frequent = counts.where((F.col("n") >= tokens * FREQUENT_SHARE) | F.col("key").isin(0, *single)).select("key", "n").toPandas().sort_values("key")
    return Model(
        counts, tokens, distinct, single, _train_weights(texts, single),
        np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1)), (frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)),
    )


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

    Scores are log10 probabilities of the whole text and its end: ``score`` under
    the model, ``base_score`` by smoothed word frequencies alone. A word that is
    not in the training texts has the chance of one unseen word in its class.
    Null texts count as empty and have one token, the end.

    Counts of frequent words are at hand in every task; the other words, none of
    which is a hot key, are joined with the table of counts.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model.single, model.weights, model.class_sizes, *model.frequent))
    columns = {"n_tokens": pa.int64(), "n_known": pa.int64(), "counted": pa.float64(), "modelled": pa.float64(), "rare": pa.list_(pa.int64())}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, weights, class_sizes, keys, n = shared.value
        words = Words(single=single)
        for batch in _text_batches(batches):
            codes, starts = _joined(words, batch.column(2).to_pylist())
            classes, key = codes & (CLASSES - 1), codes >> CLASS_BITS
            contexts = _contexts(codes, starts)
            modelled = np.empty(len(codes))
            for at in range(0, len(codes), TOKENS_AT_ONCE):
                chances = _class_chances(weights, contexts[:, at : at + TOKENS_AT_ONCE])
                modelled[at : at + TOKENS_AT_ONCE] = np.log10(chances[np.arange(len(chances)), classes[at : at + TOKENS_AT_ONCE]])
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            known = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            alone = classes <= SINGLE
            rare = ~known & ~alone
            counted = np.log10(np.where(known, n[at] if len(n) else 0, 0) + 0.5)
            counted[rare] = 0
            modelled += np.where(alone, 0, counted - class_sizes[classes])
            total = lambda x: np.add.reduceat(x, starts)
            offsets = np.concatenate([[0], np.cumsum(total(rare.astype(np.int64)))]).astype(np.int32)
            found = [np.diff([*starts, len(codes)]), total(known.astype(np.int64)), total(counted), total(modelled)]
            arrays = [pa.array(x, t) for x, t in zip(found, columns.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *arrays, pa.ListArray.from_arrays(offsets, key[rare])], ["row", "id", *columns])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(of_batches, f"row long, id {kind}, n_tokens long, n_known long, counted double, modelled double, rare array<long>").checkpoint()
    found = scored.select("row", F.explode("rare").alias("key")).join(model.counts.select("key", "n"), "key", "left")
    found = found.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counted"))
    scored = scored.drop("rare").join(found, "row", "left").fillna(0, ["rare_known", "rare_counted"])
    one = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return scored.select(
        "id", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        (F.col("counted") + F.col("rare_counted") - F.col("n_tokens") * one).alias("base_score"),
        (F.col("modelled") + F.col("rare_counted")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; the rest, by a hash of the id, is held out."""
    docs = documents(spark, data_dir)
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 5 == 1
    model = train(docs.where(~held_out("doc_id")))
    scored = score(docs, model)
    return scored.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
