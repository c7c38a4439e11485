"""Text quality by the votes of the most similar labelled texts, in a latent space of how texts are written."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.arrays import sum_arrays
from hostpulse.llm.common import documents, map_texts
from hostpulse.llm.toxicity import held_out
from hostpulse.sources.tables import read_table

# Lengths of the character-class n-grams that are a text's terms, and the number of their hash values as a power of two.
NGRAMS = (1, 2, 3, 4)
TERM_BITS = 13
TERMS = 1 << TERM_BITS
# Directions of the latent space, spare ones while it is searched, and passes over the labelled texts to find it.
DIRECTIONS = 64
SPARE = 8
PASSES = 4
# Labelled texts that vote, at most.
LABELLED_TEXTS = 10_000
# Texts whose votes count, and how fast a vote fades with falling similarity.
NEIGHBOURS = 15
FADING = 4
# Similarities this close count as equal.
EQUAL = 1e-5
# Characters whose terms are counted at once; bounds memory on very long texts.
CHARS_AT_ONCE = 1 << 18


def _character_classes() -> np.ndarray:
    """Class of each code point below U+3000: upper case, lower case, digit, other letter or space; other characters stand for themselves."""
    classes = np.arange(0x3000, dtype=np.uint32) + 8
    for code in range(0x3000):
        c = chr(code)
        for number, belongs in enumerate((c.isupper(), c.islower(), c.isdigit(), c.isalpha(), c.isspace() and c != "\n")):
            if belongs:
                classes[code] = number
                break
    return classes


CLASSES = _character_classes()


def term_shares(text: str) -> np.ndarray:
    """The share of each term among the terms of ``text``; all zero for an empty text.

    Terms are hashed n-grams of character classes, so they tell how a text is
    written (sentences, shouting, menus, stray symbols), not what it is about.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(TERMS, np.float32)
    for at in range(0, len(codes), CHARS_AT_ONCE):
        part = CLASSES[np.minimum(codes[at : at + CHARS_AT_ONCE + max(NGRAMS) - 1], len(CLASSES) - 1)]
        mixed = np.zeros(len(part), np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            if len(part) < n:
                break
            mixed = mixed[: len(part) - n + 1] * np.uint32(0x9E3779B1) + part[n - 1 :] + np.uint32(n)
            # N-grams that begin in the overlap are counted with the next part.
            hashes = ((mixed[:CHARS_AT_ONCE] ^ (mixed[:CHARS_AT_ONCE] >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - TERM_BITS)
            counts += np.bincount(hashes, minlength=TERMS)
    return counts / max(counts.sum(), 1)


@dataclass
class Voters:
    """Labelled texts as unit vectors of a latent space, and ``projection`` from term shares to that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, texts: list[str]) -> np.ndarray:
        """The unit vector of each text; zero for texts without terms."""
        found = np.stack([term_shares(t) for t in texts]) @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[str]) -> np.ndarray:
        """How much of the votes of the NEIGHBOURS labelled texts nearest by cosine, each weighted by its similarity, is for label 1.

        Texts as near as the last of them vote too. If no labelled text is similar, all vote alike; without any, the score is 0.5.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosine = self.place(texts) @ self.vectors.T
        voting = min(NEIGHBOURS, len(self.labels))
        last = np.partition(cosine, -voting, axis=1)[:, -voting, None]
        votes = np.where(cosine >= last - EQUAL, np.maximum(cosine, 0), 0) ** FADING
        given = votes.sum(axis=1)
        return np.where(given > 0, np.clip(votes @ self.labels / np.where(given > 0, given, 1), 0, 1), self.labels.mean())


def _sparse_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label, terms and their shares of each labelled text."""
    for batch in batches:
        ids, texts, labels = batch.columns
        shares = [term_shares(t or "") for t in texts.to_pylist()]
        terms = [np.flatnonzero(s) for s in shares]
        found = [pa.array([t.tolist() for t in terms], pa.list_(pa.int32())), pa.array([s[t].tolist() for s, t in zip(shares, terms)], pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays([ids, labels, *found], ["id", "label", "terms", "shares"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for terms, shares in zip(batch["terms"], batch["shares"]):
            yield terms.values.to_numpy(), shares.values.to_numpy()


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Voters:
    """Voters from the texts that ``labels`` (an id and 0 or 1) marks.

    At most LABELLED_TEXTS of them vote, chosen by a hash of their ids. Null
    labels and ids are left out; an id that is labelled twice votes twice. The
    latent space holds the leading right singular vectors of the labelled
    texts' term shares, weighted by how few texts hold a term. It is found by
    subspace iteration, with the products summed over all tasks.
    """
    sample = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    sample = sample.orderBy(F.xxhash64(id_col), id_col, "_label").limit(LABELLED_TEXTS).checkpoint()
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(F.broadcast(sample), id_col)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = texts.select(id_col, "_text", "_label").mapInArrow(_sparse_shares, f"id {kind}, label int, terms array<int>, shares array<float>").checkpoint()

    def texts_with_term(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        held = np.zeros(TERMS + 1)
        for terms, _ in _rows(batches):
            held[terms] += 1
            held[-1] += 1
        return held

    held = sum_arrays(rows.select("terms", "shares"), texts_with_term, TERMS + 1).astype(np.float64)
    rarity = np.log((held[-1] + 1) / (held[:-1] + 1)) + 1e-3
    width = DIRECTIONS + SPARE
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((TERMS, width)))[0]
    for _ in range(PASSES):
        weighted = (space * rarity[:, None]).astype(np.float32)

        def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((TERMS, width), np.float32)
            for terms, shares in _rows(batches):
                total[terms] += np.outer(shares, shares @ weighted[terms])
            return total.ravel()

        image = sum_arrays(rows.select("terms", "shares"), products, TERMS * width).reshape(TERMS, width).astype(np.float64)
        space, scale, _ = np.linalg.svd(image * rarity[:, None], full_matrices=False)
    projection = (space[:, :DIRECTIONS] * (scale[:DIRECTIONS] > 0) * rarity[:, None]).astype(np.float32)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [(shares @ projection[terms]).tolist() for terms, shares in _rows([batch])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(vectors, pa.list_(pa.float32()))], ["id", "label", "vector"])

    voters = sorted(((r.id, r.label, r.vector) for r in rows.mapInArrow(placed, f"id {kind}, label int, vector array<float>").collect()))
    vectors = np.array([v for _, _, v in voters], np.float32).reshape(-1, DIRECTIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return Voters(projection, vectors, np.array([label for _, label, _ in voters], np.float32))


def score_texts(docs: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``: the probability that its whole text has label 1.

    Null counts as empty. Repeated rows and null ids are scored like any other; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    return map_texts(docs, id_col, text_col, lambda texts: [shared.value.score(texts).astype(np.float64)], "score double")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, by the votes of texts from three quarters of the labels."""
    docs = documents(spark, data_dir)
    voters = train(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = score_texts(docs, voters)
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
