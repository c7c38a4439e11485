"""Benchmark passages in training documents: enough shared word pairs close together, verified by local alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.common import documents
from hostpulse.sources.tables import read_table

WORD = re.compile(r"\w+")
# Words of the shortest item that is looked for.
SHORTEST = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Characters of benchmark text that are sent to every task at once.
MAX_BENCHMARK = 50_000_000
TEXTS_AT_ONCE = 500


@dataclass
class Seeds:
    """Benchmark items as word numbers, and the grams that lead to them as sorted keys.

    A gram is a pair of neighbouring words, or a single one. Gram ``g`` leads to
    the items ``holders[starts[g]:starts[g + 1]]``. A passage similar enough to
    item ``i`` holds its grams in at least ``needed[i]`` places, none more than
    ``reach[i]`` words from another.
    """

    vocabulary: dict[str, int]
    items: list[np.ndarray]
    keys: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    needed: np.ndarray
    reach: np.ndarray
    singles: bool

    def numbers(self, text: str | None) -> np.ndarray:
        """The words of a text, lower-cased and without punctuation, as numbers; 0 for words of no item."""
        number = self.vocabulary.get
        return np.array([number(w, 0) for w in WORD.findall((text or "").lower())], np.int64)

    def found(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items whose grams are in ``words`` and the positions of these, sorted, each once."""
        keys, at = _pairs(words, len(self.vocabulary) + 1)
        if self.singles:
            known = np.flatnonzero(words)
            keys, at = np.concatenate([keys, words[known]]), np.concatenate([at, known])
        if not len(self.keys) or not len(keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        gram = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[gram] == keys
        gram, at = gram[hit], at[hit]
        sizes = self.starts[gram + 1] - self.starts[gram]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = self.holders[np.repeat(self.starts[gram], sizes) + within] * (len(words) + 1) + np.repeat(at, sizes)
        return np.divmod(np.sort(places), len(words) + 1)


def _pairs(words: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """One number for every pair of neighbouring known words, above those of single words, and its position."""
    at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    return words[at] * base + words[at + 1], at


def index_items(texts: list[str], similarity: float) -> Seeds:
    """The grams to look for, so that no passage of at least ``similarity`` is missed.

    Each error in a copy costs score and parts at most one more pair of
    neighbours. A passage that reaches the score ``s`` for an item of ``n`` words
    therefore keeps at least ``s - n - 1`` pairs. Where that is no pair at all,
    as in very short items, the single words count, of which it has
    ``s / MATCH``. Pairs that many items share lead to much useless work, so up
    to half as many as are needed are left out, and the need falls by as many.
    """
    vocabulary: dict[str, int] = {}
    items = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall((t or "").lower())], np.int64) for t in texts]
    lengths = np.array([len(words) for words in items], np.int64)
    least = MATCH * similarity * lengths
    pairs = np.ceil(least - lengths - 1 - 1e-9).astype(np.int64)
    needed = np.where(pairs > 0, pairs, np.maximum(np.ceil(least / MATCH - 1e-9), 1).astype(np.int64))
    grams = [np.zeros(0, np.int64) if n < SHORTEST else _pairs(words, len(vocabulary) + 1)[0] if p > 0 else words for words, n, p in zip(items, lengths, pairs)]
    keys = np.concatenate([*grams, np.zeros(0, np.int64)])
    holders = np.repeat(np.arange(len(items)), [len(g) for g in grams])

    _, number, shared = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.lexsort((keys, -shared[number], holders))
    keys, holders = keys[order], holders[order]
    # A gram's last place in its item tells how many places go if it is left out.
    rank = np.arange(len(keys)) - np.searchsorted(holders, holders) + 1
    last = np.flatnonzero(np.append((keys[1:] != keys[:-1]) | (holders[1:] != holders[:-1]), True)[: len(keys)])
    keys, holders, rank = keys[last], holders[last], rank[last]
    out = rank <= needed[holders] // 2
    left_out = np.zeros(len(items), np.int64)
    np.maximum.at(left_out, holders[out], rank[out])
    keys, holders = keys[~out], holders[~out]
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    # A passage is longer than the item by the words put in, each of which costs score.
    reach = np.floor(lengths + (MATCH * lengths - least) / -GAP + 1e-9).astype(np.int64)
    return Seeds(vocabulary, items, distinct, np.append(starts, len(keys)), holders[order], needed - left_out, reach, bool(((pairs <= 0) & (lengths >= SHORTEST)).any()))


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """The Smith-Waterman score of the best local alignment of two word sequences, as a part of a perfect one's."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Gaps along the passage: the best score to the left, less a step for each word skipped.
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, row.max())
    return best / (MATCH * len(item)) if len(item) else 0.0


def matches(words: np.ndarray, seeds: Seeds) -> list[tuple[int, float]]:
    """Items of which a text holds as many grams close together as a copy needs, with the best similarity of any passage of it."""
    item, at = seeds.found(words)
    if not len(item):
        return []
    end = np.arange(len(item)) + seeds.needed[item] - 1
    last = np.minimum(end, len(item) - 1)
    close = np.flatnonzero((end < len(item)) & (item[last] == item) & (at[last] - at < seeds.reach[item]))
    windows: dict[int, list[list[int]]] = {}
    for number, first, final in zip(item[close].tolist(), at[close].tolist(), at[last[close]].tolist()):
        reach = int(seeds.reach[number])
        start, stop = max(0, final - reach + 1), first + reach
        spans = windows.setdefault(number, [])
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return [(i, max(alignment(seeds.items[i], words[a:b]) for a, b in spans)) for i, spans in windows.items()]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.6
) -> DataFrame:
    """``(id, item_id, similarity)`` for every benchmark item that a document holds, whole or edited.

    Wherever a document holds as many of an item's word pairs as any passage of
    at least ``similarity`` must, the item is aligned with the document's words;
    ``similarity`` is the alignment's score as a part of that of an exact copy.
    Case and punctuation don't count. Null texts count as empty, and items of
    fewer than SHORTEST words match nothing. Repeated rows and null ids give
    rows like any others, and an empty table on either side gives an empty
    result. The documents are never shuffled. They are read once for every
    MAX_BENCHMARK characters of benchmark text, whose items are looked for
    part by part.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    parts = max(1, ceil((items.agg(F.sum(F.char_length("text"))).first()[0] or 0) / MAX_BENCHMARK))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    return reduce(DataFrame.unionByName, [_find_items(texts, items.where(part == i), similarity) for i in range(parts)])


def _find_items(texts: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """``find_benchmark`` for ``items`` (``item, text``) that fit in every task's memory."""
    context, kind = texts.sparkSession.sparkContext, items.schema["item"].dataType.simpleString()
    items = items.toArrow()
    seeds = context.broadcast(index_items(items["text"].to_pylist(), similarity))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [(i, *m) for i, t in enumerate(part.column(1)) for m in matches(seeds.value.numbers(t.as_py()), seeds.value) if m[1] >= similarity]
                rows, numbers, scores = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(scores, pa.float64())], ["id", "number", "similarity"])

    found = texts.mapInArrow(of_batches, f"id {texts.schema["id"].dataType.simpleString()}, number int, similarity double")
    names = texts.sparkSession.createDataFrame(list(enumerate(items["item"].to_pylist())), f"number int, item_id {kind}")
    return found.join(F.broadcast(names), "number").select("id", "item_id", "similarity")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how closely it is copied."""
    found = find_benchmark(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
