"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hostpulse.llm.common import documents, join_groups, map_texts
from hostpulse.llm.components import connected_components

BITS = 64
SEED = 42
# Shingle hashes whose bits are counted at once; bounds memory on very long texts.
HASHES_AT_ONCE = 1 << 16
# Buckets with more fingerprints than this are divided by longer keys, of up to so many blocks.
CROWDED = 200
MOST_BLOCKS = 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number: a bit is 1 if more than half of the shingles' hashes have it.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends], ends[shingle_words - 1 :])) or [(0, len(joined) + 1)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans[i : i + HASHES_AT_ONCE]], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row of ``docs``."""
    return map_texts(docs, id_col, text_col, lambda texts: [[fingerprint(t, shingle_words) for t in texts]], "fingerprint long")


def _shared_keys(blocks: int, max_distance: int) -> list[int]:
    """Bit masks of every choice of all but ``max_distance`` of ``blocks`` blocks, as signed 64-bit numbers."""
    cuts = [i * BITS // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    chosen = (sum(c) for c in combinations(masks, blocks - max_distance))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``prints`` once per mask, with the mask's number and the bits that it selects."""
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    return prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.part", "key.bits")


def close_pairs(prints: DataFrame, max_distance: int = 2, blocks: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that link all distinct ``fingerprint`` values within ``max_distance`` bits.

    Cut into blocks, two such fingerprints differ in at most ``max_distance``
    blocks and agree in the others, so joining on every choice of agreeing
    blocks finds each pair; its distance is then verified. The fingerprints in a
    bucket of more than CROWDED are not paired off but keyed again with twice as
    many blocks, whose keys are longer. With MOST_BLOCKS blocks of four bits, a
    bucket holds ``16 ** max_distance`` fingerprints at most.
    """
    keyed = _keyed(prints, _shared_keys(blocks, max_distance))
    sizes = keyed.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["part", "bits"]).checkpoint()

    small = shared if blocks >= MOST_BLOCKS else shared.where(F.col("n") <= CROWDED)
    left = small.select("part", "bits", F.col("fingerprint").alias("a"))
    right = small.select("part", "bits", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = left.join(right, ["part", "bits"]).where((F.col("a") < F.col("b")) & near).select("a", "b")

    if blocks >= MOST_BLOCKS:
        return pairs
    crowded = shared.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    return pairs if crowded.isEmpty() else pairs.union(close_pairs(crowded, max_distance, 2 * blocks))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row: documents linked by close fingerprints.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over such links. Equal
    fingerprints are one vertex, so copies never multiply. Null and empty texts
    share the fingerprint 0. Rows with a null id get their group's component; an
    empty table gives no rows; other columns of ``docs`` are ignored.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_distance)).checkpoint()
    linked = distinct.join(linked, distinct.fingerprint == linked.vertex).select("fingerprint", "first_id", "component")
    roots = linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    linked = join_groups(linked, roots, "component", "members", "fingerprint").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select("fingerprint", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return join_groups(prints, groups.checkpoint(), "fingerprint", "n", "id").select("id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints within two bits."""
    found = near_duplicates(documents(spark, data_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
