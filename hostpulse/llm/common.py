"""Steps that several corpus operators share: reading text, skew-safe joins, joins by id."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.sources.tables import read_table

# Keys joined by broadcast in join_groups; bounds what is sent to every executor.
HOT_KEYS = 1000
# Longest table of ids that join_ids broadcasts: some 16 MB for each column.
BROADCAST_IDS = 2_000_000
# Texts that map_texts hands over at once; bounds the memory of a Python worker.
TEXTS_AT_ONCE = 500


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """``text`` with only the letters A-Z lower-cased.

    In pure ASCII text that is what ``lower`` does, which is much faster than
    replacing letter by letter.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Left join ``rows`` with ``groups``, which has one row per ``key``, however many rows a key has.

    The HOT_KEYS groups with the largest ``size`` are broadcast. Their rows then
    go through the second, shuffled join under a key made from column
    ``spread``, so that no partition gathers a hot key. ``groups`` is read
    twice: pass a checkpointed frame. A null key matches nothing.
    """
    values = [c for c in groups.columns if c != key]
    hot = groups.where(F.col(key).isNotNull()).orderBy(F.desc(size), key).limit(HOT_KEYS)
    hot = hot.select(F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    joined = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    served = F.col("_hot_key").isNotNull() | F.col(key).isNull()
    joined = joined.withColumn("_key", F.when(served, F.concat(F.lit("#"), F.xxhash64(spread).cast("string"))).otherwise(F.col(key).cast("string")))
    cold = groups.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("_key"), F.struct(*values).alias("_cold"))
    joined = joined.join(cold, "_key", "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_hot.{c}", f"_cold.{c}").alias(c) for c in values])


def join_ids(docs: DataFrame, table: DataFrame, column: str, how: str) -> DataFrame:
    """``docs`` joined by ``column`` with ``table``, which holds no texts and has one row per id.

    A short table is broadcast so that the texts stay where they are; a longer
    one is joined by a shuffle. ``table`` is read twice: pass a checkpointed
    frame.
    """
    return docs.join(F.broadcast(table) if table.count() <= BROADCAST_IDS else table, column, how)


def map_texts(rows: DataFrame, id_col: str, text_col: str, of_texts: Callable[[list[str]], Sequence[Sequence]], columns: str) -> DataFrame:
    """``id`` and the ``columns`` (a DDL string) that ``of_texts`` computes for each text.

    ``of_texts`` gets a list of texts, null ones as empty, and returns one
    sequence of values per column. Ids pass through untouched, null or not.
    """
    names = [c.split()[0] for c in columns.split(",")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                found = of_texts([t or "" for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found)], ["id", *names])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(of_batches, f"id {kind}, {columns}")
