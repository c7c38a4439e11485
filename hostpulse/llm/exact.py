"""Exact duplicates by progressive refinement, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.common import ascii_lower, documents, join_groups

# Characters hashed before a text is read in full.
PREFIX_CHARS = 256
# Most (length, prefix hash) groups that are broadcast: 16 bytes each.
BROADCAST_GROUPS = 1_000_000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalise=ascii_lower, digest_all: bool = False) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if ``normalise`` (a function of a column) makes them so;
    null counts as empty. Of equal texts the row with the largest id is kept.
    Rows are grouped by the normalised text's byte length and a hash of its beginning, and only
    in groups that then still have several rows is the whole text hashed;
    elsewhere ``text_sha256`` is null, unless ``digest_all`` asks for it. No text
    is shuffled. Rows with a null id take part, but are kept only if no equal
    text has an id, and then all of them are.
    """
    text = F.coalesce(normalise(F.coalesce(F.col(text_col), F.lit(""))), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.octet_length("text").alias("bytes"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"))
    alike = rows.groupBy("bytes", "prefix").agg(F.count("*").alias("alike")).where("alike > 1").checkpoint()
    # Beyond the bound, hashing every text is cheaper than shuffling the texts to their groups.
    if alike.count() <= BROADCAST_GROUPS:
        rows = rows.join(F.broadcast(alike), ["bytes", "prefix"], "left")
    else:
        rows = rows.withColumn("alike", F.lit(2))
    wanted: Column = F.lit(True) if digest_all else F.col("alike").isNotNull()
    digests = rows.select("id", F.when(wanted, F.sha2("text", 256)).alias("text_sha256"), F.col("alike").isNotNull().alias("candidate")).checkpoint()

    groups = digests.where("candidate").groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1").checkpoint()
    found = join_groups(digests, groups, "text_sha256", "group_size", "id")
    keep = F.coalesce("keep_id", "id")
    return found.select("id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays among equal texts, and its text's SHA-256."""
    return exact_duplicates(documents(spark, data_dir), digest_all=True).withColumnRenamed("id", "doc_id")
