"""The corpus pipeline: from raw documents to a clean, mixed and sharded training set.

STAGES lists the steps in order. Each is a function of (spark, docs, data_dir),
where docs has the columns of the documents table, and returns what the next
step works on; the last adds each record's shard and its place there.
``run`` applies them all, writing each result to the shared work folder, so
that a lost executor costs one step's tasks and not the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.llm.common import documents, join_ids
from hostpulse.llm.decontamination import find_benchmark
from hostpulse.llm.mixing import mix_sources, word_count
from hostpulse.llm.sharding import assign_shards
from hostpulse.llm.simhash import near_duplicates
from hostpulse.llm.toxicity import score_texts, train_on_labels
from hostpulse.session import new_work_dir
from hostpulse.sources.tables import read_table

TOXIC = 0.3
SHARDS = 40
# The column that tells rows apart within a stage.
KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key in column KEY that only rows equal in all columns share.

    Ids may be missing, or given to several texts. Keys sort by id, missing ones last.
    """
    values = [v for c in docs.columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(*values).alias("row_hash"), F.xxhash64("text").alias("text_hash"))
    return docs.withColumn(KEY, key)


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose key is in column ``id`` of ``rejected``."""
    return join_ids(keyed, rejected.select(F.col("id").alias(KEY)).distinct().checkpoint(), KEY, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels table does not find toxic."""
    keyed = _keyed(docs)
    return _without(keyed, score_texts(keyed, train_on_labels(spark, docs, data_dir), KEY).where(F.col("score") >= TOXIC)).drop(KEY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id."""
    keyed = _keyed(docs)
    found = near_duplicates(keyed, KEY).select("id", (F.col("id") != F.col("component_id")).alias("spare")).checkpoint()
    kept = _without(keyed, found.where("spare"))
    # Rows equal in all columns share a key; one of them stays.
    repeated = found.where("NOT spare").groupBy("id").count().where("count > 1").select(F.col("id").alias(KEY)).checkpoint()
    if not repeated.isEmpty():
        kept = join_ids(kept, repeated, KEY, "left_anti").union(join_ids(kept, repeated, KEY, "left_semi").dropDuplicates([KEY]))
    return kept.drop(KEY)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    keyed = _keyed(docs)
    return _without(keyed, find_benchmark(keyed, read_table(spark, data_dir, "benchmark"), KEY)).drop(KEY)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    Rows equal in all columns, of which the stages before leave only one, are taken equally often.
    """
    keyed = _keyed(docs)
    mixed = mix_sources(keyed, word_count(F.col("text")), id_col=KEY, even_lengths=False)
    copies = mixed.groupBy(F.col("id").alias(KEY)).agg(F.max("copies").cast("int").alias("copies")).checkpoint()
    taken = join_ids(keyed.select(KEY, F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc")), copies, KEY, "inner")
    return taken.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All records with their shard and their place in it; shards have nearly equal bytes."""
    # Copies of a document are told apart by number.
    same = Window.partitionBy("record").orderBy("doc_id")
    numbered = docs.select(F.xxhash64("doc_id", "text").alias("record"), "doc_id", F.struct("*").alias("doc"))
    numbered = numbered.select("record", F.row_number().over(same).alias("copy"), "doc")
    placed = assign_shards(numbered.select(F.struct("record", "copy").alias("id"), F.col("doc.text").alias("text")), SHARDS, "id")
    placed = placed.select("id.record", "id.copy", "shard", "slot")
    return numbered.join(placed, ["record", "copy"]).select("doc.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table in ``data_dir``; the records of the training set with their shards."""
    docs = documents(spark, data_dir)
    folder = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
