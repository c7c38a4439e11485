"""Mixing sources to target sizes by entropy balancing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.llm.common import documents, join_groups
from hostpulse.operators.ordering import number_rows

# Targets given source by source name them one by one, so their number is a setting, not data.
MAX_NAMED_SOURCES = 100_000
MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-6
# Documents of one source and size that are ranked in one window.
RANKED_TOGETHER = 10_000
# How weighted sources share a mix: their weights, repeating, and the mix's size in parts of the whole.
WEIGHTS, SHARE = (5, 2, 1), 1.5


def capped_shares(weights: dict, caps: dict, total: float) -> dict:
    """``total`` divided in proportion to ``weights``, where no key gets more than its cap; the excess is shared again."""
    shares, left, open_keys = {}, total, dict(weights)
    while open_keys:
        unit = left / sum(open_keys.values())
        full = [k for k, w in open_keys.items() if w * unit >= caps[k]]
        if not full:
            return shares | {k: w * unit for k, w in open_keys.items()}
        for k in full:
            shares[k] = float(caps[k])
            left -= caps[k]
            del open_keys[k]
    return shares


def _named_targets(sources: DataFrame, target_of) -> DataFrame:
    """``sources`` with the ``target`` that ``target_of`` gives each in a dict."""
    found = sources.select("key", "total").limit(MAX_NAMED_SOURCES + 1).collect()
    if len(found) > MAX_NAMED_SOURCES:
        raise ValueError(f"more than {MAX_NAMED_SOURCES} sources cannot be named one by one: share by weight instead")
    name = {k: None if k == "null" else k[1:] for k, _ in found}
    wanted = target_of({name[k]: total for k, total in found})
    table = sources.sparkSession.createDataFrame([(k, float(wanted[name[k]])) for k in name], "key string, target double")
    return sources.join(F.broadcast(table), "key")


def _shared_targets(sources: DataFrame, most: int) -> DataFrame:
    """``sources`` with the ``target`` of :func:`weighted_targets`, for any number of sources."""
    # Keys sort as their sources do, null last.
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("row_no") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    weighted = number_rows(sources, ["key"]).withColumn("weight", weight).drop("row_no").checkpoint()
    words, weights = weighted.agg(F.sum("total"), F.sum("weight")).first()
    unit, filled = SHARE * (words or 0) / (weights or 1), 0
    while True:
        full = F.col("weight") * unit >= most * F.col("total")
        n, held, left = weighted.agg(F.count_if(full), F.sum(F.when(full, F.col("total"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == filled or not left:
            break
        unit, filled = (SHARE * words - most * held) / left, n
    return weighted.withColumn("target", F.least(F.col("weight") * unit, (most * F.col("total")).cast("double"))).drop("weight")


def _tilted(strata: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """``sources`` with the tilt ``b`` at which document rates ``most / (1 + (most - 1) * exp(-b * size / mean))`` meet their targets.

    These are the rates closest to one copy of each document, in relative
    entropy, that give a source its tokens. Newton's method solves the dual, one
    variable per source: each step sums gradient and curvature over ``strata``.
    A step that leaves the interval known to hold the solution is replaced by
    halving or widening the interval.
    """
    inner = (F.col("target") > 0) & (F.col("target") < most * F.col("total"))
    unknown = F.lit(None).cast("double")
    state = sources.select("*", F.lit(0.0).alias("b"), unknown.alias("low"), unknown.alias("high"), inner.alias("open")).checkpoint()
    x = F.col("size") * F.col("docs") / F.col("total")
    rate = _rate(most)
    for _ in range(MAX_NEWTON_STEPS):
        unsolved = state.where("open")
        if unsolved.isEmpty():
            break
        sums = strata.join(unsolved.select("key", "docs", "total", "b"), "key").groupBy("key").agg(
            F.sum(rate * F.col("n") * x).alias("got"), F.sum(rate * (1 - rate / most) * F.col("n") * x * x).alias("bend")
        )
        wanted = F.col("docs") * F.col("target") / F.col("total")
        step = state.join(sums, "key", "left").withColumn("gap", wanted - F.col("got"))
        step = step.withColumn("low", F.when(F.col("gap") > 0, F.col("b")).otherwise(F.col("low")))
        step = step.withColumn("high", F.when(F.col("gap") < 0, F.col("b")).otherwise(F.col("high")))
        reach = 4 * F.greatest(F.abs("b"), F.lit(1.0))
        low, high = F.coalesce("low", F.col("b") - reach), F.coalesce("high", F.col("b") + reach)
        newton = F.col("b") + F.try_divide("gap", "bend")
        moved = F.when((newton > low) & (newton < high), newton).when(F.col("low").isNull(), low).when(F.col("high").isNull(), high).otherwise((low + high) / 2)
        more = F.col("open") & (F.abs("gap") > TOLERANCE * wanted)
        state = step.select(*sources.columns, F.when(more, moved).otherwise(F.col("b")).alias("b"), "low", "high", more.alias("open")).checkpoint()
    return state.select(*sources.columns, "b")


def _rate(most: int):
    """The rate of documents of a size under their source's tilt ``b``; without a tilt one copy, or half of one if that is the most."""
    x = F.col("size") * F.col("docs") / F.greatest("total", F.lit(1))
    return F.lit(float(most)) / (1 + max(most - 1, 1) * F.exp(-F.col("b") * x))


def _round_source(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """A source's strata with ``copies``, the whole number of copies that their documents get together.

    They are rounded from the longest documents to the shortest, and what one
    takes too much or too little is made up by the next.
    """
    rows = rows.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, docs, rate in zip(rows["size"], rows["n"], rows["rate"]):
        owed += rate * docs * size
        take = min(max(round(owed / size), 0), most * docs) if size else min(round(rate * docs), most * docs)
        owed -= take * size
        copies.append(take)
    return rows.assign(copies=copies).drop(columns="rate")


def mix_sources(
    docs: DataFrame, size, target_of=None, id_col: str = "doc_id", source_col: str = "source", most: int = 2, even_lengths: bool = True
) -> DataFrame:
    """``(id, size, source_size, target, copies)`` for every row: how often a mix takes each document.

    ``size`` is a column expression, a document's tokens. ``target_of`` gets a
    dict of every source's total size and returns the tokens wanted of each;
    without it, any number of sources share the mix as in
    :func:`weighted_targets`. No document is taken more than ``most`` times, so
    a target above ``most`` times its source's size is met as far as that allows.
    The copies of a source add up to its target to within about one short document.

    With ``even_lengths``, all documents of a source are taken at one rate.
    Without, entropy balancing holds the tokens alone and rates are tilted by
    length: a source to be cut gives up long documents first and so keeps as
    many as it can, and one to be enlarged repeats long documents first.

    Reruns agree: a hash of the id decides between documents of one source and
    size. A null source is a source of its own. Documents of size 0 count
    towards no target. A null size counts as 0. Repeated rows and rows without
    an id each count as a document. An empty table gives no rows.
    """
    key = F.when(F.col(source_col).isNull(), "null").otherwise(F.concat(F.lit("="), F.col(source_col)))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    # Rows without an id are told apart by their place.
    lot = F.when(F.col("id").isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64("id", F.lit("lot")))
    rows = rows.withColumn("lot", lot).checkpoint()
    strata = rows.groupBy("key", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = strata.groupBy("key").agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("size")).alias("total")).checkpoint()
    sources = _named_targets(sources, target_of) if target_of else _shared_targets(sources, most)
    if even_lengths:
        rate = F.coalesce(F.try_divide("target", "total"), F.lit(0.0))
    else:
        sources, rate = _tilted(strata, sources, most), _rate(most)
    rate = F.when(F.col("target") <= 0, 0.0).when(F.col("target") >= most * F.col("total"), F.when(F.col("total") > 0, float(most)).otherwise(0.0)).otherwise(rate)

    held = strata.join(sources, "key").select("key", "size", "n", F.col("total").alias("source_size"), "target", rate.alias("rate"))
    rounded = held.groupBy("key").applyInPandas(lambda of_source: _round_source(of_source, most), "key string, size long, n long, source_size long, target double, copies long")
    rounded = rounded.select(F.concat_ws(" ", "size", "key").alias("stratum"), "n", "source_size", "target", "copies").checkpoint()
    rows = join_groups(rows.withColumn("stratum", F.concat_ws(" ", "size", "key")), rounded, "stratum", "n", "lot")

    # The copies left over after an even share go to the documents with the smallest hashes.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("lot"), F.ceil(F.col("n") / RANKED_TOGETHER)))
    ranked = Window.partitionBy("stratum", "part")
    over = F.round((F.col("copies") % F.col("n")) / F.col("n") * F.count("*").over(ranked))
    rows = rows.withColumn("copies", F.floor(F.col("copies") / F.col("n")) + (F.row_number().over(ranked.orderBy("lot", "id")) <= over).cast("long"))
    return rows.select("id", "size", "source_size", "target", "copies")


def word_count(text):
    """Words of a text column, runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def weighted_targets(sizes: dict, weights=WEIGHTS, share: float = SHARE, most: float = 2.0) -> dict:
    """Targets that divide ``share`` of all sizes by repeating ``weights`` over the sorted sources, null last.

    No target exceeds ``most`` times its source's size; the excess goes to the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return capped_shares({s: weights[i % len(weights)] for i, s in enumerate(order)}, {s: most * n for s, n in sizes.items()}, share * sum(sizes.values()))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of 150% of the corpus takes from every document, with sources weighted 5, 2, 1."""
    mixed = mix_sources(documents(spark, data_dir), word_count(F.col("text")), even_lengths=False)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
