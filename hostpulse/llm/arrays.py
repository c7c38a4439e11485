"""Sums over all tasks of an array that each of them fills."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

# Parts of an array that are added up separately, so that no task receives whole arrays of all others.
BLOCKS = 64


def sum_arrays(rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """The sum of the float arrays of ``length`` that ``of_task`` computes from each partition of ``rows``.

    Only the sum reaches the driver. The result is zero if ``rows`` is empty.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        whole = (b for part in ([first], batches) for b in part)
        blocks = np.array_split(of_task(whole).astype(np.float32), BLOCKS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks])], ["block", "part"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in parts["part"])
        return pd.DataFrame({"block": parts["block"].iloc[:1], "part": [total.astype(np.float32).tobytes()]})

    found = rows.mapInArrow(of_batches, "block int, part binary").groupBy("block").applyInPandas(add, "block int, part binary")
    parts = sorted((r.block, r.part) for r in found.collect())
    return np.concatenate([np.frombuffer(p, np.float32) for _, p in parts]) if parts else np.zeros(length, np.float32)
