"""Tables that a streaming job hands from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostpulse.sources.files import latest_batch_before, remove_dir


class BatchState:
    """A table below ``root`` that every micro-batch replaces.

    Batch ``N`` writes a folder of its own, which a replay of ``N`` overwrites,
    and reads the latest one from before ``N``. So each batch keeps its own
    version and the one before it; older ones are removed, as far as this
    object wrote them.
    """

    def __init__(self, root: str, schema):
        self.root, self.schema = root, schema
        self._written: list[int] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batches before ``batch_id`` left it; empty at first."""
        folder = latest_batch_before(spark, self.root, batch_id)
        return spark.createDataFrame([], self.schema) if folder is None else spark.read.schema(self.schema).parquet(folder)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The table as the last batch left it."""
        return self.before(spark, 1 << 62)

    def save(self, table: DataFrame, batch_id: int) -> None:
        """Make ``table`` the version of ``batch_id``."""
        table.write.mode("overwrite").parquet(self._folder(batch_id))
        for old in [b for b in self._written if b < batch_id - 1]:
            remove_dir(table.sparkSession, self._folder(old))
            self._written.remove(old)
        if batch_id not in self._written:
            self._written.append(batch_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"
