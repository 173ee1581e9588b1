"""A log of the rollups that each write of processed events touched."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.rollups import rollup_key

_TOUCHED = "event_type string, window_start timestamp, region string, entity_id string, batch string"


@dataclass(frozen=True)
class RollupChanges:
    """Parquet datasets in ``folder``: the rollup keys touched by each write, and the writes that are done with."""

    spark: SparkSession
    folder: str

    def record(self, processed: DataFrame, batch: str) -> None:
        """Log the keys of ``processed``, after it was stored. A batch that is stored again is logged again in its place."""
        processed.select(*rollup_key()).distinct().write.mode("overwrite").parquet(f"{self.folder}/touched/batch={batch}")

    def pending(self) -> DataFrame:
        """The keys of the writes that no :meth:`close` has named yet, with their ``batch``."""
        closed = self._read("closed", "batch string")
        return self._read("touched", _TOUCHED).join(F.broadcast(closed), "batch", "left_anti")  # a name for each write

    def close(self, batches: list[str]) -> None:
        """Note that the rollups of these writes are stored."""
        self.spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.mode("append").parquet(f"{self.folder}/closed")

    def _read(self, name: str, schema: str) -> DataFrame:
        """A dataset of the log, without rows as long as nothing is written."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
