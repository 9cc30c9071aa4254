"""Parquet tables written in numbered batches, for jobs that must be safe to stop and rerun."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazardgrid.runtime import create_small_table
from hazardgrid.sources.files import find_files


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch=<batch_id>`` subdirectory per write.

    A batch is visible only once Spark has written its ``_SUCCESS`` marker, so readers never see a
    partial batch. Writing the same batch ID again overwrites the batch instead of duplicating it.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def numbers(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        markers = find_files(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the given batch and read it back."""
        (
            df.select(*self.schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(batch_id), mode="overwrite")
        )
        return self.batch(batch_id)

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and read it back."""
        return self.write(df, max(self.numbers(), default=-1) + 1)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan([batch_id])

    def read(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read all committed batches from ``first`` to ``last``, inclusive."""
        return self._scan(
            [batch_id for batch_id in self.numbers() if first <= batch_id <= last]
        )

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
