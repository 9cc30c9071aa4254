"""Base classes for streaming jobs: checkpoint locations, triggers and output tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hazardgrid.schemas import LONG
from hazardgrid.sources.partitions import PartitionedTable

_BATCHES_PER_PARTITION = 256


class StreamingJob(ABC):
    """A job that stores its tables and checkpoints in one folder. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no trigger or checkpoint location set."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries in the background, for example with ``processingTime="1 minute"``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the output table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.table()

    def _log(self, name: str, schema: StructType) -> "AppendLog":
        return AppendLog(self.spark, f"{self.folder}/{name}", schema)

    def _snapshot(self, name: str, schema: StructType) -> PartitionedTable:
        """Create a small snapshot table that each batch fully overwrites."""
        return PartitionedTable(self.spark, f"{self.folder}/{name}", schema, F.lit(0))


class AppendLog:
    """An append-only output table. Compaction only merges the folders of adjacent batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        storage_schema = StructType(list(schema)).add("batch_id", LONG)
        partition_expr = F.floor(F.col("batch_id") / _BATCHES_PER_PARTITION)
        self.table = PartitionedTable(spark, path, storage_schema, partition_expr)

    def rows(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.table.read().drop("batch_id")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch."""
        self.table.append(
            df.withColumn("batch_id", F.lit(batch_id).cast(LONG)), batch_id
        )
