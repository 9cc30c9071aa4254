"""Streaming jobs that ingest raw deliveries and records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardgrid.functions import clock, measures
from hazardgrid.functions.text import fingerprint, parse_timestamp
from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import CELL_KEYS, TEXT, TEXT_FIELDS, build_schema
from hazardgrid.sources import deliveries
from hazardgrid.streaming.base import StreamingJob
from hazardgrid.streaming.history import HistoryTable

logger = logging.getLogger(__name__)


class FileIngest(StreamingJob):
    """Appends cleaned accidents from each new CSV file in ``input_dir`` to a table, exactly once.

    Files must appear atomically, for example by a move. ``options`` are passed to Spark's file
    source.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        file_format: deliveries.DeliveryFormat = deliveries.POLICE_FORMAT,
        **options: str,
    ) -> None:
        super().__init__(spark, folder)
        self._file_format = file_format
        self._lines = deliveries.stream_lines(
            spark, input_dir, file_format.pattern, **options
        )
        raw_schema = build_schema(
            file_name=TEXT, **dict.fromkeys(file_format.headers, TEXT)
        )
        schema = clean_accidents(create_small_table(spark, [], raw_schema)).schema
        self._accidents = self._log("accidents", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"accidents": self._lines.writeStream.foreachBatch(self._ingest)}

    def table(self) -> DataFrame:
        return self._accidents.rows()

    def summary(self) -> DataFrame:
        """Return accident, death and injury totals per source file and cell."""
        return (
            self.table()
            .groupBy("file_name", *CELL_KEYS)
            .agg(*measures.casualty_totals())
        )

    def _ingest(self, lines: DataFrame, batch_id: int) -> None:
        try:
            delivery = deliveries.parse_delivery(
                deliveries.add_line_numbers(lines), self._file_format
            )
        except FileNotFoundError:
            logger.warning("batch %d holds only empty files", batch_id)
        else:
            self._accidents.append(clean_accidents(delivery.records), batch_id)


class RecordDeduplicator(StreamingJob):
    """Deduplicates party records into a table, no matter how often or how late they are resent.

    Records are duplicates if all their text fields match. The output table doubles as the job's
    state: it stores a 32-byte digest with each record. Duplicates have the same date, so a batch is
    compared only with the stored digests for its own dates, and no state stays in executor memory.
    """

    def __init__(self, records: DataFrame, folder: str) -> None:
        super().__init__(records.sparkSession, folder)
        parsed_date = parse_timestamp("date_text", "'000000'")
        dated_at = F.coalesce(parsed_date, clock.from_epoch_second("0"))
        self._records = records
        self._keys = {"digest": fingerprint(TEXT_FIELDS), "dated_at": dated_at}
        schema = records.withColumns(self._keys).schema
        self._stored = HistoryTable(self.spark, f"{folder}/records", schema, "dated_at")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"records": self._records.writeStream.foreachBatch(self._store)}

    def table(self) -> DataFrame:
        return self._stored.rows().drop("digest", "dated_at")

    def _store(self, records: DataFrame, batch_id: int) -> None:
        keyed_records = records.withColumns(self._keys)
        new_records = self._stored.unseen(
            keyed_records, "digest", batch_id, timed_key=True
        )
        self._stored.append(new_records, batch_id, arranged=True)
