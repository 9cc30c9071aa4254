"""Streaming jobs that aggregate accidents over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardgrid.functions import clock, measures
from hazardgrid.operators.bursts import (
    BURST_GAP_SECONDS,
    BURST_SCHEMA,
    build_partial_bursts,
    merge_bursts,
)
from hazardgrid.operators.cleaning import clean_accidents, filter_timestamped
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS
from hazardgrid.streaming.base import StreamingJob
from hazardgrid.streaming.history import ChangelogHistoryTable, collect_epoch_days
from hazardgrid.streaming.timing import is_late

_INTERVAL_COLUMNS = ("started_at", "ended_at")
_LATE_COLUMNS = [
    "record_id",
    "city",
    "occurred_at",
    "received_at",
    "deaths",
    "injuries",
]


class CityDailyTotals(StreamingJob):
    """Publishes totals per city and day from on-time reports and routes late ones to a side table.

    The state store holds one row per city and day.
    """

    def __init__(self, records: DataFrame, folder: str) -> None:
        super().__init__(records.sparkSession, folder)
        accidents = filter_timestamped(
            clean_accidents(records).filter(F.col("city").isNotNull())
        )
        late = is_late("occurred_at")

        def sum_on_time(col_name: str) -> Column:
            return measures.sum_or_zero(F.when(~late, F.col(col_name))).alias(col_name)

        self._totals = accidents.groupBy(
            "city", clock.to_date("occurred_at").alias("day")
        ).agg(
            F.count_if(~late).alias("accidents"),
            sum_on_time("deaths"),
            sum_on_time("injuries"),
            F.count_if(late).alias("late_accidents"),
        )
        self._stored = self._snapshot("totals", self._totals.schema)
        self._late = accidents.filter(late).select(*_LATE_COLUMNS)
        self._late_path = f"{folder}/late_accidents"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "totals": self._totals.writeStream.outputMode("complete").foreachBatch(
                self._publish
            ),
            "late": self._late.writeStream.format("parquet").option(
                "path", self._late_path
            ),
        }

    def table(self) -> DataFrame:
        return self._stored.read()

    def late_accidents(self) -> DataFrame:
        """Read the side table of accidents that were reported late."""
        return self.spark.read.schema(self._late.schema).parquet(self._late_path)

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        self._stored.replace(totals, batch_id)


class AccidentBursts(StreamingJob):
    """Maintains the accident bursts of each cell. A late report may extend a burst or merge two.

    Isolated accidents are stored as well, since a later report may turn them into a burst.
    """

    def __init__(self, records: DataFrame, folder: str) -> None:
        super().__init__(records.sparkSession, folder)
        accidents = filter_timestamped(clean_accidents(records))
        self._accidents = accidents.select(
            *CELL_KEYS, "occurred_at", "deaths", "injuries"
        )
        self._bursts = ChangelogHistoryTable(
            self.spark, f"{folder}/bursts", BURST_SCHEMA, *_INTERVAL_COLUMNS
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"bursts": self._accidents.writeStream.foreachBatch(self._merge)}

    def table(self) -> DataFrame:
        return self._bursts.rows().filter(F.col("started_at") < F.col("ended_at"))

    def _merge(self, accidents: DataFrame, batch_id: int) -> None:
        partial_bursts = materialize(build_partial_bursts(accidents))
        days = collect_epoch_days(
            partial_bursts, *_INTERVAL_COLUMNS, margin=BURST_GAP_SECONDS
        )
        cells = partial_bursts.select(*CELL_KEYS).distinct()
        candidates = self._bursts.rows(days, before=batch_id).join(
            cells, CELL_KEYS, "left_semi"
        )
        self._bursts.replace(
            candidates, merge_bursts(candidates.unionByName(partial_bursts)), batch_id
        )
