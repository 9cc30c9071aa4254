"""Streaming jobs that refresh the risk grid and serve lookups against it."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.operators.grid import build_cell_profiles, score_cells
from hazardgrid.operators.proximity import location_risk
from hazardgrid.schemas import RISK_RESPONSE, RISK_GRID
from hazardgrid.streaming.base import StreamingJob


class LiveRiskGrid(StreamingJob):
    """Publishes a full snapshot of the grid after every batch of party records.

    The state store holds one row per cell. Any accident can raise the score that all cells are
    normalized against, so each snapshot rescores every cell.
    """

    def __init__(self, records: DataFrame, folder: str) -> None:
        super().__init__(records.sparkSession, folder)
        self._cells = build_cell_profiles(clean_accidents(records))
        self._grid = self._snapshot("grid", RISK_GRID)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "grid": self._cells.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def table(self) -> DataFrame:
        return self._grid.read()

    def _publish(self, cells: DataFrame, batch_id: int) -> None:
        self._grid.replace(score_cells(cells), batch_id)


class LocationRiskLookup(StreamingJob):
    """Appends every request to a table, enriched with its ``location_risk`` from a static grid."""

    def __init__(self, points: DataFrame, index: CellIndex, folder: str) -> None:
        super().__init__(points.sparkSession, folder)
        self._points = points
        self._index = index
        self._answers = self._log(
            "answers", StructType([*points.schema, *RISK_RESPONSE])
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"answers": self._points.writeStream.foreachBatch(self._answer)}

    def table(self) -> DataFrame:
        return self._answers.rows()

    def _answer(self, points: DataFrame, batch_id: int) -> None:
        self._answers.append(location_risk(points, self._index), batch_id)
