"""Query API over published results, returning small JSON-serializable responses."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.functions.geo import validate_location
from hazardgrid.operators import summaries
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.documents import build_risk_documents
from hazardgrid.operators.proximity import location_risk
from hazardgrid.runtime import materialize, create_small_table
from hazardgrid.schemas import DOUBLE, LONG, build_schema
from hazardgrid.sources import results

_REQUEST_SCHEMA = build_schema(point_id=LONG, lat=DOUBLE, lng=DOUBLE, radius_km=DOUBLE)


class NotPublishedError(LookupError):
    """Raised when a table required by a query is missing or empty."""


@dataclass(frozen=True)
class PublishedResults:
    """Queries over refresh output. Methods raise ``NotPublishedError`` on a missing or empty table.

    The grid is loaded and indexed on first use, then cached. Create a new instance to pick up a
    later refresh.
    """

    spark: SparkSession
    folder: str

    def risk(self, lat: float, lng: float, radius_km: float | None = None) -> dict:
        """Return the risk around a location, or raise ``ValueError`` for invalid coordinates."""
        request_df = create_small_table(
            self.spark, [(0, *validate_location(lat, lng), radius_km)], _REQUEST_SCHEMA
        )
        return json.loads(build_risk_documents(self.answers(request_df)).first().answer)

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Compute ``location_risk`` for a batch of requests."""
        return location_risk(requests_df, self._index)

    def hotspots(self, top: int = 20) -> dict:
        """Return the highest-risk cells in descending order of risk."""
        cells = summaries.hotspots(self._grid, top)
        return {"top": min(top, summaries.MAX_HOTSPOTS), "hotspots": _entries(cells)}

    def overview(self) -> dict:
        """Return the grid totals, cell counts per risk level and, if available, the top cities."""
        grid = self._grid
        response = {
            "summary": summaries.summarise_grid(grid).first().asDict(),
            "risk_distribution": summaries.risk_distribution(grid).first().asDict(),
        }
        cities = summaries.top_cities(results.CITIES_CSV.read(self.spark, self.folder))
        if top_cities := _entries(cities.drop("city_rank")):
            response["top_cities"] = top_cities
        return response

    def hours(self) -> dict:
        """Return accident and casualty counts by hour of day."""
        return {
            "hourly_distribution": _entries(
                self._table(results.HOURS_CSV).orderBy("hour")
            )
        }

    def causes(self) -> dict:
        """Return the most frequent accident causes."""
        return {
            "top_causes": _entries(
                summaries.top_causes(self._table(results.CAUSES_CSV))
            )
        }

    def cities(self) -> dict:
        """Return all cities in descending order of accident count."""
        cities = self._table(results.CITIES_CSV).orderBy(*summaries.city_sort_order())
        return {"cities": _entries(cities)}

    @cached_property
    def _grid(self) -> DataFrame:
        return self._published(
            materialize(results.read_grid(self.spark, self.folder)), "risk grid"
        )

    @cached_property
    def _index(self) -> CellIndex:
        return CellIndex.of(self._grid)

    def _table(self, output: results.OutputTable) -> DataFrame:
        return self._published(output.read(self.spark, self.folder), output.name)

    def _published(self, df: DataFrame, table_name: str) -> DataFrame:
        if df.isEmpty():
            raise NotPublishedError(
                f"{self.folder} holds no {table_name}; run a refresh first"
            )
        return df


def _entries(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]
