"""City, hour and cause tables, top lists, and figures about the grid as a whole."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import measures, scoring
from hazardgrid.operators.grid import TOTAL_COLUMNS, classify_risk, score_desc_order
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CAUSE_STATS, CELL_KEYS, HOURLY_STATS

MAX_HOTSPOTS = 100

SUMMARY_KEYS = ("city", "hour", "cause")
_TALLY_INPUT_COLUMNS = ("deaths", "injuries", "speed_limit")

# What a hotspot shows for columns that its grid does not have.
_HOTSPOT_DEFAULTS = {
    "risk_level": ("N/A", "string"),
    "a1_fatal_count": (0, "long"),
    "a2_injury_count": (0, "long"),
}


@dataclass(frozen=True)
class Tally:
    """Additive totals per combination of some of ``city``, ``hour`` and ``cause``.

    The summary table of each of those columns follows from them without another pass.
    """

    totals: DataFrame

    @classmethod
    def of(cls, accidents: DataFrame, *by: str) -> "Tally":
        """Tally accidents by the given columns."""
        return cls(accidents.groupBy(*by).agg(*_tally_aggregates()))

    def cities(self) -> DataFrame:
        """Casualties and mean speed limit per city, most accidents first."""
        return (
            self.totals.filter("city IS NOT NULL")
            .groupBy("city")
            .agg(
                *measures.sum_columns(*TOTAL_COLUMNS), measures.merge_avg_speed_limit()
            )
            .orderBy(*city_sort_order())
        )

    def hours(self) -> DataFrame:
        """Casualties per hour value, in order. The unknown hour is a row too, and comes first."""
        hours = self.totals.groupBy("hour").agg(*measures.sum_columns(*TOTAL_COLUMNS))
        return hours.toDF(*HOURLY_STATS.names).orderBy(F.asc_nulls_first("hour"))

    def causes(self) -> DataFrame:
        """Accidents and deaths per primary cause. The unknown cause is a row too."""
        causes = self.totals.groupBy("cause").agg(
            *measures.sum_columns("total_accidents", "total_deaths")
        )
        return causes.toDF(*CAUSE_STATS.names)


def cells_and_tally(
    accidents: DataFrame, by: Sequence[str], *extra: Column
) -> tuple[DataFrame, Tally]:
    """``cell_totals`` with any ``extra`` measures, and a tally, both from a single pass.

    Each accident goes once to its cell and once to the tally. The tally's copy holds nulls in all
    that only the cell measures read, so that they have nothing to collect or compare there.
    """
    for_cell = [name for name in accidents.columns if name not in _TALLY_INPUT_COLUMNS]
    totals = materialize(
        accidents.selectExpr("*", "explode(array(true, false)) AS is_cell")
        .selectExpr(
            *_TALLY_INPUT_COLUMNS,
            *(f"if(is_cell, `{name}`, NULL) AS `{name}`" for name in for_cell),
            *(f"if(is_cell, NULL, {name}) AS tally_{name}" for name in by),
        )
        .groupBy(*CELL_KEYS, *(F.col(f"tally_{name}").alias(name) for name in by))
        .agg(*_tally_aggregates(), *extra)
    )
    return totals.filter("grid_lat IS NOT NULL").drop(*by), Tally(
        totals.filter("grid_lat IS NULL")
    )


def city_sort_order() -> list[Column]:
    """The order in which cities are stored and shown."""
    return [F.desc("total_accidents"), F.asc("city")]


def city_stats(accidents: DataFrame) -> DataFrame:
    """``Tally.cities`` for some accidents. Those without a city are left out."""
    return Tally.of(accidents, "city").cities()


def hourly_stats(accidents: DataFrame) -> DataFrame:
    """``Tally.hours`` for some accidents."""
    return Tally.of(accidents, "hour").hours()


def compute_cause_stats(accidents: DataFrame) -> DataFrame:
    """``Tally.causes`` for some accidents."""
    return Tally.of(accidents, "cause").causes()


def top_causes(causes: DataFrame, top: int = 30) -> DataFrame:
    """The most frequent rows of ``cause_stats``, in order."""
    return causes.orderBy(F.desc("count"), F.asc_nulls_last("cause")).limit(top)


def top_cities(cities: DataFrame, top: int = 10) -> DataFrame:
    """The rows of ``city_stats`` with the most accidents, numbered by ``city_rank``."""
    return _rank_top_n(cities, city_sort_order(), top, "city_rank")


def get_riskiest_cells(grid: DataFrame, top: int = 10) -> DataFrame:
    """The cells with the highest scores, numbered by ``cell_rank``."""
    cells = grid.select(*CELL_KEYS, *TOTAL_COLUMNS, "risk_score", "risk_level")
    return _rank_top_n(cells, score_desc_order("risk_score"), top, "cell_rank")


def hotspots(grid: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most dangerous cells, worst first, and never more than ``MAX_HOTSPOTS``."""
    for name, (value, data_type) in _HOTSPOT_DEFAULTS.items():
        default = F.lit(value).cast(data_type)
        grid = grid.withColumn(
            name, F.coalesce(name, default) if name in grid.columns else default
        )
    return (
        grid.orderBy(*score_desc_order("risk_score"))
        .limit(max(0, min(top, MAX_HOTSPOTS)))
        .select(
            *CELL_KEYS,
            "risk_score",
            "risk_level",
            *TOTAL_COLUMNS,
            "a1_fatal_count",
            "a2_injury_count",
        )
    )


def summarise_grid(grid: DataFrame) -> DataFrame:
    """One row with the number of cells and the grid's casualties and severity counts."""
    return grid.agg(*_summary_aggregates())


def risk_distribution(grid: DataFrame) -> DataFrame:
    """One row with the cells per level, and the mean and highest score."""
    return _with_distribution_inputs(grid).agg(*_distribution_aggregates())


def overview(grid: DataFrame, cities: DataFrame) -> DataFrame:
    """The ten busiest cities, each beside ``grid_summary`` and ``risk_distribution``.

    Without any city, one row still carries the figures of the grid.
    """
    busiest = top_cities(cities).selectExpr(
        "city_rank",
        "city",
        "total_accidents AS city_accidents",
        "total_deaths AS city_deaths",
        "total_injuries AS city_injuries",
        "avg_speed_limit AS city_avg_speed_limit",
    )
    return _attach_summary(
        busiest,
        _with_distribution_inputs(grid).agg(
            *_summary_aggregates(), *_distribution_aggregates()
        ),
    )


def compute_run_totals(grid: DataFrame, raw_records: int) -> DataFrame:
    """One row that sets the records read against what reached the grid."""
    return grid.agg(
        F.lit(raw_records).cast("long").alias("raw_records"),
        *(
            measures.sum_or_zero(name).alias(name.replace("total_", "run_"))
            for name in TOTAL_COLUMNS
        ),
        F.count("*").alias("run_cells"),
    )


def build_run_report(grid: DataFrame, totals: DataFrame) -> DataFrame:
    """The ten riskiest cells, each beside ``run_totals``; an empty grid still gives one row."""
    return _attach_summary(get_riskiest_cells(grid), totals)


def _tally_aggregates() -> list[Column]:
    return [*measures.casualty_totals("total_"), *measures.speed_limit_partials()]


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_grid_cells"),
        *measures.sum_columns(*TOTAL_COLUMNS),
        measures.sum_or_zero("a1_fatal_count").alias("a1_fatal_accidents"),
        measures.sum_or_zero("a2_injury_count").alias("a2_injury_accidents"),
    ]


def _with_distribution_inputs(grid: DataFrame) -> DataFrame:
    """The cells with what ``_distribution_figures`` need. A stored grid may lack the levels."""
    return classify_risk(grid).withColumn(
        "tenths", scoring.score_to_tenths("risk_score")
    )


def _distribution_aggregates() -> list[Column]:
    levels = measures.conditional_counts(
        high_risk_cells=f"risk_level = '{scoring.HIGH}'",
        medium_risk_cells=f"risk_level = '{scoring.MEDIUM}'",
        low_risk_cells=f"risk_level = '{scoring.LOW}'",
    )
    return [
        *levels,
        measures.mean_score("tenths", cells="1", decimals=2).alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    ]


def _rank_top_n(
    rows: DataFrame, order: Sequence[Column], top: int, rank: str
) -> DataFrame:
    """The first rows with their rank. The window sees only the rows that survive the limit."""
    number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(top).select(number.alias(rank), "*")


def _attach_summary(top_list: DataFrame, figures: DataFrame) -> DataFrame:
    """Repeat one row of figures beside a top list, or beside nulls if the list is empty."""
    entries = top_list.agg(F.collect_list(F.struct(*top_list.columns))).scalar()
    return figures.withColumn("entries", entries).select(
        F.inline_outer("entries"), *figures.columns
    )
