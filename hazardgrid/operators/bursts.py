"""Sessionize each cell's accidents into bursts separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, geo, measures
from hazardgrid.schemas import CELL_KEYS, DOUBLE, LONG, TIME, build_schema

BURST_GAP_SECONDS = clock.HOUR

BURST_SCHEMA = build_schema(
    grid_lat=DOUBLE,
    grid_lng=DOUBLE,
    started_at=TIME,
    ended_at=TIME,
    accidents=LONG,
    deaths=LONG,
    injuries=LONG,
)


def build_partial_bursts(
    accidents: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate timestamped accidents by cell and time bucket.

    Buckets are ``gap_seconds`` wide, so a bucket never spans two bursts.
    """
    return (
        accidents.groupBy(*CELL_KEYS, clock.period_index("occurred_at", gap_seconds))
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            *measures.casualty_totals(),
        )
        .select(*BURST_SCHEMA.names)
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Merge each cell's partial or full bursts that overlap or are at most ``gap_seconds`` apart."""
    cell_window = Window.partitionBy("cell").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr(
        f"count_if(started_at > ended_before + {clock.interval_sql(gap_seconds)})"
    )
    return (
        bursts.withColumn("cell", geo.cell_id(geo.GRID_POSITION))
        .withColumn("ended_before", max_prior_end)
        .withColumn("burst", gap_count.over(cell_window))
        .groupBy("cell", "burst", *CELL_KEYS)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *measures.sum_columns("accidents", "deaths", "injuries"),
        )
        .drop("cell", "burst")
    )
