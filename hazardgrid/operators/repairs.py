"""Impute missing accident data and measure how data quality issues affect the risk grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import geo, measures
from hazardgrid.functions.text import fingerprint
from hazardgrid.joins import materialize_lookup
from hazardgrid.operators.amendments import adjust_totals, compare_grids
from hazardgrid.operators.cleaning import (
    assign_cells,
    cast_fields,
    extract_time,
    fill_casualties,
    filter_bounds,
    first_party,
    parse_casualties,
)
from hazardgrid.operators.clusters import REPORT_MATCH_COLUMNS, group_reports
from hazardgrid.operators.grid import (
    cell_totals,
    neighbour_cell_key,
    score_cells,
    surroundings,
)
from hazardgrid.operators.ranking import compute_medians
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

# A place text is ambiguous if its accidents span at least this many degrees on either axis.
MAX_SPAN = 0.02


def recover_coordinates(records: DataFrame, max_span: float = MAX_SPAN) -> DataFrame:
    """Recover coordinates, where possible, for the accidents dropped during cleaning.

    ``method`` is ``swapped`` if swapping latitude and longitude gives a point in the service area.
    Otherwise it is ``place`` if the valid accidents with the same place text lie within
    ``max_span`` degrees of each other, in which case their median is used, or ``none`` if neither
    applies. Only the dropped accidents and the coordinates of their places are materialised.
    """
    reports = cast_fields(first_party(records))
    return _recover_positions(
        reports.select("record_id", *geo.ROW_POSITION, _place_hash()), max_span
    )


def infer_cities(accidents: DataFrame) -> DataFrame:
    """Infer ``city`` for accidents whose police unit has none, such as the highway police.

    Uses the most frequent city among accidents in the same cell and its eight neighbours.
    ``share`` is that city's fraction of the votes. Both are null if no nearby accident has a city.
    """
    top_city_by_cell = (
        accidents.filter("city IS NOT NULL")
        .groupBy(*CELL_KEYS, "city")
        .agg(F.count("*").alias("votes"))
        .transform(surroundings)
        .groupBy(*neighbour_cell_key(), "city")
        .agg(*measures.sum_columns("votes"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("min(struct(-votes, city)).city AS city"),
            F.expr("max(votes) / sum(votes) AS share"),
        )
    )
    without_city = accidents.filter("city IS NULL").select("record_id", *CELL_KEYS)
    return without_city.join(
        materialize_lookup(top_city_by_cell), CELL_KEYS, "left"
    ).drop(*CELL_KEYS)


def corrected_risk_grid(records: DataFrame) -> DataFrame:
    """Compare the published grid (``old_`` columns) with a corrected grid (``new_`` columns).

    The corrected grid deduplicates reports of the same accident and adds accidents with recoverable
    coordinates. The comparison shows which cells' risk levels result from data quality issues.
    Records are read and parsed once, and their free-text columns are dropped before materialising.
    """
    parsed = first_party(records).transform(cast_fields).transform(parse_casualties)
    reports = materialize(
        extract_time(fill_casualties(parsed)).select(
            "record_id",
            *geo.ROW_POSITION,
            _place_hash(),
            "deaths",
            "injuries",
            *REPORT_MATCH_COLUMNS,
            "occurred_at",
        )
    )
    accidents = assign_cells(filter_bounds(reports))
    duplicates = group_reports(accidents.dropna(subset="occurred_at")).filter(
        "record_id != group_id"
    )
    published = score_cells(cell_totals(accidents))
    corrected = adjust_totals(
        published,
        removed=cell_totals(
            accidents.join(
                materialize_lookup(duplicates.select("record_id")), "record_id"
            )
        ),
        added=cell_totals(
            assign_cells(
                _recover_positions(reports, MAX_SPAN).filter("lat IS NOT NULL")
            )
        ),
        keys=CELL_KEYS,
    )
    return compare_grids(published, score_cells(corrected))


def _place_hash() -> Column:
    """Hash the place text, which can be thousands of characters long. Empty text gives null."""
    return F.when(F.col("place_text") != "", fingerprint(["place_text"])).alias("place")


def _recover_positions(reports: DataFrame, max_span: float) -> DataFrame:
    """Return reports not located in the service area, with a recovery ``method`` and position."""
    in_bounds = geo.in_box().eqNullSafe(True)
    invalid_reports = materialize(reports.filter(~in_bounds))
    place_keys = materialize_lookup(invalid_reports.select("place").dropna().distinct())
    reference_reports = reports.filter(in_bounds).join(place_keys, "place", "left_semi")
    centres = materialize_lookup(_compute_place_centres(reference_reports, max_span))

    is_swapped = geo.in_box(geo.Position("lng", "lat"))
    has_centre = F.col("place_lat").isNotNull()
    return invalid_reports.join(centres, "place", "left").select(
        *reports.drop("place", *geo.ROW_POSITION).columns,
        F.when(is_swapped, "swapped")
        .when(has_centre, "place")
        .otherwise("none")
        .alias("method"),
        F.when(is_swapped, F.col("lng")).otherwise(F.col("place_lat")).alias("lat"),
        F.when(is_swapped, F.col("lat")).otherwise(F.col("place_lng")).alias("lng"),
    )


def _compute_place_centres(accidents: DataFrame, max_span: float) -> DataFrame:
    """Compute the median position of each place that spans less than ``max_span`` on both axes."""
    group_keys = ["place", "axis"]
    coordinates = materialize(
        accidents.unpivot("place", ["lat", "lng"], "axis", "value")
    )
    spans = coordinates.groupBy(*group_keys).agg(
        (F.max("value") - F.min("value")).alias("span")
    )
    # Placeholders such as "unknown" span the whole map, so this filters them out before sorting.
    valid_spans = materialize_lookup(spans.filter(F.col("span") < max_span))
    return (
        compute_medians(
            coordinates.join(valid_spans, group_keys),
            "value",
            F.floor(F.col("value") * 1e4),
            group_keys,
        )
        .groupBy("place")
        .pivot("axis", ["lat", "lng"])
        .max("median")
        .dropna()
        .toDF("place", "place_lat", "place_lng")
    )
