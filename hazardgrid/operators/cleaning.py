"""Clean raw party records into typed accident rows.

Every step is a narrow transformation, so the pipeline needs no shuffle and also works on streams.
Other columns pass through unchanged, and Spark prunes the parsing of columns a job never uses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import VALID_RANGES, RESOLUTION, SERVICE_AREA, BoundingBox
from hazardgrid.functions import geo, text
from hazardgrid.runtime import with_costly_columns


def is_first_party() -> Column:
    """Return a null-safe predicate matching the record of an accident's first party."""
    return F.expr("party_order <=> '1'")


def null_if_implausible(name: str) -> Column:
    """Replace values outside the column's valid range, such as an age of -1 or 150, with null."""
    min_value, max_value = VALID_RANGES[name]
    return F.expr(f"if({name} >= {min_value} AND {name} <= {max_value}, {name}, NULL)")


def first_party(records: DataFrame) -> DataFrame:
    """Keep each accident's first-party record. Repeated reports are not deduplicated."""
    return records.filter(is_first_party())


def cast_fields(records: DataFrame) -> DataFrame:
    """Cast the coordinates to doubles, and the speed limit, age and ``month`` to ints."""
    coordinates = {name: text.decimal_number(name) for name in geo.ROW_POSITION}
    return with_costly_columns(records, coordinates).withColumns(
        {
            "speed_limit": text.whole_number("speed_limit"),
            "party_age": text.whole_number("party_age"),
            "month": text.whole_number("month_text"),
        }
    )


def filter_bounds(rows: DataFrame, box: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Keep the rows whose numeric ``lat`` and ``lng`` lie in the bounding box."""
    return rows.filter(geo.in_box(geo.ROW_POSITION, box))


def extract_hour(records: DataFrame) -> DataFrame:
    """Add ``hour``. An unpadded ``83000`` parses as hour 83, which shows up in the hourly table."""
    return records.withColumn("hour", text.hour_of("time_text"))


def parse_casualties(records: DataFrame) -> DataFrame:
    """Parse ``deaths`` and ``injuries`` from the casualty text; missing counts are null."""
    return records.withColumns(
        {
            "deaths": text.parse_casualty_count("casualty_text", text.DEAD),
            "injuries": text.parse_casualty_count("casualty_text", text.INJURED),
        }
    )


def fill_casualties(records: DataFrame) -> DataFrame:
    """Fill null ``deaths`` and ``injuries`` with zero."""
    return records.fillna(0, ["deaths", "injuries"])


def assign_cells(rows: DataFrame, resolution: float | str = RESOLUTION) -> DataFrame:
    """Add ``grid_lat`` and ``grid_lng``, the centre of the cell containing each row."""
    return rows.withColumns(
        {
            "grid_lat": geo.snap_to_grid("lat", resolution),
            "grid_lng": geo.snap_to_grid("lng", resolution),
        }
    )


def extract_city(records: DataFrame) -> DataFrame:
    """Extract ``city`` from the police unit; null for units not associated with a city."""
    return records.withColumn("city", text.city_of("police_unit"))


def extract_time(records: DataFrame) -> DataFrame:
    """Add ``occurred_at``, null unless both the date and the time are well formed."""
    occurred_at = text.parse_timestamp("date_text", "time_text")
    return with_costly_columns(records, {"occurred_at": occurred_at})


def located_parties(records: DataFrame, box: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return typed records for all parties to accidents in the bounding box."""
    return (
        records.transform(cast_fields)
        .transform(filter_bounds, box)
        .transform(parse_casualties)
        .transform(fill_casualties)
    )


def clean_accidents(
    records: DataFrame, box: BoundingBox = SERVICE_AREA, resolution: float = RESOLUTION
) -> DataFrame:
    """Return one typed row per accident in ``box``, with its cell, hour, casualties and city."""
    return (
        records.transform(first_party)
        .transform(located_parties, box)
        .transform(extract_hour)
        .transform(assign_cells, resolution)
        .transform(extract_city)
    )


def filter_timestamped(accidents: DataFrame) -> DataFrame:
    """Add ``occurred_at`` and keep the accidents with a valid timestamp."""
    return extract_time(accidents).filter(F.col("occurred_at").isNotNull())


def filter_valid_months(accidents: DataFrame) -> DataFrame:
    """Keep the accidents whose ``month`` is in the valid range."""
    return accidents.filter(F.col("month").between(*VALID_RANGES["month"]))
