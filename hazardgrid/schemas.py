"""Column lists and schemas of the input tables and the published results."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hazardgrid.config import DAYPARTS, SOURCE_HEADERS

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


# A cell is keyed by the coordinates of its centre.
CELL_KEYS = ["grid_lat", "grid_lng"]

REQUIRED_FIELDS = list(SOURCE_HEADERS)
TEXT_FIELDS = [
    *REQUIRED_FIELDS,
    "date_text",
    "place_text",
    "road_name",
    "road_km",
    "lighting",
    "road_surface",
    "signal_type",
    "collision_type",
    "vehicle_type",
    "party_sex",
    "protection",
]

_POSITION_ARRAY_TYPE = ArrayType(build_schema(lat=DOUBLE, lng=DOUBLE))

INPUT_TABLES = {
    "party_records": build_schema(
        record_id=LONG,
        source_file=TEXT,
        received_at=TIME,
        **dict.fromkeys(TEXT_FIELDS, TEXT),
    ),
    "delivery_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "record_amendments": build_schema(
        amendment_id=LONG,
        record_id=LONG,
        issued_at=TIME,
        received_at=TIME,
        change_kind=TEXT,
        **dict.fromkeys(REQUIRED_FIELDS, TEXT),
    ),
    "query_points": build_schema(
        point_id=LONG, asked_at=TIME, lat=DOUBLE, lng=DOUBLE, radius_km=DOUBLE
    ),
    "motor_policies": build_schema(
        policy_id=LONG,
        insurer=TEXT,
        lat=DOUBLE,
        lng=DOUBLE,
        start_date=DATE,
        end_date=DATE,
        vehicle_type=TEXT,
        driver_age=INT,
        premium=LONG,
        claim_count=INT,
    ),
    "fleet_pings": build_schema(
        ping_id=LONG,
        vehicle_id=LONG,
        fleet_id=LONG,
        pinged_at=TIME,
        received_at=TIME,
        lat=DOUBLE,
        lng=DOUBLE,
        speed_kmh=DOUBLE,
    ),
    "planned_routes": build_schema(
        route_id=LONG, journey_id=LONG, fleet_id=LONG, waypoints=_POSITION_ARRAY_TYPE
    ),
    "rating_zones": build_schema(
        zone_id=LONG, zone_name=TEXT, population=LONG, boundary=_POSITION_ARRAY_TYPE
    ),
}

RISK_GRID = build_schema(
    grid_lat=DOUBLE,
    grid_lng=DOUBLE,
    total_accidents=LONG,
    total_deaths=LONG,
    total_injuries=LONG,
    a1_fatal_count=LONG,
    a2_injury_count=LONG,
    **{f"{daypart}_count": LONG for daypart in DAYPARTS},
    rainy_count=LONG,
    intersection_count=LONG,
    sample_cause=TEXT,
    avg_speed_limit=DOUBLE,
    risk_score_raw=LONG,
    risk_score=DOUBLE,
    risk_level=TEXT,
    active_months_str=TEXT,
)
CITY_STATS = build_schema(
    city=TEXT,
    total_accidents=LONG,
    total_deaths=LONG,
    total_injuries=LONG,
    avg_speed_limit=DOUBLE,
)
HOURLY_STATS = build_schema(hour=INT, accident_count=LONG, deaths=LONG, injuries=LONG)
CAUSE_STATS = build_schema(cause=TEXT, count=LONG, deaths=LONG)
RUN_TOTALS = build_schema(
    raw_records=LONG,
    run_accidents=LONG,
    run_deaths=LONG,
    run_injuries=LONG,
    run_cells=LONG,
)
RISK_RESPONSE = build_schema(
    risk_score=DOUBLE,
    max_risk_score=DOUBLE,
    risk_level=TEXT,
    total_accidents=LONG,
    total_deaths=LONG,
    total_injuries=LONG,
    cells_in_radius=LONG,
    nearest_grid_lat=DOUBLE,
    nearest_grid_lng=DOUBLE,
    nearest_distance_km=DOUBLE,
    nearest_accidents=LONG,
    nearest_risk_score=DOUBLE,
)
