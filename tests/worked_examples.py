"""Small synthetic inputs for the queries, each paired with hand-calculated expected rows."""

import datetime
import math
from itertools import product

from tests.support import timestamp_at, great_circle_km, assign_ids, record

# A, B and C are adjacent cells from south to north; D and E are isolated cells.
A, B, C, D, E = ((lat, 121.0) for lat in (25.0, 25.01, 25.02, 24.0, 23.0))
STEP_KM = 6371 * math.pi / 18_000
DAY = 86_400

NORTH, SOUTH = "青嵐市", "白沙縣"
IN_SOUTH = {"police_unit": "白沙縣警察局"}
ON_HIGHWAY = {"police_unit": "國道公路警察局"}

EXAMPLES = {}


def example(query_name, expected_rows, records, **tables):
    EXAMPLES[query_name] = {
        "party_records": assign_ids(records),
        **tables,
    }, expected_rows


def crash(at, deaths=0, injuries=0, **fields):
    """Build an accident record with a raw score of 10 x deaths + 3 x injuries + 1."""
    return record(at, casualty_text=f"死亡{deaths};受傷{injuries}", **fields)


def day(month, day_of_month):
    return datetime.date(2025, month, day_of_month)


def position(at):
    return at and {"lat": at[0], "lng": at[1]}


def ping(ping_id, vehicle_id, offset_seconds, at, speed_kmh=None, fleet_id=1):
    ids = {"ping_id": ping_id, "vehicle_id": vehicle_id, "fleet_id": fleet_id}
    return {
        **ids,
        **position(at),
        "pinged_at": timestamp_at(offset_seconds),
        "speed_kmh": speed_kmh,
    }


def route(route_id, journey_id, points):
    waypoints = points and list(map(position, points))
    return {"route_id": route_id, "journey_id": journey_id, "waypoints": waypoints}


def zone(zone_id, population, vertices):
    boundary = vertices and list(map(position, vertices))
    return {
        "zone_id": zone_id,
        "zone_name": "z",
        "population": population,
        "boundary": boundary,
    }


def policy(at, start_date, end_date=None, premium=None, insurer="a"):
    terms = {"start_date": start_date, "end_date": end_date, "premium": premium}
    return {**position(at), **terms, "insurer": insurer}


def requests(*points):
    return assign_ids(map(position, points), "point_id")


# These cells score 100 (HIGH), exactly 40 (MEDIUM) and 10 (LOW).
THREE_RISK_LEVEL_RECORDS = [crash(A, injuries=3), crash(B, injuries=1), crash(C)]

# Covers a duplicate ping, a zero-duration leg, a gap of exactly 600 s, a GPS jump, invalid
# coordinates and a gap of 601 s.
TRACK = [
    ping(1, 1, 0, A),
    *[ping(2, 1, 60, B)] * 2,
    ping(3, 1, 60, C),
    ping(4, 1, 660, B),
    ping(5, 1, 661, A),
    ping(6, 1, 1000, (0.0, 0.0)),
    ping(7, 1, 1262, A),
]

example(
    "fleet_trips",
    [
        (
            1,
            timestamp_at(0),
            timestamp_at(661),
            5,
            100.0,
            2 * STEP_KM,
            1.1 * STEP_KM,
            60.0,
        ),
        (1, timestamp_at(1262), timestamp_at(1262), 1, 100.0, 0.0, 0.0, 0.0),
    ],
    THREE_RISK_LEVEL_RECORDS,
    fleet_pings=TRACK[::-1],
)

example(
    "exposure_adjusted_risk",
    [
        (*A, 3, 1, 10, 14 / 9),
        (*B, 2, 1, 4, 14 / 15),
        (*C, 1, 1, 1, 7 / 15),
        (*D, 1, 1, 0, 0.0),
        (*E, 0, 0, 1, None),
    ],
    [*THREE_RISK_LEVEL_RECORDS, crash(E)],
    fleet_pings=[*TRACK, ping(8, 2, 0, D), ping(9, 2, 30, D)],
)

example(
    "vehicle_scorecard",
    [
        (1, 1, 2, 1, 2, 1, 1, 1),
        (1, 2, 2, 2, 1, 2, 1, 1),
        (1, 3, 4, 4, 3, 0, 0, 3),
        (2, 4, 1, 1, 0, 0, 0, 1),
    ],
    THREE_RISK_LEVEL_RECORDS,
    fleet_pings=[
        *[ping(1, 1, 21_599, A, 51.0)] * 2,
        ping(2, 1, 21_600, A, 50.0),
        ping(3, 2, 0, B, 60.0),
        ping(4, 2, 0, C, 60.0),
        ping(5, 3, 0, A, math.inf),
        ping(6, 3, 0, A, math.nan),
        ping(7, 3, 0, A, None),
        ping(8, 3, 0, D, 200.0),
        ping(9, 4, 0, D, fleet_id=2),
    ],
)

example(
    "route_risk",
    [
        (1, 1, 3, 2, 1, 14, 100.0, False),
        (2, 1, 2, 1, 0, 1, 10.0, True),
        (3, 1, 2, 1, 0, 1, 10.0, False),
        (4, 1, 1, 0, 0, 0, None, False),
        (5, 2, 0, 0, 0, 0, None, False),
    ],
    THREE_RISK_LEVEL_RECORDS,
    planned_routes=[
        route(1, 1, [A, A, B]),
        route(2, 1, [C, None, (0.0, 0.0), D]),
        route(3, 1, [D, C]),
        route(4, 1, [D]),
        route(5, 2, None),
    ],
)

# A concave, C-shaped polygon whose notch excludes cell B.
NOTCHED_POLYGON = [(24.995, 120.9), (24.995, 121.1), (25.005, 121.1), (25.005, 120.95)]
NOTCHED_POLYGON += [(25.015, 120.95), (25.015, 121.1), (25.025, 121.1), (25.025, 120.9)]

example(
    "zone_risk",
    [
        (1, "z", 2, 0, 4, 14, 200.0),
        (2, "z", 2, 0, 3, 11, None),
        (3, "z", 2, 0, 3, 11, None),
        (4, "z", 0, 0, 0, 0, 0.0),
        (5, "z", 0, 0, 0, 0, 0.0),
        (None, None, 1, 1, 0, 11, None),
    ],
    [*THREE_RISK_LEVEL_RECORDS, crash(E, deaths=1)],
    rating_zones=[
        zone(1, 1000, [(24.9, 120.9), (24.9, 121.1), (25.015, 121.1), (25.015, 120.9)]),
        zone(2, 0, NOTCHED_POLYGON),
        zone(
            3,
            None,
            [NOTCHED_POLYGON[0], None, (math.nan, 121.0), *NOTCHED_POLYGON[::-1]],
        ),
        zone(4, 10, [A, C]),
        zone(5, 10, None),
    ],
)

# The accidents occur on 9 March: 0, 1, 90 and 91 days before the first four policies start.
example(
    "policy_risk_rating",
    [
        (1, "a", 0, 0, 0.0),
        (2, "a", 1, 10, 50.0),
        (3, "a", 1, 10, 50.0),
        (4, "a", 0, 0, 0.0),
        (5, "a", None, None, None),
        (6, "A", 2, 14, 0.0),
    ],
    THREE_RISK_LEVEL_RECORDS,
    motor_policies=assign_ids(
        [
            *(
                policy(A, start_date)
                for start_date in (day(3, 9), day(3, 10), day(6, 7), day(6, 8))
            ),
            policy((0.0, 0.0), day(3, 10)),
            policy((25.005, 121.0), day(3, 10), insurer="A"),
        ],
        "policy_id",
    ),
)

example(
    "portfolio_exposure",
    [
        ("a", day(1, 1), "HIGH", 1, 2, 50.0),
        ("a", day(2, 1), "HIGH", 2, 30, 50.0),
        ("a", day(1, 1), "NO_DATA", 1, 1, 7.0),
        ("a", day(1, 1), "INVALID", 1, 1, 8.0),
    ],
    THREE_RISK_LEVEL_RECORDS,
    motor_policies=assign_ids(
        [
            policy(A, day(1, 30), day(2, 3), 100),
            policy(A, day(2, 1), day(3, 1), None),
            policy(A, day(5, 1), day(5, 1), 100),
            policy(A, day(5, 1), None, 100),
            policy(D, day(1, 1), day(1, 2), 7),
            policy((None, None), day(1, 1), day(1, 2), 8),
        ],
        "policy_id",
    ),
)

example(
    "road_stats",
    [("r", 6, 6, 2, 20.0, 8 * DAY), ("r ", 1, 11, 1, None, None)],
    [
        *(
            crash(A, when=timestamp_at(seconds), road_name="r")
            for seconds in (0, 0, 10, 40, 40 + 8 * DAY)
        ),
        crash(B, road_name="r", time_text="noon"),
        crash(A, deaths=1, road_name="r "),
        crash(A, road_name=""),
        crash(A),
    ],
)

example(
    "road_black_spots",
    [("r", 1.2, 4, 0, 4), ("r", 5.0, 3, 1, 13), ("tied", 0.0, 3, 0, 3)],
    [
        *(
            crash(A, road_name="r", road_km=km)
            for km in ("1", "1.2", "1.499999", "1.5", "1.6")
        ),
        *(
            crash(A, road_name="r", road_km=km)
            for km in ("5", "5.0", "5K+0", "-5", "", None)
        ),
        crash(A, deaths=1, road_name="r", road_km="05.00"),
        *(crash(A, road_name="tied", road_km=km) for km in ("0", "0.3", "0.4", "0.7")),
    ],
)

example(
    "cell_level_history",
    [
        (*C, day(2, 1), day(4, 1), "HIGH", 100.0),
        (*C, day(4, 1), None, "LOW", 10.0),
        (*A, day(4, 1), None, "HIGH", 100.0),
    ],
    [
        crash(C, received_at=datetime.datetime(2025, 1, 15)),
        crash(A, injuries=3, received_at=datetime.datetime(2025, 3, 1)),
    ],
)

# Eleven cells tie in January, so the tie-break selects the ten southernmost as the top ten.
example(
    "hotspot_backtest",
    [
        (2, 10, 10, 2, 3, 1, 1, 0.5),
        (2, 20, 11, 2, 3, 2, 3, 1.0),
        (2, 100, 11, 2, 3, 2, 3, 1.0),
        *(
            (month, top_n, cell_count, 0, 0, 0, 0, None)
            for month in range(3, 13)
            for top_n, cell_count in ((10, 10), (20, 11), (100, 11))
        ),
    ],
    [
        *(crash((24 + step / 100, 121.0), month_text="1") for step in range(11)),
        crash(D, deaths=1, month_text="2"),
        crash((24.1, 121.0), deaths=2, month_text="2"),
    ],
)

example(
    "emerging_hotspots",
    [
        (*A, 78, 66, 65 / math.sqrt(3828 / 18), "rising"),
        (*B, 1, -11, -10 / math.sqrt(858 / 18), "steady"),
        (*C, 12, 0, 0.0, "steady"),
        (*D, 6, -36, -35 / math.sqrt(2808 / 18), "falling"),
    ],
    [
        *(
            crash(A, month_text=str(month))
            for month in range(1, 13)
            for _ in range(month)
        ),
        crash(B, month_text="1"),
        *(crash(C, month_text=str(month)) for month in range(1, 13)),
        *(crash(D, month_text=str(month)) for month in range(1, 7)),
        crash(E, month_text="13"),
    ],
)

# Two accidents on every other day give a mean of 1 and a standard deviation of 1.
example(
    "city_daily_spikes",
    [
        *(
            (
                NORTH,
                timestamp_at(day_offset * DAY).date(),
                2 - day_offset % 2 * 2,
                rolling_total,
                None,
                None,
                False,
            )
            for day_offset, rolling_total in enumerate([2, 2, 4, 4, 6, 6, *[8, 6] * 11])
        ),
        (NORTH, timestamp_at(28 * DAY).date(), 5, 11, 1.0, 4.0, True),
    ],
    [
        *(
            crash(A, when=timestamp_at(day_offset * DAY))
            for day_offset in [*range(0, 28, 2)] * 2 + [28] * 5
        ),
        crash(A, when=timestamp_at(40 * DAY), **ON_HIGHWAY),
    ],
)

example(
    "recency_weighted_risk",
    [(*A, 2, day(12, 31), 12.0, 100.0), (*B, 1, day(12, 31), 1.0, 100 / 12)],
    [
        crash(A, injuries=3, date_text="20251231"),
        crash(A, injuries=1, date_text="20251002"),
        crash(B, date_text="20251231"),
        crash(C, date_text="20260101"),
    ],
)

example(
    "hotspot_regions",
    [
        (*A, 3, 2, 3, 0, 24, 25.0, 25.02, 121.0, 121.01),
        (25.04, 121.01, 1, 0, 1, 0, 4, 25.04, 25.04, 121.01, 121.01),
    ],
    [
        crash(A, injuries=3),
        crash((25.01, 121.01), injuries=3),
        crash((25.02, 121.01), injuries=1),
        crash((25.03, 121.01)),
        crash((25.04, 121.01), injuries=1),
    ],
)

example(
    "risk_pyramid",
    [
        *(
            (cell_size, *A, 1, 0, 3, 10, 100.0, "HIGH")
            for cell_size in (0.001, 0.005, 0.01, 0.05)
        ),
        (0.001, 25.026, 121.0, 1, 0, 1, 4, 40.0, "MEDIUM"),
        (0.005, 25.025, 121.0, 1, 0, 1, 4, 40.0, "MEDIUM"),
        (0.01, 25.03, 121.0, 1, 0, 1, 4, 40.0, "MEDIUM"),
        (0.05, 25.05, 121.0, 1, 0, 1, 4, 40.0, "MEDIUM"),
        (0.1, *A, 2, 0, 4, 14, 100.0, "HIGH"),
    ],
    [crash(A, injuries=3), crash((25.026, 121.0), injuries=1)],
)

example(
    "condition_risk_grids",
    [
        ("night", *A, 1, 10, 100.0, "HIGH", 2.0),
        ("morning", *A, 1, 1, 100.0, "HIGH", 1.0),
        ("morning", *B, 1, 1, 100.0, "HIGH", 1.0),
        ("rain", *A, 1, 10, 100.0, "HIGH", 1.0),
        ("rain", *B, 1, 4, 40.0, "MEDIUM", 1.0),
        ("intersection", *A, 1, 1, 100.0, "HIGH", 2.0),
    ],
    [
        crash(A, injuries=3, time_text="055959", weather="雨"),
        crash(A, time_text="060000", road_type="交岔路"),
        crash(B, injuries=1, time_text="83000", weather="雨"),
        crash(B, time_text="115959", weather="暴雨"),
    ],
)

example(
    "city_hotspots",
    [
        (NORTH, 1, *A, 1, 4, 100.0, 50.0),
        (NORTH, 2, *B, 1, 4, 100.0, 40.0),
        (SOUTH, 1, *A, 1, 1, 100.0, 50.0),
    ],
    [
        crash(B, injuries=1),
        crash(A, injuries=1),
        crash(A, **IN_SOUTH),
        crash(C, injuries=3, **ON_HIGHWAY),
    ],
)

example(
    "cell_leading_causes",
    [(*A, 1, "d", 2, 0, 0.4), (*A, 2, "c", 1, 1, 0.2), (*A, 3, "B", 1, 0, 0.2)],
    [
        *(crash(A, cause=cause) for cause in ("d", "d", "a", "B", None)),
        crash(A, deaths=1, cause="c"),
        crash(B, cause=None),
    ],
)

example(
    "cell_percentiles",
    [
        (*A, 11, 1, 100.0, 0.55, 1.0),
        (*B, 4, 2, 75.0, 0.95, 1.0),
        (*C, 4, 2, 75.0, 0.95, 1.0),
        (*D, 1, 4, 25.0, 1.0, 1.0),
    ],
    [crash(A, deaths=1), crash(B, injuries=1), crash(C, injuries=1), crash(D)],
)

example(
    "rescore_with_weights",
    [
        ("standard", *A, 10, 100.0, "HIGH", 1, 0),
        ("standard", *B, 2, 20.0, "LOW", 2, 0),
        ("frequency", *A, 1, 50.0, "MEDIUM", 2, -1),
        ("frequency", *B, 2, 100.0, "HIGH", 1, 1),
        ("casualties", *A, 3, 100.0, "HIGH", 1, 0),
        ("casualties", *B, 0, 0.0, "LOW", 2, 0),
        ("deaths", *A, 0, 0.0, "LOW", 1, 0),
        ("deaths", *B, 0, 0.0, "LOW", 1, 1),
    ],
    [crash(A, injuries=3), crash(B), crash(B)],
)

# A 2.5 km radius covers a 5 x 5 block of cells, excluding its corners.
CELLS_IN_RADIUS = [
    (round(25 + lat_offset / 100, 6), round(121 + lng_offset / 100, 6))
    for lat_offset, lng_offset in product(range(-2, 3), repeat=2)
    if abs(lat_offset * lng_offset) < 4
]
KERNEL_WEIGHTS = [
    (1 - (great_circle_km(A, cell) / 2.5) ** 2) ** 2 for cell in CELLS_IN_RADIUS
]

example(
    "smoothed_risk_surface",
    [
        (*cell, 10 * (cell == A), 1, 10 * weight, 100 * weight)
        for cell, weight in zip(CELLS_IN_RADIUS, KERNEL_WEIGHTS)
    ],
    [crash(A, injuries=3)],
)

ISOLATED_CELLS = [(22 + step / 2, 120.0) for step in range(6)]

example(
    "hotspot_significance",
    [
        *((*cell, 2, 20, math.sqrt(7), "hot") for cell in (A, B)),
        *((*cell, 1, 1, -1 / math.sqrt(3), "neither") for cell in ISOLATED_CELLS),
    ],
    [crash(A, injuries=3), crash(B, injuries=3), *map(crash, ISOLATED_CELLS)],
)

example(
    "condition_cube",
    [
        (
            city[0] + day_part[0] + road_type[0] + weather_bit,
            city[1],
            day_part[1],
            weather,
            road_type[1],
            *metrics,
        )
        for city in ((0, NORTH), (8, None))
        for day_part in ((0, "morning"), (4, None))
        for road_type in ((0, "一般路段"), (1, None))
        for weather_bit, weather, *metrics in (
            (0, "雨", 1, 1, 0, 40.0),
            (0, None, 1, 0, 2, None),
            (2, None, 2, 1, 2, 40.0),
        )
    ],
    [
        crash(A, deaths=1, weather="雨", speed_limit="40"),
        crash(B, injuries=2, weather=None, speed_limit="fast"),
    ],
)

example(
    "city_cause_lift",
    [
        (NORTH, "a", 2, 1, 2.25, 8 / 9),
        (NORTH, "b", 1, 0, 0.75, 4 / 3),
        (SOUTH, "a", 1, 0, 0.75, 4 / 3),
        (SOUTH, "b", 0, 0, 0.25, 0.0),
    ],
    [
        *(crash(A, cause=cause) for cause in ("a", "b", None)),
        crash(A, deaths=1, cause="a"),
        crash(A, cause="a", **IN_SOUTH),
        crash(A, cause="c", **ON_HIGHWAY),
    ],
)

NULL_TYPE_FIELDS = {"road_type": None, "vehicle_type": None}

example(
    "fatal_condition_rules",
    [
        ("weather=雨", 1, 4, 2, 2.0),
        ("lighting=暗", 1, 2, 2, 4.0),
        ("lighting=暗 & weather=雨", 2, 2, 2, 4.0),
    ],
    [
        *[crash(A, deaths=1, weather="雨", lighting="暗", **NULL_TYPE_FIELDS)] * 2,
        *[crash(A, weather="雨", **NULL_TYPE_FIELDS)] * 2,
        *[crash(A, **NULL_TYPE_FIELDS)] * 4,
    ],
)

example(
    "driver_risk_profile",
    [
        ("機車", 20, None, 2, 1, 1, 0.5, 0.5),
        ("機車", 120, None, 1, 1, 0, 1.0, 0.0),
        ("機車", None, None, 3, 3, 0, 1.0, 0.0),
    ],
    [
        *(crash(A, party_age=age) for age in ("20", "120", "121", "-1", None)),
        crash(A, deaths=1, party_age="29", party_order="01"),
        crash((0.0, 0.0)),
    ],
)

# A three-party accident with a duplicate row, a two-party accident, and one with no first party.
PARTIES = [
    crash(A, deaths=1, vehicle_type="car", party_age="150"),
    *[crash(A, party_order="2", vehicle_type="bus", party_age="18")] * 2,
    crash(A, party_order="03", vehicle_type=None, party_age="70"),
    crash(B, vehicle_type="car"),
    crash(B, party_order="2", vehicle_type="bus"),
    crash(C, party_order="01", vehicle_type=None, party_age=None),
]

example(
    "assemble_accidents",
    [
        (1, 4, 3, 1, "bus,car", 18, 70),
        (5, 2, 2, 1, "bus,car", 30, 30),
        (7, 1, 1, 0, "", None, None),
    ],
    PARTIES,
)

example(
    "vehicle_collision_matrix",
    [("car", "bus", 2, 1, 0.5), ("car", None, 1, 1, 1.0)],
    PARTIES,
)

example(
    "recover_coordinates",
    [
        (1, "swapped", *D),
        (2, "place", 25.005, 121.0),
        (3, "none", None, None),
        (4, "none", None, None),
    ],
    [
        crash(D[::-1], place_text="tight"),
        *(crash((0.0, 0.0), place_text=place) for place in ("tight", "wide", "")),
        *(crash(at, place_text="tight") for at in (A, B)),
        *(crash(at, place_text="wide") for at in (A, (25.0, 121.03))),
        crash(A, place_text=""),
        crash((0.0, 0.0), place_text="tight", party_order="2"),
    ],
)

example(
    "infer_cities",
    [(1, SOUTH, 0.5), (2, None, None)],
    [crash(B, **ON_HIGHWAY), crash(D, **ON_HIGHWAY), crash(A), crash(C, **IN_SOUTH)],
)

example(
    "corrected_risk_grid",
    [
        (*A, 2, 1, 20, 10, 100.0, 100.0, "HIGH", "HIGH", "changed"),
        (*B, 0, 1, 0, 4, 0.0, 40.0, "NO_DATA", "MEDIUM", "added"),
        (*D, 1, 1, 1, 1, 5.0, 10.0, "LOW", "LOW", "rescaled"),
    ],
    [*[crash(A, injuries=3)] * 2, crash(B[::-1], injuries=1), crash(D)],
)

CONSTANT_FIELDS = ("road_type", "cause", "city", "hour")

# A file's arrival time is its earliest received_at, so b and c tie and use only a as the baseline.
example(
    "delivery_drift",
    [
        *(
            ("a", field, 500, 0, 500, None, False)
            for field in ("weather", *CONSTANT_FIELDS)
        ),
        ("b", "weather", 500, 500, 76, 0.152, True),
        ("c", "weather", 500, 500, 0, 0.15, False),
        *(
            (file, field, 500, 500, 0, 0.0, False)
            for file in "bc"
            for field in CONSTANT_FIELDS
        ),
    ],
    [
        crash(
            A,
            source_file=file,
            received_at=timestamp_at(arrival_seconds),
            weather=weather,
        )
        for file, arrival_seconds, weather, count in (
            ("a", 0, "雨", 100),
            ("a", 0, None, 400),
            ("b", 1, "雨 ", 76),
            ("b", 9, "雨", 24),
            ("b", 9, None, 400),
            ("c", 1, "雨", 25),
            ("c", 1, None, 475),
        )
        for _ in range(count)
    ],
)

# Two adjacent cells have 6 of the 100 accidents within three days, and their sites tie. Elsewhere,
# 4 accidents in one day are below the minimum, and 90 at one location in one day are close to the
# expected count.
example(
    "passing_hazards",
    [(*A, day(3, 9), day(3, 11), 6, 0.36, 6 * math.log(6 / 0.36) - 6 + 0.36)],
    [
        *(
            crash(at, when=timestamp_at(day_offset * DAY))
            for at in (A, (25.0, 121.001))
            for day_offset in range(3)
        ),
        *[crash(D, when=timestamp_at(50 * DAY))] * 4,
        *[crash(E, when=timestamp_at(100 * DAY))] * 90,
        crash(A, time_text="noon"),
    ],
)

example(
    "street_risk",
    [
        (1, "a", 0.5, 0.0, 2, 2, 10.0),
        (2, "a", 0.5, 0.111, 2, 2, 10.0),
        (3, "b", 0.0, 0.101, 3, 12, 60.0),
        (4, None, None, None, None, None, None),
        (5, None, None, None, None, None, None),
        (6, "a", 1.0, 0.0, 1, 1, 5.0),
    ],
    [
        crash(A, road_name="b", road_km="0", injuries=3),
        crash(E, road_name="b", road_km="0.499999"),
        crash((25.0, 121.008), road_name="b", road_km="0.499999"),
        crash(A, road_name="a", road_km="0.5"),
        crash((25.0, 121.004), road_name="a", road_km="0.9"),
        crash(C, road_name="a", road_km="1"),
        *(
            crash(at, injuries=3, road_name="too long", road_km="2")
            for at in (D, (24.01, 121.0))
        ),
    ],
    query_points=requests(
        (25.0, 121.002),
        (25.001, 121.002),
        (25.0, 121.009),
        (25.002, 121.0),
        D,
        C,
        (0.0, 0.0),
    ),
)

# Vehicle 1's trip origins lie in a line, 167 m apart, so each of the middle two has three points
# (including itself) within the search radius.
YARD_POSITIONS = [(25.0045, 121.0), (25.003, 121.0), (25.0015, 121.0), A]

example(
    "vehicle_bases",
    [
        (1, 4, 3, 25.003, 121.0, 70.0, "HIGH"),
        (2, 3, 3, *D, 0.0, "NO_DATA"),
        (3, 2, 2, None, None, None, None),
    ],
    THREE_RISK_LEVEL_RECORDS,
    fleet_pings=[
        *(ping(i, 1, i * DAY, at) for i, at in enumerate(YARD_POSITIONS)),
        *(ping(10 + i, 2, i * 601, D) for i in range(3)),
        *(ping(20 + seconds, 3, seconds, A) for seconds in (0, 600, 1201, 1201)),
    ],
)

# Deleting one record halves the maximum raw score, which doubles the normalized scores of the
# other cells, however distant.
example(
    "revised_risk_answers",
    [
        (1, 100.0, 100.0, "HIGH", "HIGH", 2, 1, 0, 0, 6, 3, "totals"),
        (2, 20.0, 40.0, "LOW", "MEDIUM", 1, 1, 0, 0, 1, 1, "level"),
        (3, 5.0, 10.0, "LOW", "LOW", 1, 1, 0, 0, 0, 0, "score"),
        (4, 5.0, 10.0, "LOW", "LOW", 1, 1, 0, 0, 0, 0, "score"),
        (5, 0.0, 10.0, "NO_DATA", "LOW", 0, 1, 0, 0, 0, 0, "level"),
    ],
    [crash(A, injuries=3), *THREE_RISK_LEVEL_RECORDS],
    record_amendments=assign_ids(
        [
            {"record_id": 1, "change_kind": "delete", "issued_at": timestamp_at(0)},
            {
                **crash(D),
                "record_id": 9,
                "change_kind": "upsert",
                "issued_at": timestamp_at(0),
            },
        ],
        "amendment_id",
    ),
    query_points=requests(A, B, C, C, D, E, (None, 121.0)),
)
