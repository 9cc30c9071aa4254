"""Synthetic test data with ties, boundary values, duplicates and deliberately malformed text.

Values are sampled from short lists and coarse steps, so that edge cases (tied scores, gaps exactly
at the threshold, positions on a boundary) occur frequently.
"""

import csv
import datetime
import io
import math
import random

from hazardgrid.config import SOURCE_HEADERS
from hazardgrid.schemas import REQUIRED_FIELDS, TEXT_FIELDS
from tests.support import timestamp_at, assign_ids, record

NAN, INF = math.nan, math.inf

EDGE_CASE_TEXT = {
    "lat": [
        "",
        " ",
        "NaN",
        "25.05d",
        "0x19p0",
        "\t25.05",
        "25.05\n",
        "2505e-2",
        " +25.0 ",
        "21.5",
    ],
    "lng": ["Infinity", "121,52", "119.195", "122.5", "122.50001", "121.", "１２１.５"],
    "party_order": ["01", "1 ", "1.0", "１", "0", "-2", "2\n", "99999999999"],
    "time_text": [
        "240000",
        "83000",
        "8:30",
        "126100",
        "120060",
        "-10000",
        " 50000",
        "",
        "7.",
    ],
    "date_text": ["20250229", "00000101", "114/3/7", "2025030", "20260101", "20241231"],
    "month_text": ["0", "13", "07", "-1", "3.9", "三月", "100"],
    "casualty_text": [
        "受傷2;死亡1",
        "死亡;受傷02",
        "死亡 1",
        "死亡１",
        "死亡x死亡2",
        "受傷99999999999",
    ],
    "speed_limit": [
        "50.9",
        " 60 ",
        "50km",
        "1e2",
        "-0.5",
        "2147483647",
        "2147483648",
        ".5",
    ],
    "party_age": ["-1", "150", "37.0", "120", "0", "+65"],
    "cause": [
        "",
        " ",
        'a,"b"',
        "two\nlines",
        "back\\slash",
        "speeding\u3000",
        "𠮷",
        "ｚ",
        "#x",
    ],
    "police_unit": [
        "",
        " 青嵐市分局",
        "青嵐市市區分局",
        "𠮷𠮷𠮷縣分局",
        "港區巡警隊",
        "市市",
    ],
    "severity_class": ["a1", "A3"],
    "weather": ["雨 ", "暴雨", ""],
    "road_km": ["3K+250", "-1", "1.", "0001.500000", "1.4999999", "1234567"],
    "road_name": ["", " "],
    "place_text": ["", " "],
    "vehicle_type": ["", "a,b"],
}

EDGE_CASE_POSITIONS = [
    (None, 121.5),
    (25.0, None),
    (NAN, 121.5),
    (25.0, NAN),
    (INF, -INF),
    (0.0, 0.0),
    (121.52, 25.05),
    (21.5, 119.0),
    (21.499, 121.52),
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table."""
    rng = random.Random(seed)
    records = party_records(rng, 450)
    return {
        "party_records": records,
        "delivery_lines": delivery_lines(rng),
        "record_amendments": record_amendments(rng, records),
        "query_points": query_points(rng),
        "motor_policies": motor_policies(rng),
        "fleet_pings": fleet_pings(rng),
        "planned_routes": planned_routes(rng),
        "rating_zones": rating_zones(rng),
    }


def position(rng):
    """Return a random (lat, lng), usually near one junction or its town, sometimes island-wide."""
    spread = rng.choice([0, 0.0008, 0.004, 0.015, 0.015, 0.04, 0.9])
    return tuple(
        round(center + rng.uniform(-spread, spread), 5)
        for center in (25.0449, 121.5151)
    )


def random_timestamp(rng):
    """Return a time on or a second after a five-minute mark, skewed to one morning of the year."""
    day = rng.choice([0, 0, 0, 30, rng.randrange(-67, 298), rng.randrange(-67, 298)])
    return timestamp_at(
        day * 86400 + 300 * rng.randrange(60) + rng.choice([0, 0, 0, 1])
    )


def party_records(rng, num_accidents):
    rows = []
    for _ in range(num_accidents):
        occurred_at = random_timestamp(rng)
        deaths = rng.choice([0] * 8 + [1, 2])
        delay = datetime.timedelta(days=rng.choice([0, 0, 0, -2, 7, 7.00001, 40]))
        accident = record(
            position(rng),
            occurred_at,
            received_at=occurred_at + delay,
            source_file=f"week_{rng.randrange(4)}.csv",
            casualty_text=f"死亡{deaths};受傷{rng.randrange(3)}",
            severity_class="A1" if deaths else "A2",
            cause=f"cause {rng.randrange(rng.choice([3, 40]))}",
            police_unit=rng.choice(
                ["青嵐市分局", "白露縣分局", f"第{rng.randrange(12)}市分局"]
            ),
            weather=rng.choice(["晴", "雨"]),
            road_type=rng.choice(["交岔路", "一般路段"]),
            protection="無" if rng.random() < 0.1 + 0.5 * deaths else "有",
            road_name=rng.choice(["trunk", "trunk", f"lane {rng.randrange(30)}"]),
            road_km=str(rng.randrange(90) / 20),
            place_text=f"corner {rng.randrange(120)}",
        )
        if rng.random() < 0.04:
            accident.update(lat=accident["lng"], lng=accident["lat"])
        for order in range(1, rng.choice([2, 3, 4])):
            vehicle_type = rng.choice(["機車", "機車", "大貨車"])
            party = {
                **accident,
                "party_order": str(order),
                "vehicle_type": vehicle_type,
            }
            for name in TEXT_FIELDS:
                if rng.random() < 0.06:
                    party[name] = rng.choice([None, *EDGE_CASE_TEXT.get(name, [])])
            rows += [party] * rng.choice([1] * 12 + [2, 3])
    rows += [{**row, "source_file": "again.csv"} for row in rng.sample(rows, 30)]
    rng.shuffle(rows)
    return [{"record_id": 7 * index - 500, **row} for index, row in enumerate(rows)]


def to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def to_csv_lines(rows, fields=REQUIRED_FIELDS):
    """Return a CSV header and one line per record, with the fields in the given order."""
    header = to_csv_line(SOURCE_HEADERS.get(name, name) for name in fields)
    return [
        header,
        *(
            to_csv_line(row.get(name) for name in fields).replace("\n", " ")
            for row in rows
        ),
    ]


def generate_delivery_files(rng):
    """Generate the lines of each file in a delivery, keyed by file name."""

    def generate_lines(fields):
        return to_csv_lines(party_records(rng, 25), fields)

    plain = generate_lines(["place_text", *REQUIRED_FIELDS])
    reordered = generate_lines(TEXT_FIELDS[::-1])
    return {
        "114年度 plain+1%.csv": [
            *plain,
            "",
            "  ",
            "footer",
            plain[0],
            plain[1] + ",surplus",
        ],
        "114年度shuffled.csv": ["\ufeff" + reordered[0], *reordered[1:]],
        "114年度marked.csv": [
            "\ufeff" + generate_lines(REQUIRED_FIELDS)[0],
            '25.05,"121.52",1,"",',
        ],
        "114年度header_only.csv": plain[:1],
        "114年度incomplete.csv": generate_lines(REQUIRED_FIELDS[1:]),
        "114年度upper.CSV": plain,
        "114年度backup.csv.bak": plain,
        "113年度older.csv": plain,
    }


def to_delivery_rows(files):
    """Convert files to ``delivery_lines`` table rows, whose line numbers need not start at 1."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 3)
    ]


def delivery_lines(rng):
    rows = to_delivery_rows(generate_delivery_files(rng))
    rng.shuffle(rows)
    return rows


def record_amendments(rng, records):
    target_ids = [row["record_id"] for row in rng.sample(records, 100)] + [-1, -2, -4]
    rows = [
        {
            **{name: source.get(name) for name in REQUIRED_FIELDS},
            "record_id": rng.choice(target_ids),
            "issued_at": timestamp_at(rng.randrange(3)),
            "received_at": random_timestamp(rng),
            "change_kind": rng.choice(
                ["upsert"] * 4 + ["delete"] * 2 + ["DELETE", "review"]
            ),
        }
        for source in party_records(rng, 90)
    ]
    rows = assign_ids(rows, "amendment_id")
    return rng.sample(rows + rows[:20], len(rows) + 20)


def query_points(rng):
    radii = [
        None,
        None,
        0.0,
        0.3,
        2.0,
        5.0,
        10.0,
        25.0,
        600.0,
        7300.0,
        2e4,
        INF,
        -1.0,
        -INF,
        NAN,
    ]
    distant_points = [
        (90, 0),
        (-90, 9),
        (25, 180),
        (25, -180),
        (-25.05, -58.48),
        (80, -60),
    ]
    grid_points = [
        (25.05, 121.52),
        (25.045, 121.52),
        (25.05, 121.515),
        (25.045, 121.515),
    ]
    circles = [
        (point, radius)
        for point in EDGE_CASE_POSITIONS + distant_points + grid_points
        for radius in radii
    ]
    circles += [(position(rng), rng.choice(radii)) for _ in range(300)]
    rows = [
        {"asked_at": random_timestamp(rng), "lat": lat, "lng": lng, "radius_km": radius}
        for (lat, lng), radius in circles
    ]
    return assign_ids(rows, "point_id")


def random_position(rng):
    lat, lng = rng.choice(EDGE_CASE_POSITIONS) if rng.random() < 0.1 else position(rng)
    return {"lat": lat, "lng": lng}


def motor_policies(rng):
    rows = []
    for _ in range(300):
        start = timestamp_at(
            86400 * rng.choice([0, 1, 23, 90, 91, rng.randrange(-60, 290)])
        ).date()
        term = rng.choice([None, -3, 0, 1, 23, 30, 365, 365, 365])
        rows.append(
            {
                **random_position(rng),
                "insurer": rng.choice(["big", "big", "Big", "small", ""]),
                "start_date": start,
                "end_date": (
                    None if term is None else start + datetime.timedelta(days=term)
                ),
                "vehicle_type": rng.choice([None, "機車", "大貨車"]),
                "driver_age": rng.choice([None, -1, 20, 45, 80]),
                "premium": rng.choice([None, 0, 1000, 36500]),
                "claim_count": rng.choice([None, -1, 0, 0, 0, 1]),
            }
        )
    return assign_ids(rows, "policy_id")


def fleet_pings(rng):
    rows = []
    for vehicle_id in range(12):
        offset_seconds = rng.randrange(24) * 300
        location = random_position(rng)
        for _ in range(400 if vehicle_id == 0 else rng.choice([1, 4, 60])):
            offset_seconds += rng.choice(
                [0, 0.25, 29.75, 30, 30, 60, 300, 300, 600, 600] * 3 + [600.5]
            )
            location = random_position(rng) if rng.random() < 0.4 else location
            rows.append(
                {
                    **location,
                    "vehicle_id": vehicle_id,
                    "fleet_id": rng.randrange(2) if vehicle_id == 0 else vehicle_id % 2,
                    "pinged_at": timestamp_at(offset_seconds),
                    "received_at": timestamp_at(
                        offset_seconds + 86400 * rng.choice([0, 0, 0, 3, 7, 8])
                    ),
                    "speed_kmh": rng.choice(
                        [None, NAN, INF, -1.0, 0.0, 50.0, 51.0, 200.0, 201.0]
                    ),
                }
            )
    rng.shuffle(rows)
    rows = assign_ids(rows, "ping_id")
    return rows + rng.sample(rows, 80)


def planned_routes(rng):
    def generate_waypoints():
        length = rng.choice([0, 1, 2, 2, 8])
        return [
            None if rng.random() < 0.05 else random_position(rng) for _ in range(length)
        ]

    rows = [
        {"journey_id": rng.randrange(30), "fleet_id": 1, "waypoints": route}
        for route in [None, *(generate_waypoints() for _ in range(60))]
    ]
    return assign_ids(rows + rows[-10:], "route_id")


def rating_zones(rng):
    def make_polygon(num_vertices):
        (lat, lng), ring = position(rng), []
        for vertex in range(num_vertices):
            angle = 2 * math.pi * vertex / num_vertices
            radius = rng.uniform(0.003, 0.06)
            lat_offset = radius * math.sin(angle)
            lng_offset = radius * math.cos(angle)
            ring.append({"lat": lat + lat_offset, "lng": lng + lng_offset})
        return ring

    closed = make_polygon(9)
    malformed = make_polygon(12)
    malformed[3:3] = [
        None,
        {"lat": None, "lng": 121},
        {"lat": NAN, "lng": 0},
        {"lat": 1, "lng": INF},
    ]
    oversized = [
        {"lat": lat, "lng": lng}
        for lat, lng in [(-80, -170), (-80, 1e9), (25.04001, 121.6)]
    ]
    rings = [
        None,
        [],
        make_polygon(2),
        make_polygon(3),
        make_polygon(40)[::-1],
        closed + closed[:1],
        malformed,
        oversized,
    ]
    rings.append(rng.sample(make_polygon(7), 7))
    rows = [
        {
            "zone_name": "zone",
            "population": rng.choice([None, -5, 0, 900, 900]),
            "boundary": ring,
        }
        for ring in rings
    ]
    return assign_ids(rows, "zone_id")
