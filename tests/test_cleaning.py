"""Tests for parsing text fields in police records. All malformed values here are synthetic."""

import datetime
import decimal
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from hazardgrid.functions import text
from hazardgrid.operators import cleaning
from hazardgrid.schemas import TEXT_FIELDS
from tests.support import accidents, record, records, settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark):
    """Yield a function mapping a field's raw values to cleaned values, in ANSI or legacy mode."""

    def parse_field(field, raw_values, *columns):
        accidents_df = accidents(
            spark, [record(**{field: value}) for value in raw_values]
        )
        parsed_rows = collect_tuples(
            cleaning.extract_time(accidents_df).select("record_id", *columns)
        )
        return {
            list(raw_values)[row[0] - 1]: row[1] if len(row) == 2 else row[1:]
            for row in parsed_rows
        }

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield parse_field


def test_parses_integers(read):
    expected = {
        " 7 ": 7,
        "+07": 7,
        "50.9": 50,
        "-1.5": -1,
        "7.": 7,
        "2147483647": 2147483647,
    }
    expected |= dict.fromkeys(
        [None, "", "abc", "1e2", ".5", "５０", "7\n", "\t7", "2147483648"]
    )
    assert read("speed_limit", expected, "speed_limit") == expected


def test_keeps_only_decimal_coordinates_within_bounding_box(read):
    valid = {
        "21.5": 21.5,
        "26.5": 26.5,
        " 25.05 ": 25.05,
        "2.505E1": 25.05,
        "+25.": 25.0,
    }
    invalid = [
        None,
        "",
        "21.4999",
        "26.5001",
        "NaN",
        "25d",
        "0x19p0",
        "25,05",
        "25.05\n",
        "1e999",
    ]
    assert read("lat", [*valid, *invalid], "lat") == valid


def test_keeps_only_first_party_records(read):
    assert read(
        "party_order", ["1", "01", "1 ", "1.0", "１", "2", None], "injuries"
    ) == {"1": 1}


def test_hour_range_is_not_validated(read):
    expected = {
        "083000": 8,
        "83000": 83,
        "240000": 24,
        "7": 7,
        "-10000": -1,
        "8:30": None,
        "": None,
    }
    assert read("time_text", expected, "hour") == expected


def test_parses_casualty_counts(read):
    expected = {
        "死亡0;受傷2": (0, 2),
        "死亡0;受傷21": (0, 21),
        "死亡1;受傷2": (1, 2),
        "受傷2;死亡1": (1, 2),
        "死亡;死亡3;死亡4": (3, 0),
        "死亡 1;受傷２": (0, 0),
        "死亡99999999999;受傷01": (0, 1),
        None: (0, 0),
    }
    assert read("casualty_text", expected, "deaths", "injuries") == expected


def test_extracts_city_as_longest_matching_prefix(read):
    expected = {
        "青嵐市政府警察局": "青嵐市",
        "青嵐市市區分局": "青嵐市市",
        "𠮷𠮷𠮷縣": "𠮷𠮷𠮷縣",
    }
    expected |= dict.fromkeys([None, "", "港區巡警隊", "青市分局", "一二三四市"])
    assert read("police_unit", expected, "city") == expected


def test_timestamp_parsing_is_strict(read):
    # 02:30 on this date falls in the daylight saving gap of the session time zone.
    times = {"023000": datetime.datetime(2025, 3, 9, 2, 30)}
    times |= dict.fromkeys(["240000", "126000", "120060", "83000", "0830000", None])
    assert read("time_text", times, "occurred_at") == times
    dates = {"20240229": datetime.datetime(2024, 2, 29, 8, 30)}
    dates |= dict.fromkeys(
        ["20250229", "20251301", "00000101", "114/3/7", "2025039", None]
    )
    assert read("date_text", dates, "occurred_at") == dates


def test_cell_boundaries_match_double_precision_division(read):
    boundaries = [f"{119 + step / 100 + 0.005:.3f}" for step in range(349)]

    def snap_to_grid(boundary):
        cell_index = decimal.Decimal(float(boundary) / 0.01).quantize(
            1, decimal.ROUND_HALF_UP
        )
        return round(int(cell_index) * 0.01, 6)

    assert snap_to_grid("119.195") == 119.19
    assert read("lng", boundaries, "grid_lng") == {
        boundary: snap_to_grid(boundary) for boundary in boundaries
    }


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789 .+-e\n死亡", max_size=6), min_size=40, max_size=80))
def test_parses_arbitrary_text_without_error(spark, values):
    def parse_int(value):
        match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", value)
        return match and int(match[1])

    fields = set(TEXT_FIELDS) - {"lat", "lng", "party_order"}
    accidents_df = accidents(
        spark, [record(**dict.fromkeys(fields, value)) for value in values]
    )
    cleaned_rows = sorted(
        cleaning.extract_time(accidents_df).collect(), key=lambda row: row.record_id
    )
    assert [row.party_age for row in cleaned_rows] == list(map(parse_int, values))


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("a,", "b"), ("a", ",b"), ("a", None)]
    records_df = records(
        spark, [{"cause": cause, "weather": weather} for cause, weather in pairs]
    )
    assert (
        records_df.select(text.fingerprint(["cause", "weather"])).distinct().count()
        == 5
    )
