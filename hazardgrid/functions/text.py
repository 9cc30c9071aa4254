"""Expressions that parse free-text fields in police records into typed values.

Malformed input returns null instead of raising an error, whether or not ANSI mode is enabled.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"^ *[+-]?[0-9]++\.?[0-9]* *\z"
_DECIMAL_CHARACTERS = r"^[0-9.eE+ -]+\z"
_DIGITS = r"^[0-9]+\z"

# Source format: "死亡1;受傷2" means one dead and two injured; unit names start with the county or city.
DEAD = "死亡"
INJURED = "受傷"
_COUNTY = "縣"
_CITY = "市"

# Fast path: these cover nearly all accidents, and string equality is far cheaper than a regex.
_COMMON_CASUALTY_COUNTS = [{DEAD: 0, INJURED: injured} for injured in (1, 2, 3)]


def is_blank(text: str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.expr(f"{text} IS NULL OR trim({text}) = ''")


def whole_number(text: str) -> Column:
    """Parse optionally signed ASCII digits as an int, truncating any fractional part."""
    digits = f"substring_index({text}, '.', 1)"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_WHOLE_NUMBER}' THEN try_cast({digits} AS INT) END"
    )


def decimal_number(text: str) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this rejects ``NaN``, ``25d`` and hex."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_CHARACTERS}' THEN try_cast({text} AS DOUBLE) END"
    )


def hour_of(time_text: str) -> Column:
    """Parse the hour from the first two characters of an HHMMSS time, without range validation."""
    return whole_number(f"left({time_text}, 2)")


def parse_casualty_count(casualty_text: str, label: str) -> Column:
    """Extract the first number that directly follows ``label`` (``DEAD`` or ``INJURED``)."""
    common_cases = " ".join(
        f"WHEN '{DEAD}{counts[DEAD]};{INJURED}{counts[INJURED]}' THEN {counts[label]}"
        for counts in _COMMON_CASUALTY_COUNTS
    )
    digits = f"regexp_extract({casualty_text}, '{label}([0-9]+)', 1)"
    return F.expr(
        f"CASE {casualty_text} {common_cases} ELSE try_cast(nullif({digits}, '') AS INT) END"
    )


def city_of(police_unit: str) -> Column:
    """Extract the county or city prefix of a unit name, trying four characters and then three."""
    return F.expr(f"""
        CASE
            WHEN substr({police_unit}, 4, 1) IN ('{_COUNTY}', '{_CITY}') THEN left({police_unit}, 4)
            WHEN substr({police_unit}, 3, 1) IN ('{_COUNTY}', '{_CITY}') THEN left({police_unit}, 3)
        END""")


def parse_timestamp(date: str, time: str) -> Column:
    """Strictly parse a YYYYMMDD date and an HHMMSS time into a ``TIMESTAMP_NTZ``."""
    date_int = f"try_cast({date} AS INT)"
    time_int = f"try_cast({time} AS INT)"
    # Explicitly reject year 0 and second 60, which Spark would otherwise accept.
    return F.expr(f"""
        CASE WHEN octet_length({date}) = 8 AND octet_length({time}) = 6
            AND concat({date}, {time}) RLIKE r'{_DIGITS}'
            AND {date} >= '0001' AND {time_int} % 100 < 60
        THEN try_make_timestamp_ntz(
            int({date_int} DIV 10000), int({date_int} DIV 100 % 100), {date_int} % 100,
            int({time_int} DIV 10000), int({time_int} DIV 100 % 100), {time_int} % 100
        ) END""")


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 digest of string columns so long records can be matched on a 32-byte key.

    A hash of the lengths is prepended to distinguish null from empty and preserve field boundaries.
    """
    lengths = ", ".join(f"coalesce(octet_length({name}), -1)" for name in columns)
    values = ", ".join(columns)
    return F.expr(
        f"unhex(sha2(concat_ws(',', string(xxhash64({lengths})), {values}), 256))"
    )
