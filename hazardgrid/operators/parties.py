"""Party-level analyses of the accidents in the service area, built from raw party records.

Records have no accident id. The parties to an accident share its raw date, time, police unit and
coordinates, so those columns form the composite key of a *case*.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hazardgrid.functions import measures, scoring
from hazardgrid.functions.text import whole_number
from hazardgrid.operators.cleaning import (
    is_first_party,
    located_parties,
    null_if_implausible,
)

_CASE_KEY = ["date_text", "time_text", "police_unit", "lat_text", "lng_text"]


def assemble_accidents(records: DataFrame) -> DataFrame:
    """Return one row per case.

    The grid omits cases with no first party and double-counts those with two.
    """
    cases = _group_by_case(records).agg(
        F.min("record_id").alias("case_id"),
        F.count("*").alias("party_rows"),
        F.size(F.collect_set("party_number")).cast("long").alias("parties"),
        F.count_if(is_first_party()).alias("first_party_rows"),
        F.concat_ws(",", F.sort_array(F.collect_set("vehicle_type"))).alias(
            "vehicle_types"
        ),
        F.min(null_if_implausible("party_age")).alias("youngest_age"),
        F.max(null_if_implausible("party_age")).alias("oldest_age"),
    )
    return cases.drop(*_CASE_KEY)


def vehicle_collision_matrix(records: DataFrame) -> DataFrame:
    """Count cases and fatal cases by first-party vehicle type and other-party vehicle type.

    Each case is reduced to two sets of vehicle types, and cases with equal sets are aggregated
    before exploding, so a multi-vehicle accident never expands into all pairs of its rows.
    """
    # Wrap in a struct so that collect_set keeps null vehicle types.
    vehicle = F.struct("vehicle_type")
    party_filters = {
        "first_vehicle": is_first_party(),
        "other_vehicle": F.col("party_number") >= 2,
    }
    return (
        _group_by_case(records)
        .agg(
            *(
                F.sort_array(F.collect_set(F.when(condition, vehicle))).alias(name)
                for name, condition in party_filters.items()
            ),
            F.bool_or(scoring.is_fatal()).alias("fatal"),
        )
        .groupBy(*party_filters)
        .agg(F.count("*").alias("cases"), F.count_if("fatal").alias("fatal_cases"))
        .withColumn("first_vehicle", F.explode("first_vehicle.vehicle_type"))
        .withColumn("other_vehicle", F.explode("other_vehicle.vehicle_type"))
        .groupBy(*party_filters)
        .agg(*measures.sum_columns("cases", "fatal_cases"))
        .withColumn("fatal_share", F.col("fatal_cases") / F.col("cases"))
    )


def driver_risk_profile(records: DataFrame) -> DataFrame:
    """Compute party counts, first-party share and fatal share by vehicle type, age decade and sex."""
    age_band = (F.floor(null_if_implausible("party_age") / 10) * 10).cast("int")
    return (
        located_parties(records)
        .groupBy("vehicle_type", age_band.alias("age_band"), "party_sex")
        .agg(
            F.count("*").alias("parties"),
            F.count_if(is_first_party()).alias("first_parties"),
            F.count_if(scoring.is_fatal()).alias("fatal_parties"),
        )
        .withColumns(
            {
                "first_party_share": F.col("first_parties") / F.col("parties"),
                "fatal_share": F.col("fatal_parties") / F.col("parties"),
            }
        )
    )


def _group_by_case(records: DataFrame) -> GroupedData:
    keyed_records = records.withColumns(
        {
            "lat_text": F.col("lat"),
            "lng_text": F.col("lng"),
            "party_number": whole_number("party_order"),
        }
    )
    return located_parties(keyed_records).groupBy(*_CASE_KEY)
