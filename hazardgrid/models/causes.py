"""A naive Bayes classifier for the primary cause, implemented with aggregations and joins.

The model is a DataFrame, so it can be stored as a table and needs no limit on the cardinality of
causes or categorical features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import measures
from hazardgrid.joins import materialize_lookup, spread
from hazardgrid.models import TRAINING_MONTHS
from hazardgrid.operators.cleaning import null_if_implausible
from hazardgrid.runtime import materialize

# Pseudo-count, in accidents, that smooths each cause's frequencies towards the overall frequencies.
_SMOOTHING = 5.0

# The first feature is constant, so its counts give the number of accidents per cause.
_CONSTANT_FEATURE_INDEX = 0

# A prediction contains several unbounded strings, so it counts as multiple rows in the size estimate.
_SIZE_ESTIMATE_SQL = (
    "sum(2 + octet_length(concat_ws('', clues.value, predicted_cause)) DIV 100)"
)


def fit_cause_model(accidents: DataFrame) -> DataFrame:
    """Count ``accidents`` per feature value (``clue``) and non-null ``cause``."""
    return materialize(
        accidents.filter(F.col("cause").isNotNull())
        .select("cause", F.explode(_cause_features()).alias("clue"))
        .groupBy("clue", "cause")
        .agg(F.count("*").alias("accidents"))
    )


def with_predicted_cause(accidents: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely cause and its probability, both null if the model is empty.

    Each distinct feature combination is scored once, however many accidents share it.
    """
    count = F.col("accidents")
    is_constant = F.col("clue.field") == _CONSTANT_FEATURE_INDEX
    training_count = model.filter(is_constant).agg(F.sum(count)).scalar()
    frequencies = model.groupBy("clue").agg(F.sum(count).alias("with_clue"))
    feature_weights = model.join(frequencies, "clue").select(
        "clue",
        "cause",
        F.when(is_constant, count).alias("size"),
        F.when(
            ~is_constant,
            F.log1p(count / F.col("with_clue") * training_count / _SMOOTHING),
        ).alias("support"),
    )
    featurized = accidents.withColumn("clues", _cause_features())
    known_features = (
        spread(featurized.select("clues").distinct(), "clues")
        .withColumn("clue", F.explode("clues"))
        .join(frequencies, "clue", "left_semi")
        .withColumn("known", F.count_if(~is_constant).over(Window.partitionBy("clues")))
    )
    class_size = F.max("size")
    log_odds = (
        F.log(class_size)
        + measures.sum_or_zero("support")
        - F.max("known") * F.log1p(class_size / _SMOOTHING)
    )
    odds = F.col("odds")
    predictions = (
        known_features.join(feature_weights, "clue")
        .groupBy("clues", "cause")
        .agg(F.exp(log_odds).alias("odds"))
        .groupBy("clues")
        .agg(
            F.min(F.struct(-odds, "cause"))["cause"].alias("predicted_cause"),
            (F.max(odds) / F.sum(odds)).alias("confidence"),
        )
    )
    return featurized.join(
        materialize_lookup(predictions, _SIZE_ESTIMATE_SQL), "clues", "left"
    ).drop("clues")


def cause_prediction(accidents: DataFrame) -> DataFrame:
    """Train on labelled accidents from the training months, and predict a cause for all others."""
    in_training = F.col("month").between(*TRAINING_MONTHS) & F.col("cause").isNotNull()
    model = fit_cause_model(accidents.filter(in_training))
    predictions = with_predicted_cause(
        accidents.filter(~in_training.eqNullSafe(True)), model
    )
    return predictions.select("record_id", "cause", "predicted_cause", "confidence")


def _cause_features() -> Column:
    """Return an accident's features as an array of (field index, value) structs.

    Lighting, signals and road surface are excluded: they are redundant with the hour, road type and
    weather, and naive Bayes would count the same evidence twice.
    """
    features = [
        F.lit(""),
        F.col("collision_type"),
        F.col("road_type"),
        F.col("weather"),
        F.floor(null_if_implausible("hour") / 2).cast("string"),
    ]
    return F.array(
        *(
            F.struct(F.lit(index).alias("field"), feature.alias("value"))
            for index, feature in enumerate(features)
        )
    )
