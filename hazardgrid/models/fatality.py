"""Explanatory and predictive logistic regression models for accident fatality."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import (
    DAYPARTS,
    HEAVY_VEHICLES,
    INTERSECTION,
    NO_PROTECTION,
    RAIN,
)
from hazardgrid.functions import measures, scoring
from hazardgrid.models import HOLDOUT_MONTHS, TRAINING_MONTHS
from hazardgrid.models.glm import LOGISTIC, fit_glm
from hazardgrid.operators.cleaning import null_if_implausible
from hazardgrid.runtime import (
    materialize_with_metrics,
    resolve_output_folder,
    create_small_table,
)
from hazardgrid.schemas import DOUBLE, LONG, TEXT, build_schema

_CATEGORICAL_FEATURES = (
    "collision_type",
    "lighting",
    "protection",
    "road_type",
    "vehicle_type",
    "weather",
)

# The precision of the normal prior on each coefficient, which keeps rare categories near zero.
_PRIOR_PRECISION = 4.0


def estimate_fatality_odds_ratios(accidents: DataFrame) -> DataFrame:
    """Estimate the fatality odds ratio for each of seven factors, controlling for the others.

    Seven binary factors have at most 128 combinations, and the regression needs only their counts.
    The ratios are null unless both classes are present.
    """
    factors = {
        "night": F.col("hour").between(*DAYPARTS["night"]),
        "rain": F.col("weather") == RAIN,
        "intersection": F.col("road_type") == INTERSECTION,
        "fast_road": F.col("speed_limit") >= 60,
        "older_party": F.col("party_age").between(65, 120),
        "unprotected": F.col("protection") == NO_PROTECTION,
        "heavy_vehicle": F.col("vehicle_type").isin(*HEAVY_VEHICLES),
    }
    flags = (
        F.when(condition, 1).otherwise(0).alias(name)
        for name, condition in factors.items()
    )
    combinations = accidents.groupBy(*flags).agg(*measures.fatal_counts()).collect()
    matrix = np.array(combinations, dtype=np.int64).reshape(-1, len(factors) + 2)
    features = matrix[:, :-2]
    counts = matrix[:, -2]
    fatal_counts = matrix[:, -1]

    term_names = ["intercept", *factors]
    odds_ratios = [None] * len(term_names)
    if 0 < fatal_counts.sum() < counts.sum():
        odds_ratios = np.exp(fit_glm(LOGISTIC, features, fatal_counts, counts)).tolist()
    rows = zip(
        term_names, [int(counts.sum()), *(counts @ features).tolist()], odds_ratios
    )
    schema = build_schema(term=TEXT, accidents=LONG, odds_ratio=DOUBLE)
    return create_small_table(accidents.sparkSession, rows, schema)


@dataclass(frozen=True)
class FatalityModel:
    """A fitted regression, with ``fatal_share`` as the fallback if training data lacks either class."""

    fatal_share: float
    regression: PipelineModel | None = None

    def with_probability(self, accidents: DataFrame) -> DataFrame:
        """Add each accident's ``fatal_probability``. Null feature values are ignored."""
        if self.regression is None:
            return accidents.withColumn("fatal_probability", F.lit(self.fatal_share))
        scored = self.regression.transform(accidents.withColumns(_fatality_features()))
        fatal_probability = vector_to_array(F.col("probability"))[1].alias(
            "fatal_probability"
        )
        return scored.select(*accidents.columns, fatal_probability)


def fit_fatality_model(
    accidents: DataFrame, num_features: int = 2**16
) -> FatalityModel:
    """Fit a logistic regression, aggregating identical examples into one weighted row.

    Each feature value is hashed into one of ``num_features`` buckets, so there is no vocabulary
    limit and a high-cardinality column does not displace the values of other columns.
    """
    features = _fatality_features()
    examples, metrics = materialize_with_metrics(
        accidents.groupBy(
            *(feature.alias(name) for name, feature in features.items()),
            scoring.is_fatal().cast("double").alias("label"),
        ).count(),
        size="coalesce(sum(count), 0)",
        fatal="coalesce(sum(count * label), 0)",
    )
    fatal_share = (metrics["fatal"] + 0.5) / (metrics["size"] + 1)
    if not 0 < metrics["fatal"] < metrics["size"]:
        return FatalityModel(fatal_share)
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(features), outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / metrics["size"],
        standardization=False,
        tol=1e-4,
    )
    # Save and reload the model to drop its session reference, which cannot be serialized to tasks.
    path = resolve_output_folder(accidents.sparkSession, None)
    regression.fit(hasher.transform(examples)).save(path)
    return FatalityModel(
        fatal_share, PipelineModel([hasher, LogisticRegressionModel.load(path)])
    )


def predict_fatality(accidents: DataFrame) -> DataFrame:
    """Predict fatality probabilities for the last quarter, using a model fitted on earlier months."""
    month = F.col("month")
    model = fit_fatality_model(accidents.filter(month.between(*TRAINING_MONTHS)))
    scored = model.with_probability(accidents.filter(month.between(*HOLDOUT_MONTHS)))
    return scored.select(
        "record_id", scoring.is_fatal().alias("fatal"), "fatal_probability"
    )


def _fatality_features() -> dict[str, Column]:
    """Return the model's features, all as categorical string columns."""
    binned = {
        "hour_pair": F.floor(null_if_implausible("hour") / 2),
        "speed_band": F.floor(null_if_implausible("speed_limit") / 10),
        "age_band": F.floor((null_if_implausible("party_age") + 5) / 10),
    }
    categorical = {name: F.col(name) for name in _CATEGORICAL_FEATURES}
    return {
        name: feature.cast("string")
        for name, feature in {**binned, **categorical}.items()
    }
