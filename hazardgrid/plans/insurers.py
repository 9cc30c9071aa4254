"""Risk queries for motor insurers."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.models import claims, territories
from hazardgrid.operators import insurance
from hazardgrid.plans import inputs


def policy_risk_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each policy by the accidents near its address in the 90 days before its start date."""
    accidents = inputs.accidents(spark, data_dir)
    return insurance.policy_risk_rating(inputs.policies(spark, data_dir), accidents)


def portfolio_exposure(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute exposure and earned premium by insurer, month and location risk level."""
    index = inputs.index(spark, data_dir, results_dir)
    return insurance.portfolio_exposure(inputs.policies(spark, data_dir), index)


def claim_frequency_model(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Predict expected claims for newer policies from location risk, vehicle type and age."""
    grid = inputs.grid(spark, data_dir, results_dir=results_dir)
    return claims.predict_claim_frequency(inputs.policies(spark, data_dir), grid)


def rating_territories(
    spark: SparkSession, data_dir: str, min_policies: int = 50
) -> DataFrame:
    """Build compact, contiguous territories of similar risk, each with enough policies to price."""
    cells = inputs.load_raw_score_cells(spark, data_dir)
    return territories.build_rating_territories(
        inputs.policies(spark, data_dir), cells, min_policies
    )


def policy_territories(
    spark: SparkSession, data_dir: str, min_policies: int = 50
) -> DataFrame:
    """Assign each policy its rating territory and that territory's risk relative to the portfolio."""
    territory_lookup = rating_territories(spark, data_dir, min_policies)
    assigned_policies = territories.with_territory(
        inputs.policies(spark, data_dir), territory_lookup
    )
    return assigned_policies.select(
        "policy_id", "insurer", "territory_id", "relativity"
    )
