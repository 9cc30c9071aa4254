"""Statistical models, fitted on weighted counts aggregated in Spark."""

# Accident models are trained on the first nine months and evaluated on the last quarter.
TRAINING_MONTHS = (1, 9)
HOLDOUT_MONTHS = (10, 12)
