"""Convert model log-odds into churn probabilities, predicted labels and risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, exp, lit, try_divide

from holdfast.functions.signals import first_match

# Churn is predicted at or above DECISION_THRESHOLD; customers above HIGH_RISK_THRESHOLD are high risk.
DECISION_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.7

DISPLAY_DECIMALS = 4


def margin_to_probability(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def round_for_display(value: Column) -> Column:
    """Round half to even at `DISPLAY_DECIMALS` decimal places."""
    return bround(value, DISPLAY_DECIMALS)


def risk_tier(churn_probability: Column) -> Column:
    return first_match(
        {
            "low": churn_probability < 0.25,
            "medium": churn_probability < 0.5,
            "high": churn_probability < 0.75,
            "critical": churn_probability.isNotNull(),
        }
    )


def prediction_columns(churn_probability: Column) -> dict[str, Column]:
    """Return the rounded probability, plus the label and risk tier computed before rounding."""
    return {
        "churn_probability": round_for_display(churn_probability),
        "predicted_churn": churn_probability >= DECISION_THRESHOLD,
        "risk_tier": risk_tier(churn_probability),
    }


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
