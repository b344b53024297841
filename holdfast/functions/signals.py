"""Per-snapshot feature expressions shared by the feature table and request scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, greatest, lit, when

from holdfast.schema import CATEGORIES, FEATURES

# SQL expressions for the derived features. The D suffix forces double arithmetic to avoid overflow.
# A null input or a zero divisor yields null, except in `nps_group` and `tenure_bucket`.
DERIVED_FEATURE_EXPRESSIONS = {
    "charges_per_tenure": "try_divide(monthly_charges, tenure_months + 1D)",
    "total_vs_expected_ratio": "try_divide(total_charges, monthly_charges * tenure_months + 1D)",
    "logins_per_feature": "try_divide(num_logins_last_30d, num_features_used + 1D)",
    "is_dormant": "int(last_login_days_ago > 30)",
    "engagement_score": """
        num_logins_last_30d * 0.4D + num_features_used * 0.3D + email_open_rate * 10D * 0.3D""",
    "support_distress_score": """
        try_cast(num_support_calls_3m * 2D + num_complaints_6m * 3D
                 + billing_issues_flag * 2D + num_late_payments AS int)""",
    "calls_per_tenure": "try_divide(num_support_calls_3m, tenure_months + 1D)",
    "is_promoter": "int(nps_score >= 9)",
    "is_detractor": "int(nps_score <= 6)",
    "nps_group": """
        CASE WHEN nps_score >= 9 THEN 'promoter'
             WHEN nps_score >= 7 THEN 'passive'
             ELSE 'detractor' END""",
    "is_long_tenure": "int(tenure_months >= 24)",
    "tenure_bucket": """
        CASE WHEN tenure_months < 6 THEN 'new'
             WHEN tenure_months < 12 THEN 'growing'
             WHEN tenure_months < 24 THEN 'established'
             ELSE 'loyal' END""",
    "risk_composite": """
        num_support_calls_3m * 0.25D + num_complaints_6m * 0.2D + (1D - email_open_rate) * 0.15D
        + (last_login_days_ago / 90D) * 0.2D + num_late_payments * 0.2D""",
}


def derived_feature_columns() -> dict[str, Column]:
    """Return the revenue, engagement, distress, satisfaction and loyalty features by column name."""
    return {
        name: expr(expression)
        for name, expression in DERIVED_FEATURE_EXPRESSIONS.items()
    }


def category_codes() -> dict[str, Column]:
    """Return label-encoded categorical columns by name. Values with no exact match encode as 0."""
    codes = {}
    for field, category in CATEGORIES.items():
        position = array_position(lit(list(category.values)), col(field))
        codes[category.encoded_as] = greatest(position - 1, lit(0)).cast("int")
    return codes


def default_history_features() -> dict[str, Column]:
    """Return default history features, assuming past values equal the current snapshot's."""
    return {
        "rolling_avg_logins_30d": col("num_logins_last_30d"),
        "rolling_avg_support_calls": col("num_support_calls_3m"),
        "prev_monthly_charges": col("monthly_charges"),
        "charges_change_pct": lit(0.0),
    }


def feature_vector() -> Column:
    """Assemble the model features into an array of doubles, replacing nulls with 0."""
    return expr(
        f"array({', '.join(f'coalesce(double({name}), 0D)' for name in FEATURES)})"
    )


def clamp_vector(vector_col: str) -> Column:
    """Clamp values to [-1e100, 1e100] and replace NaN with 0, so sums of squares stay finite.

    Spark evaluates `transform` without codegen, so it only runs on the rare arrays that need it.
    """
    in_range = f"array_min({vector_col}) >= -1e100 AND array_max({vector_col}) <= 1e100"
    has_no_nan = f"NOT array_contains({vector_col}, double('NaN'))"
    clamped = (
        f"transform({vector_col}, x -> greatest(least(nanvl(x, 0D), 1e100), -1e100))"
    )
    return expr(f"if({in_range} AND {has_no_nan}, {vector_col}, {clamped})")


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining = conditions.items()
    case_expr = when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr
