import numpy as np
import pyarrow as pa
import pytest

from holdfast.operators.calibration import (
    CALIBRATED_COLUMN,
    fit_isotonic_steps,
    with_calibrated_probability,
)
from holdfast.operators.features import build_features
from holdfast.operators.frames import from_records
from holdfast.plans.calibration import (
    calibrate_model,
    compute_calibrated_risk,
    load_calibration,
)
from holdfast.queries import scoring
from holdfast.queries.features import feature_matrix
from holdfast.schema import DOUBLE, LONG, record
from holdfast.sources.registry import Registry
from tests.support import (
    TWO_TREES,
    collect_column,
    make_event,
    make_events_df,
    collect_records,
    make_serving_model,
)


def make_labelled_df(spark, margins, labels):
    columns = {
        "margin": pa.array(margins, pa.float64()),
        "churned": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_request_margins_df(spark, margins):
    rows = [
        {"request_id": request_id, "margin": margin}
        for request_id, margin in enumerate(margins)
    ]
    return from_records(spark, rows, record(request_id=LONG, margin=DOUBLE))


def lookup_calibrated_probabilities(spark, steps_df, margins):
    calibrated_df = with_calibrated_probability(
        make_request_margins_df(spark, margins), steps_df, "request_id"
    )
    return collect_column(calibrated_df, CALIBRATED_COLUMN, by="request_id")


def brute_force_isotonic(margins, labels):
    """Return the distinct margins and their isotonic regression values, by the max-min formula."""
    distinct_margins, inverse = np.unique(margins, return_inverse=True)
    cum_rows, cum_churned = (
        np.r_[0, np.bincount(inverse, weights).cumsum()] for weights in (None, labels)
    )
    fitted_values = []
    for i in range(1, len(distinct_margins) + 1):
        rates = (cum_churned[i:] - cum_churned[:i, None]) / (
            cum_rows[i:] - cum_rows[:i, None]
        )
        fitted_values.append(rates.min(axis=1).max())
    return distinct_margins, np.array(fitted_values)


def test_calibration_matches_hand_computed_example(spark, either_plan):
    steps_df = fit_isotonic_steps(
        make_labelled_df(spark, [-2, -1, -1, 1, 2, 2, 3, 5], [1, 0, 0, 1, 1, 1, 0, 1])
    )
    assert sorted(steps_df.collect()) == [(-2, 1, 3), (1, 3, 4), (5, 1, 1)]
    request_margins = [-9.0, -2.0, 0.99, 1.0, 4.99, 5.0, None]
    assert lookup_calibrated_probabilities(spark, steps_df, request_margins) == [
        1 / 3,
        1 / 3,
        1 / 3,
        0.75,
        0.75,
        1,
        None,
    ]
    (row,) = collect_records(
        compute_calibrated_risk(make_request_margins_df(spark, [1.0]), steps_df)
    )
    assert (row["risk_tier"], row["calibrated_tier"]) == ("high", "critical")


@pytest.mark.parametrize("slope", [2, -2])
def test_isotonic_fit_matches_brute_force_with_tied_margins(spark, as_if_large, slope):
    rng = np.random.default_rng(0)
    margins = np.r_[rng.normal(size=400), np.zeros(200)]
    labels = (rng.logistic(size=600) < slope * margins).astype(int)
    distinct_margins, expected = brute_force_isotonic(margins, labels)
    steps_df = fit_isotonic_steps(make_labelled_df(spark, margins, labels))
    assert (
        lookup_calibrated_probabilities(spark, steps_df, distinct_margins.tolist())
        == expected.tolist()
    )


def test_empty_training_set_yields_null_probabilities(spark, either_plan):
    assert lookup_calibrated_probabilities(
        spark, fit_isotonic_steps(make_labelled_df(spark, [], [])), [0.0, None]
    ) == [None, None]


def test_calibration_loads_only_for_the_model_it_was_fitted_to(spark, tmp_path):
    events = [
        make_event(f"e{n}", "2024-04-01", churned=label)
        for n, label in enumerate([0, 0, 1, -1])
    ]
    calibrate_model(
        build_features(make_events_df(spark, events)),
        make_serving_model(spark),
        tmp_path,
    )
    calibration_df = load_calibration(spark, make_serving_model(spark), tmp_path)
    assert calibration_df.collect() == [("local", -2.5, 1, 3)]
    with pytest.raises(FileNotFoundError):
        load_calibration(spark, make_serving_model(spark, TWO_TREES[:5]), tmp_path)


def test_request_probabilities_match_brute_force_isotonic_fit(spark, small_data):
    scorer = Registry(spark, small_data).load().scorer
    labelled = (
        feature_matrix(spark, small_data)
        .select(scorer.margin("features"), "churned")
        .toArrow()
    )
    margins, fitted_values = brute_force_isotonic(
        *(column.to_numpy() for column in labelled.columns)
    )
    predictions = scoring.probability_calibration(spark, small_data).toArrow()
    step_starts = 1 / (1 + np.exp(-margins))
    probabilities = predictions["probability"].to_numpy()
    step_indices = np.maximum(
        np.searchsorted(step_starts, probabilities + 1e-14) - 1, 0
    )
    assert (
        predictions[CALIBRATED_COLUMN].to_pylist()
        == fitted_values[step_indices].tolist()
    )
    assert predictions.num_rows == scoring.serving_features(spark, small_data).count()
