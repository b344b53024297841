import json
from pathlib import Path

import pytest

from holdfast.operators.frames import from_records
from holdfast.plans.scoring import get_production_periods
from holdfast.schema import FEATURES, RUN_ENTRIES_SCHEMA, STAGE_LOG_SCHEMA
from holdfast.sources.registry import MissingModelError, Registry
from tests.support import (
    TWO_TREES,
    make_matrix_df,
    make_nodes_df,
    collect_records,
    parse_utc,
)


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path))


def add_run(registry, run_id, auc, model_path="not kept"):
    entry = {
        "run_id": run_id,
        "kind": "metric",
        "entry_name": "test_auc_roc",
        "entry_value": auc,
    }
    registry.log_entries(from_records(registry.spark, [entry], RUN_ENTRIES_SCHEMA))
    return registry.register(run_id, model_path)


def get_stage_history(registry):
    return [
        (row["version_no"], row["stage"])
        for row in collect_records(registry.history(), "seq")
    ]


def test_serving_uses_fallback_model_instead_of_older_version(spark, registry):
    inputs_df = make_matrix_df(spark, [[i] for i in range(9)], [0] * 9)
    model_path = registry.save_model("first", make_nodes_df(spark), inputs_df)
    registry.move([(add_run(registry, "first", 0.8, model_path), "Production")])
    assert registry.load()[1:] == (model_path, "Production")
    examples = json.loads(
        Path(registry.folder_of(model_path), "example_inputs.json").read_text()
    )
    assert [tuple(example) for example in examples] == [FEATURES] * 5

    registry.move([(add_run(registry, "second", 0.9), "Production")])
    for load_fn in (registry.load, registry.serving_table):
        with pytest.raises(MissingModelError):
            load_fn()

    registry.save_fallback(make_nodes_df(spark))
    registry.save_fallback(make_nodes_df(spark, TWO_TREES[:5]))
    fallback = registry.load()
    assert (fallback.path, fallback.version, len(fallback.scorer.model.roots)) == (
        "local",
        "local",
        1,
    )


def test_production_periods_follow_sequence_order_under_clock_skew(spark, registry):
    transitions = [
        (1, "Production", 1),
        (2, "Production", 5),
        (2, "Archived", 3),
        (1, "Archived", 7),
    ]
    rows = [
        {
            "seq": seq,
            "model_name": registry.model_name,
            "version_no": version_no,
            "stage": stage,
            "model_path": "not kept",
            "changed_at": parse_utc(f"1970-01-01T00:00:0{second}"),
        }
        for seq, (version_no, stage, second) in enumerate(transitions)
    ]
    registry.stage_log.append(from_records(spark, rows, STAGE_LOG_SCHEMA))
    assert [period[:2] for period in get_production_periods(registry)] == [
        (None, None),
        (10**6, 1),
        (7 * 10**6, None),
    ]
