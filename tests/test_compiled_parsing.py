"""Check that well-formed payloads are parsed without interpreted higher-order functions."""

from holdfast.operators.snapshots import extract_snapshots
from holdfast.sources.scratch import materialize
from tests.support import make_event, make_events_df


def test_initial_payload_parse_is_single_projection_without_lambdas(spark):
    events = [
        make_event("a", None, tenure_months=7),
        make_event("b", None, tenure_months=" 8.5 "),
    ]
    snapshots_df = extract_snapshots(materialize(make_events_df(spark, events)))
    plan = snapshots_df._jdf.queryExecution().executedPlan().toString()
    (projection,) = [
        line for line in plan.splitlines() if "Project" in line and "from_json" in line
    ]
    assert projection.count("from_json") == 1 and "lambda" not in projection
    assert sorted(row.tenure_months for row in snapshots_df.collect()) == [7, 8]
