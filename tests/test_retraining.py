"""Tests for backtesting and for retraining from an external feature table."""

from datetime import date

import pytest
from holdfast.operators.snapshots import extract_snapshots
from holdfast.plans.backtest import backtest_retraining
from holdfast.queries.features import feature_table
from tests.support import make_event, make_events_df, parse_utc

CUTOFFS = [parse_utc("2024-03-01"), parse_utc("2024-01-15"), parse_utc("2024-02-01")]


def make_monthly_events(id_prefix, event_time, ingested_at, leaver_calls):
    """Build events for 30 customers; every third churns and support calls are the only signal."""
    return [
        make_event(
            f"{id_prefix}{i:02d}",
            event_time,
            customer=f"{id_prefix}_{i}",
            ingested=ingested_at,
            num_support_calls_3m=leaver_calls if i % 3 == 0 else 9 - leaver_calls,
            churned=int(i % 3 == 0),
        )
        for i in range(30)
    ]


def test_backtest_parses_payloads_once_for_all_cutoffs(spark, tmp_path, monkeypatch):
    parse_calls = []
    monkeypatch.setattr(
        "holdfast.operators.features.extract_snapshots",
        lambda events_df: parse_calls.append(events_df) or extract_snapshots(events_df),
    )
    events = make_monthly_events("late", "2024-01-10", "2024-02-10", leaver_calls=0)
    assert (
        backtest_retraining(
            make_events_df(spark, events), [min(CUTOFFS)], tmp_path
        ).count()
        == 30
    )
    assert len(parse_calls) == 1
