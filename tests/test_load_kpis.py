"""Tests for the shuffles used to compute KPIs during a load."""

import pytest

from tallyward.plans.load import RunLoader
from tallyward.runtime import materialize
from tallyward.store.warehouse import Warehouse
from tests.builders import roster, stage, values
from tests.test_gathering import get_shuffle_keys


@pytest.mark.usefixtures("as_if_large")
def test_load_shuffles_event_npis_once(spark, tmp_path, monkeypatch):
    def materialize_spy(df):
        shuffle_keys.extend(get_shuffle_keys(df))
        return materialize(df)

    shuffle_keys = []
    loader = RunLoader(Warehouse(spark, str(tmp_path)), {1: "2025-01"})
    events_df = loader.store_events(
        stage(spark, roster(), roster(market_name="South")).selectExpr(
            "*", "1L AS run_id"
        )
    )
    monkeypatch.setattr("tallyward.plans.load.materialize", materialize_spy)
    snapshots_df, _ = loader.store_kpis(events_df, loader.history())
    assert ["provider_npi", "reporting_period"] in shuffle_keys
    rates = values(
        snapshots_df.filter("kpi_code = 'unique_npi_rate'"), "cut_name", "actual_value"
    )
    assert rates == [("All", 0.5), ("North", 1), ("South", 1), ("T1", 0.5)]
