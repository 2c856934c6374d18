"""Check that every plan handles empty inputs, since a new deployment has no rows yet."""

import pytest

from feedloom.plans.catalog import discover_plans
from tests.odd_dataset import write_edge_case_dataset

PLANS = discover_plans()
FIXED_ROW_COUNTS = {"stored_table_health": 3, "forecast_window_counts": 96}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_dataset(data_dir, rows=0)
    return data_dir


@pytest.mark.parametrize("name", sorted(PLANS.keys() - {"predict_retweeted"}))
def test_plan_on_empty_tables(spark, empty_dir, name):
    assert len(PLANS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_model_rejects_empty_training_data(spark, empty_dir):
    with pytest.raises(ValueError, match="no tweets to learn from"):
        PLANS["predict_retweeted"](spark, empty_dir)
