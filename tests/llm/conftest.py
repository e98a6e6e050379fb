import re

import pytest

from hazecast.llm import relational


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that a result and its materialized intermediates use no Python UDFs, cross joins or nested loop joins."""
    captured_dfs = []
    materialize = relational.materialize
    monkeypatch.setattr(
        relational,
        "materialize",
        lambda df, name: captured_dfs.append(df) or materialize(df, name),
    )

    def check_plans(result_df) -> None:
        for df in [*captured_dfs, result_df]:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)

    return check_plans


@pytest.fixture
def everything_hot(monkeypatch):
    """Lower the hot key threshold to three rows so that small tables exercise the salted plans."""
    monkeypatch.setattr(relational, "HOT_ROWS", 3)
