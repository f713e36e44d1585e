"""Plan checks over every job: no Cartesian or nested-loop joins, no row-at-a-time Python."""

import re

import pytest

from quarry.jobs import JOBS

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{name} uses {op}"
    assert not re.search(r"MapInPandas|FlatMapGroupsInPandas", plan), name
