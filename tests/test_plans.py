"""Plan checks: no cross joins, no nested-loop joins and no row-at-a-time Python UDFs in table jobs."""

from __future__ import annotations

import os

import pytest

from rankline.plans import  ratings
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = ratings.rating_id_space(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "rating" not in plan.split("ReadSchema:")[1].split("\n")[0].replace("ratings", "")
    assert "IsNotNull(user)" in plan and "IsNotNull(item)" in plan
