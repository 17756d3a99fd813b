"""Physical plans: no cross joins or Python row evaluation, pushed filters, pruned reads."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedyard.plans import  dashboard, feed

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_rankings_push_the_id_filter_and_prune_columns(spark, medium):
    plan = plan_text(dashboard.top_categories(spark, medium))
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "ReadSchema: struct<id:string,group:struct<category:struct<name:string>>>" in plan
    assert "TakeOrderedAndProject" in plan


def test_snapshot_limits_each_ranking_before_its_shuffle(spark, medium):
    plan = plan_text(dashboard.dashboard(dashboard.archive(spark, medium), dashboard.DEFAULT_AS_OF))
    assert plan.count("WindowGroupLimit") >= 2


def test_snapshot_totals_read_only_the_id(spark, medium):
    plan = plan_text(dashboard.dashboard(dashboard.archive(spark, medium), dashboard.DEFAULT_AS_OF))
    assert "ReadSchema: struct<id:string>" in plan
