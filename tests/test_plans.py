"""Plan shape: built-in expressions only, pruned scans, two-level fit aggregate."""

from __future__ import annotations

import pytest

from pricelens.plans import estimation, panel, serving

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        panel.clean_observations,
        panel.qualification_report,
        panel.panel_counts,
        estimation.catalogue_summary,
        estimation.discount_winners,
        serving.revenue_curve,
        serving.scenario_report,
        serving.best_price_step,
        serving.score_price_changes,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_fit_plan_is_hash_aggregates_with_pruned_scans(spark, sf001):
    df = estimation.fresh_estimates(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product:string,category:string,price:string,demand:string>" in text
    assert "ObjectHashAggregate" not in text
    # Two-level numeric aggregate (product+price, then product) and two-level
    # category count (product+category, then product); the join adds none.
    assert text.count("Exchange hashpartitioning") == 4
    assert "Exchange hashpartitioning(product#" in text


def test_jobs_without_category_read_the_panel_once(spark, sf001):
    df = estimation.catalogue_summary(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("job", [serving.revenue_curve, serving.scenario_report, serving.best_price_step])
def test_scenario_grids_need_no_shuffle(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "Exchange" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
