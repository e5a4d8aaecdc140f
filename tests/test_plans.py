"""Plans over the ledger keep to built-in expressions, avoid Cartesian products and partition every window."""

import os
import re

import pytest

from vetledger.plans import queries

CHECKED = [
    "cpi_factors",
    "std_transactions", "daily_kpis", "monthly_baseline", "price_history", "current_price_list",
    "price_ending_campaign", "inflation_campaign", "stale_price_review", "price_elasticity", "reconstruct_visits",
    "co_purchase_pairs", "service_metrics", "health_alerts", "po_headers", "data_quality_report",
]


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, data_dir, name):
    df = getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^,)]+)", plan):
        # The first argument is a partition column unless the window has none; the only
        # unpartitioned window allowed is over the per-year CPI table.
        partitioned = not re.search(r"\b(ASC|DESC)\b", spec) and not spec.startswith("specifiedwindowframe")
        assert partitioned or spec.startswith("yr#"), spec
