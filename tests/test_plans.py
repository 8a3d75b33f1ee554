"""Physical plans: pruning and pushdown reach the scan, small lists are broadcast, the core
jobs stay inside the JVM, and top-k per group is limited before the shuffle."""

from __future__ import annotations

import re

from carecost.plans import queries as q
from carecost.plans.inputs import Inputs


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_price_job_is_jvm_only_with_broadcast_code_list(spark, small_dir):
    df = q.Inputs(spark, small_dir).price_stats
    plan = _formatted(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _formatted(q.Inputs(spark, small_dir).price_stats)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    services = [s for s in schemas if "Rndrng_NPI" in s]
    assert services, plan
    cols = {c.split(":")[0] for c in services[0].split(",")}
    assert "Rndrng_Prvdr_Type" not in cols and "Avg_Mdcr_Stdzd_Amt" not in cols
    assert len(cols) == 14


def test_top_k_is_limited_per_partition(spark, small_dir):
    plan = _formatted(q.cheapest_locations(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_medians_use_no_python(spark, small_dir):
    plan = _formatted(q.median_patient_cost(spark, small_dir))
    assert "Python" not in plan


def test_price_table_scan_skips_incomplete_rows(spark, small_dir):
    plan = Inputs(spark, small_dir).price_stats._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "provider_services" in line and "PushedFilters" in line)
    assert "IsNotNull(Tot_Benes)" in pushed
