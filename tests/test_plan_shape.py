"""Physical plans: KPI jobs stay in the JVM, never form a Cartesian product,
and read only the columns they need."""

import re

import pytest

from simsight.operators import kpis, orders, reports, usage


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    jvm = df.sparkSession._jvm
    text = df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


@pytest.mark.parametrize(
    "job",
    [kpis.daily_kpis, kpis.device_stats, kpis.country_kpis, reports.slowest_days, orders.order_outcomes,
     usage.usage_sessionization, usage.usage_by_device_asof, usage.customer_360],
    ids=lambda j: j.__name__,
)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_daily_kpis_prunes_columns(spark, sf001):
    schemas = read_schemas(kpis.daily_kpis(spark, sf001))
    assert sorted(schemas) == sorted([
        "order_id:string,order_timestamp:string",
        "order_id:string,status:string,provisioning_duration_sec:double",
    ])


def test_device_stats_prunes_columns(spark, sf001):
    schemas = read_schemas(kpis.device_stats(spark, sf001))
    assert sorted(schemas) == sorted(["order_id:string,device_model:string", "order_id:string,status:string"])


def test_recent_trend_bound_is_folded(spark, sf001):
    # the lower bound as_of - 7 days is computed once at planning time
    plan = physical(reports.recent_trend(spark, sf001))
    assert "2025-12-24" in plan
