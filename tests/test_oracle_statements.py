"""Each job against its DuckDB statement, on sf0.01 and on the odd tables
(NULLs, repeated rows and repeated keys)."""

import pytest

from simsight.operators import building_blocks as bb
from simsight.operators import diagnosis, generators, kpis, links, orders, quality, reports, usage
from simsight.plans import warehouse
from simsight.sources import raw
from simsight.operators.enrich import ENRICHED_SQL, enrich_orders
from tests.compare import assert_same, duck

CASES = [
    ("enrich_orders", enrich_orders, ENRICHED_SQL, False),
    ("daily_kpis", kpis.daily_kpis, kpis.DAILY_KPIS_SQL, False),
    ("device_stats", kpis.device_stats, kpis.DEVICE_STATS_SQL, False),
    ("country_kpis", kpis.country_kpis, kpis.COUNTRY_KPIS_SQL, False),
    ("daily_device_kpis", kpis.daily_device_kpis, kpis.DAILY_DEVICE_KPIS_SQL, False),
    ("monthly_kpis", kpis.monthly_kpis, kpis.MONTHLY_KPIS_SQL, False),
    ("success_rate_by_hour_of_day", kpis.success_rate_by_hour_of_day, kpis.SUCCESS_RATE_BY_HOUR_OF_DAY_SQL, False),
    ("device_country_rollup", kpis.device_country_rollup, kpis.DEVICE_COUNTRY_ROLLUP_SQL, False),
    ("smdp_server_kpis", kpis.smdp_server_kpis, kpis.SMDP_SERVER_KPIS_SQL, False),
    ("hourly_activation_load", kpis.hourly_activation_load, kpis.HOURLY_ACTIVATION_LOAD_SQL, False),
    ("provisioning_time_histogram", kpis.provisioning_time_histogram, kpis.PROVISIONING_TIME_HISTOGRAM_SQL, False),
    ("problem_devices", reports.problem_devices, reports.PROBLEM_DEVICES_SQL, True),
    ("recent_trend", reports.recent_trend, reports.RECENT_TREND_SQL, True),
    ("slowest_days", reports.slowest_days, reports.SLOWEST_DAYS_SQL, True),
    ("market_share", reports.market_share, reports.MARKET_SHARE_SQL, True),
    ("kpi_history", reports.kpi_history, reports.KPI_HISTORY_SQL, True),
    ("rolling_7day_success_rate", reports.rolling_7day_success_rate, reports.ROLLING_7DAY_SUCCESS_RATE_SQL, False),
    ("daily_kpis_day_over_day", reports.daily_kpis_day_over_day, reports.DAILY_KPIS_DAY_OVER_DAY_SQL, False),
    ("kpi_anomaly_days", reports.kpi_anomaly_days, reports.KPI_ANOMALY_DAYS_SQL, False),
    ("order_outcomes", orders.order_outcomes, orders.ORDER_OUTCOMES_SQL, False),
    ("retry_distribution", orders.retry_distribution, orders.RETRY_DISTRIBUTION_SQL, False),
    ("daily_order_success", orders.daily_order_success, orders.DAILY_ORDER_SUCCESS_SQL, False),
    ("first_attempt_success_rate", orders.first_attempt_success_rate, orders.FIRST_ATTEMPT_SUCCESS_RATE_SQL, False),
    ("unactivated_orders", orders.unactivated_orders, orders.UNACTIVATED_ORDERS_SQL, False),
    ("orphan_activations", orders.orphan_activations, orders.ORPHAN_ACTIVATIONS_SQL, False),
    ("iccid_reuse_check", orders.iccid_reuse_check, orders.ICCID_REUSE_CHECK_SQL, False),
    ("cross_midnight_activations", orders.cross_midnight_activations, orders.CROSS_MIDNIGHT_ACTIVATIONS_SQL, False),
    ("failure_reason_breakdown", orders.failure_reason_breakdown, orders.FAILURE_REASON_BREAKDOWN_SQL, False),
    ("device_failure_reason_pivot", orders.device_failure_reason_pivot, orders.DEVICE_FAILURE_REASON_PIVOT_SQL, False),
    ("kpi_consistency_check", orders.kpi_consistency_check, orders.KPI_CONSISTENCY_CHECK_SQL, False),
    ("top_failure_devices_per_country", orders.top_failure_devices_per_country,
     orders.TOP_FAILURE_DEVICES_PER_COUNTRY_SQL, False),
    ("device_share_by_month", orders.device_share_by_month, orders.DEVICE_SHARE_BY_MONTH_SQL, False),
    ("load_orders", raw.load_orders, raw.LOAD_ORDERS_SQL, False),
    ("load_activations", raw.load_activations, raw.LOAD_ACTIVATIONS_SQL, False),
    ("load_usage", raw.load_usage, raw.LOAD_USAGE_SQL, False),
    ("validate_orders", quality.validate_orders, quality.VALIDATE_ORDERS_SQL, False),
    ("validate_activations", quality.validate_activations, quality.VALIDATE_ACTIVATIONS_SQL, False),
    ("dedup_orders", quality.dedup_orders, quality.DEDUP_ORDERS_SQL, False),
    ("dedup_usage_sessions", quality.dedup_usage_sessions, quality.DEDUP_USAGE_SESSIONS_SQL, False),
    ("duplicate_row_audit", quality.duplicate_row_audit, quality.DUPLICATE_ROW_AUDIT_SQL, False),
    ("data_quality_profile", quality.data_quality_profile, quality.DATA_QUALITY_PROFILE_SQL, False),
    ("usage_daily_kpis", usage.usage_daily_kpis, usage.USAGE_DAILY_KPIS_SQL, False),
    ("usage_per_customer", usage.usage_per_customer, usage.USAGE_PER_CUSTOMER_SQL, False),
    ("heavy_users", usage.heavy_users, usage.HEAVY_USERS_SQL, True),
    ("usage_sessionization", usage.usage_sessionization, usage.USAGE_SESSIONIZATION_SQL, False),
    ("usage_by_device_asof", usage.usage_by_device_asof, usage.USAGE_BY_DEVICE_ASOF_SQL, False),
    ("first_usage_after_activation", usage.first_usage_after_activation,
     usage.FIRST_USAGE_AFTER_ACTIVATION_SQL, False),
    ("activation_funnel", usage.activation_funnel, usage.ACTIVATION_FUNNEL_SQL, False),
    ("customer_360", usage.customer_360, usage.CUSTOMER_360_SQL, False),
    ("cohort_retention", usage.cohort_retention, usage.COHORT_RETENTION_SQL, False),
    ("usage_anomaly_days", usage.usage_anomaly_days, usage.USAGE_ANOMALY_DAYS_SQL, False),
    ("ewma_provisioning_time", reports.ewma_provisioning_time, reports.EWMA_PROVISIONING_TIME_SQL, False),
    ("generate_activations", generators.generate_activations, generators.GENERATE_ACTIVATIONS_SQL, False),
    ("publish_kpis_to_warehouse", warehouse.publish_kpis_to_warehouse, warehouse.PUBLISH_KPIS_TO_WAREHOUSE_SQL, False),
    ("linked_customer_groups", links.linked_customer_groups, links.LINKED_CUSTOMER_GROUPS_SQL, False),
    ("failure_patterns", diagnosis.failure_patterns, diagnosis.FAILURE_PATTERNS_SQL, False),
    ("kpi_change_drivers", diagnosis.kpi_change_drivers, diagnosis.KPI_CHANGE_DRIVERS_SQL, False),
    ("latency_success_correlation", diagnosis.latency_success_correlation, diagnosis.LATENCY_SUCCESS_CORRELATION_SQL, False),
    ("device_stats_normalized", kpis.device_stats_normalized, kpis.DEVICE_STATS_NORMALIZED_SQL, False),
    ("scan_orders_csv", bb.scan_orders_csv, bb.SCAN_ORDERS_CSV_SQL, False),
    ("scan_activations_csv", bb.scan_activations_csv, bb.SCAN_ACTIVATIONS_CSV_SQL, False),
    ("write_daily_kpis", bb.write_daily_kpis, bb.WRITE_DAILY_KPIS_SQL, False),
    ("write_device_stats", bb.write_device_stats, bb.WRITE_DEVICE_STATS_SQL, False),
    ("status_equals", bb.status_equals, bb.STATUS_EQUALS_SQL, False),
    ("success_flag", bb.success_flag, bb.SUCCESS_FLAG_SQL, False),
    ("latency_label", bb.latency_label, bb.LATENCY_LABEL_SQL, False),
    ("grand_total_window", bb.grand_total_window, bb.GRAND_TOTAL_WINDOW_SQL, False),
    ("round_share", bb.round_share, bb.ROUND_SHARE_SQL, False),
    ("parse_timestamp", bb.parse_timestamp, bb.PARSE_TIMESTAMP_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, request, folder_name, name, job, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)
