"""Every job of the library by name: each a function of (spark, tables_folder) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import activity, allocation, entities, export, feeds, health, identifiers, periods, reports, sheets, snapshots
from quarry.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Export
    "user_export": export.user_export,
    "user_export_csv_lines": export.user_export_csv_lines,
    "latest_order_per_user": export.latest_order_per_user,
    "latest_address_per_user": export.latest_address_per_user,
    "orders_of_known_users": export.orders_of_known_users,
    "ranged_user_read": export.ranged_user_read,
    "orphan_children": export.orphan_children,
    # Monitoring reports
    **{name: getattr(reports, name) for name in reports.DAILY_REPORTS},
    "daily_counter_rollup": reports.daily_counter_rollup,
    "counter_anomalies": reports.counter_anomalies,
    "connection_type_cpu": reports.connection_type_cpu,
    "top_packages": reports.top_packages,
    "user_daily_usage": reports.user_daily_usage,
    "hourly_activity": reports.hourly_activity,
    "health_scorecard": health.health_scorecard,
    "accounting_health": health.accounting_health,
    "repeated_stat_intervals": reports.repeated_stat_intervals,
    "thread_peaks": activity.thread_peaks,
    "user_response_times": activity.user_response_times,
    "deadlock_runs": activity.deadlock_runs,
    "plan_lock_sensitivity": activity.plan_lock_sensitivity,
    "package_cost_shifts": activity.package_cost_shifts,
    # Periods
    "plan_filter": periods.plan_filter_rows,
    "monthly_summary": periods.monthly_summary_rows,
    "month_over_month": periods.month_over_month,
    "month_over_month_null_safe": periods.month_over_month_null_safe,
    "previous_month_values": periods.previous_month_values,
    "year_over_year": periods.year_over_year,
    "year_alignment": periods.year_alignment,
    # Allocation
    "tin_allocation": allocation.tin_allocation,
    "tin_allocation_resume": allocation.tin_allocation_resume,
    "tin_allocation_rounds": allocation.tin_allocation_rounds,
    "used_tins": allocation.used_tins,
    "free_tins": allocation.free_tins,
    "open_tin_slots": allocation.open_tin_slots,
    "allocation_audit": allocation.allocation_audit,
    "shuffled_rank": allocation.shuffled_slot_rank,
    "cross_type_tin_repeats": allocation.cross_type_tin_repeats,
    "filtered_slot_read": allocation.filtered_slot_read,
    # Identifiers and entities
    "itin_flags": identifiers.itin_flags,
    "ssn_validity": identifiers.ssn_validity,
    "ein_prefix_flags": identifiers.ein_prefix_flags,
    "tin_profile": identifiers.tin_profile,
    "entity_tin_audit": identifiers.entity_tin_audit,
    "gen_ssns": identifiers.gen_ssns,
    "gen_itins": identifiers.gen_itins,
    "gen_eins": identifiers.gen_eins,
    "gen_invalid_ssns": identifiers.gen_invalid_ssns,
    "gen_phone_numbers": identifiers.gen_phone_numbers,
    "gen_entities": entities.gen_entities,
    "entity_bulk_load": entities.entity_bulk_load,
    "entity_defaults": entities.entity_defaults,
    "entity_constraint_violations": entities.entity_constraint_violations,
    "entity_duplicate_keys": entities.entity_duplicate_keys,
    "entity_table_load": entities.entity_table_load,
    "entity_successive_loads": feeds.entity_successive_loads,
    # Sheets and snapshots
    "tidy_sheets": sheets.tidy_sheets,
    "header_fill_forward": sheets.header_fill_forward,
    "sheet_headers": sheets.sheet_headers,
    "sheet_data_rows": sheets.sheet_data_rows,
    "sheet_unpivot": sheets.sheet_unpivot,
    "sheet_metric_totals": sheets.sheet_metric_totals,
    "table_snapshot": snapshots.table_snapshot,
    # Streaming
    "counter_stream_daily_rollup": streams.counter_stream_daily_rollup,
    "accounting_stream_user_usage": streams.accounting_stream_user_usage,
    "hourly_activity_stream": streams.hourly_activity_stream,
    "user_export_stream_upsert": streams.user_export_stream_upsert,
}
