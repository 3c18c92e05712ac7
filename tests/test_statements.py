"""Compare each SQL-expressible job with its reference query on realistic, edge-case and empty tables."""

from __future__ import annotations

from musterlake.analytics import careers, dashboard, headcount, pay, rosters
from musterlake.plans import (
    bronze,
    current,
    drills,
    exports,
    gold,
    history,
    maintenance,
    refresh,
    silver,
)
from musterlake.privacy import erasure
from musterlake.quality import (
    configured,
    corrections,
    drift,
    identity,
    mending,
    profile,
    reconcile,
    rules,
)
from musterlake.statements import statement
from musterlake.streaming import current as live
from musterlake.streaming import drops, layers, monitors, workforce
from tests.helpers import assert_same_rows, query, runs

JOBS = [
    bronze.bronze_generate,
    drops.bronze_ingest_csv,
    drops.bronze_ingest_json,
    drops.stream_ingest_drops,
    silver.silver_enrich,
    silver.silver_employees,
    gold.gold_summary,
    gold.gold_by_department,
    gold.gold_salary_distribution,
    gold.gold_tenure_distribution,
    gold.gold_employment_status,
    refresh.full_refresh,
    refresh.generated_refresh,
    refresh.files_to_reports,
    drills.refresh_keeps_last_good,
    drills.refresh_resume_after_stop,
    drills.refresh_all_rows_dropped,
    maintenance.silver_tenure_rollover,
    current.employee_upsert,
    history.employee_history,
    exports.export_changes,
    layers.stream_ingest,
    layers.stream_silver,
    layers.stream_gold_summary,
    layers.stream_gold_reports,
    layers.stream_fail_stop,
    live.stream_current_employees,
    live.stream_live_departments,
    monitors.stream_quality_metrics,
    monitors.stream_change_windows,
    rules.quality_flags,
    rules.quality_metrics,
    rules.quality_quarantine,
    rules.export_rule_trend,
    mending.mended_department_report,
    identity.resent_uploads,
    configured.quality_configured_rules,
    profile.bronze_column_profile,
    profile.label_variants,
    identity.duplicate_employee_ids,
    identity.double_entry_pairs,
    identity.person_clusters,
    reconcile.layer_reconciliation,
    reconcile.feed_export_reconciliation,
    drift.export_drift,
    drift.json_schema_drift,
    drift.feed_freshness,
    dashboard.workforce_cube,
    dashboard.band_tenure_matrix,
    dashboard.summary_backfill,
    dashboard.hiring_trend,
    dashboard.department_trend,
    pay.salary_percentiles,
    pay.pay_position,
    pay.salary_outliers,
    pay.top_earners,
    pay.pay_compression,
    headcount.monthly_turnover,
    headcount.cohort_retention,
    headcount.headcount_restatements,
    headcount.headcount_projection,
    careers.leave_spells,
    careers.department_transfers,
    careers.salary_changes,
    rosters.employees_as_of,
    rosters.payroll_accrual,
    corrections.quarantine_replay,
    erasure.employee_erasure,
    drops.stream_files_to_reports,
    workforce.stream_advancing_date,
]

# Once all input is processed, a streaming job matches its batch counterpart, so both use the same reference query.
SHARED_STATEMENTS = {
    "stream_silver": "silver_employees",
    "stream_gold_summary": "gold_summary",
}


@runs(*JOBS)
def test_job_matches_sql(job, result, data_dir, empty_dir):
    expected = query(
        data_dir, statement(SHARED_STATEMENTS.get(job.__name__, job.__name__))
    )
    assert_same_rows(result, expected)
    assert expected.num_rows or data_dir == empty_dir
