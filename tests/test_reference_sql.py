"""Each job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from caseflow.plans import discovery, exchange, features, ingest, kpis, pathways, visits
from caseflow.streaming import jobs as streams
from caseflow.streaming import alerts, late_lines
from caseflow.plans.sql import reference_sql
from tests.compare import assert_matches_sql

JOBS = {
    "clean_log": ingest.clean_log,
    "parse_timestamps": ingest.parse_timestamps,
    "timestamp_validation_report": ingest.timestamp_validation_report,
    "quarantine_invalid_rows": ingest.quarantine_invalid_rows,
    "first_cases": ingest.first_cases,
    "activity_categories": ingest.activity_categories,
    "discovery_log": discovery.discovery_log,
    "dfg_frequency": discovery.dfg_frequency,
    "dfg_performance": discovery.dfg_performance,
    "start_activities": discovery.start_activities,
    "end_activities": discovery.end_activities,
    "event_successors": discovery.event_successors,
    "dfg_activity_counts": discovery.dfg_activity_counts,
    "procedure_trace_variants": discovery.procedure_trace_variants,
    "holiday_calendar": discovery.holiday_calendar,
    "day_type_of_dates": discovery.day_type_of_dates,
    "waiting_transitions": discovery.waiting_transitions,
    "wait_segments": discovery.wait_segments,
    "wait_summary_day_night": discovery.wait_summary_day_night,
    "wait_summary_by_segment": discovery.wait_summary_by_segment,
    "wait_box_stats": discovery.wait_box_stats,
    "wait_ecdf": discovery.wait_ecdf,
    "edge_wait_by_day_type": discovery.edge_wait_by_day_type,
    "bottleneck_edges": discovery.bottleneck_edges,
    "discover_process": discovery.discover_process,
    "visit_log": visits.visit_log,
    "visit_dfg_frequency": visits.visit_dfg_frequency,
    "visit_dfg_performance": visits.visit_dfg_performance,
    "visit_endpoints": visits.visit_endpoints,
    "visit_transitions": visits.visit_transitions,
    "visit_wait_summary": visits.visit_wait_summary,
    "visit_bottleneck_edges": visits.visit_bottleneck_edges,
    "visit_case_summary": visits.visit_case_summary,
    "visit_duration_outliers": visits.visit_duration_outliers,
    "trace_variants": visits.trace_variants,
    "visit_kpi_by_hour": visits.visit_kpi_by_hour,
    "visit_wait_box_stats": visits.visit_wait_box_stats,
    "visit_wait_ecdf": visits.visit_wait_ecdf,
    "visit_edge_wait_by_day_type": visits.visit_edge_wait_by_day_type,
    "resource_workload": visits.resource_workload,
    "hourly_visit_census": visits.hourly_visit_census,
    "stay_survival": visits.stay_survival,
    "eventual_followers": visits.eventual_followers,
    "staff_demand": visits.staff_demand,
    "wait_by_crowding": visits.wait_by_crowding,
    "readmissions": pathways.readmissions,
    "waiting_alerts": alerts.waiting_alerts,
    "build_event_features": pathways.build_event_features,
    "export_xes": exchange.export_xes,
    "kpi_service_times": kpis.kpi_service_times,
    "kpi_weeks": kpis.kpi_weeks,
    "kpi_event_total": kpis.kpi_event_total,
    "kpi_by_weekday": kpis.kpi_by_weekday,
    "kpi_by_day": kpis.kpi_by_day,
    "kpi_by_hour": kpis.kpi_by_hour,
    "kpi_dashboard_snapshot": kpis.kpi_dashboard_snapshot,
    "case_summary": features.case_summary,
    "activity_counts": features.activity_counts,
    "top_activities": features.top_activities,
    "activity_count_matrix": features.activity_count_matrix,
    "split_random": features.split_random,
    "split_by_time": features.split_by_time,
    "regression_metrics": features.regression_metrics,
    "encode_procedures": features.encode_procedures,
    "case_duration_outliers": features.case_duration_outliers,
    "ingest_clean_log": ingest.ingest_clean_log,
    "event_log_roundtrip": ingest.event_log_roundtrip,
    "build_case_features": features.build_case_features,
    "feature_table_roundtrip": features.feature_table_roundtrip,
    "incremental_ingest_stream": streams.incremental_ingest_stream,
    "streaming_kpi_by_hour": streams.streaming_kpi_by_hour,
    "streaming_dfg_frequency": late_lines.streaming_dfg_frequency,
    "streaming_wait_summary": late_lines.streaming_wait_summary,
}


def test_upsert_case_summary_on_odd_rows(spark, data_root):
    """Month-by-month merges end with exactly the case summary of the whole log."""
    odd = os.path.join(data_root, "odd")
    df = late_lines.upsert_case_summary(spark, odd)
    assert_matches_sql(df, odd, reference_sql("upsert_case_summary"), label="upsert_case_summary (odd)")
