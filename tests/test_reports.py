"""Report queries over delivered call records agree with their reference SQL."""

from __future__ import annotations

import pytest

from factflow.operators import clients, daily, protocols, quality
from factflow.plans import service_jobs
from factflow.sources.tables import load_spec
from factflow.sources.tables import read_table
from tests.compare import assert_same_rows, duck, spark_rows, sql_rows

CASES = [
    (daily.operator_daily_summary, daily.OPERATOR_DAILY_SUMMARY_SQL),
    (daily.hourly_call_volume, daily.HOURLY_CALL_VOLUME_SQL),
    (daily.abandonment_rate_daily, daily.ABANDONMENT_RATE_DAILY_SQL),
    (daily.channel_daily_mix, daily.CHANNEL_DAILY_MIX_SQL),
    (daily.evaluation_by_channel, daily.EVALUATION_BY_CHANNEL_SQL),
    (daily.operator_call_share, daily.OPERATOR_CALL_SHARE_SQL),
    (daily.top_operators_daily, daily.TOP_OPERATORS_DAILY_SQL),
    (daily.daily_grouping_sets, daily.DAILY_GROUPING_SETS_SQL),
    (daily.rolling_7day_operator_counts, daily.ROLLING_7DAY_OPERATOR_COUNTS_SQL),
    (daily.late_arrival_report, daily.LATE_ARRIVAL_REPORT_SQL),
    (daily.duration_histogram, daily.DURATION_HISTOGRAM_SQL),
    (protocols.protocol_status_history, protocols.PROTOCOL_STATUS_HISTORY_SQL),
    (protocols.status_transition_counts, protocols.STATUS_TRANSITION_COUNTS_SQL),
    (protocols.protocol_reopen_rate_daily, protocols.PROTOCOL_REOPEN_RATE_DAILY_SQL),
    (protocols.latest_status_by_protocol, protocols.LATEST_STATUS_BY_PROTOCOL_SQL),
    (protocols.open_backlog_daily, protocols.OPEN_BACKLOG_DAILY_SQL),
    (clients.client_contact_span, clients.CLIENT_CONTACT_SPAN_SQL),
    (clients.repeat_contacts_7d, clients.REPEAT_CONTACTS_7D_SQL),
    (clients.client_sessions_from_calls, clients.CLIENT_SESSIONS_SQL),
    (quality.dimension_text_variants, quality.DIMENSION_TEXT_VARIANTS_SQL),
    (quality.redelivery_counts, quality.DROP_REDELIVERED_RECORDS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder, report, sql):
    base = f"{data_root}/{folder}"
    got = report(read_table(spark, base, "service_calls"))
    if report is protocols.latest_status_by_protocol:
        got = got.drop("received_at")
    if report is quality.redelivery_counts:
        got = got.select("record_id", "received_at", "source_file", "copies")
    assert_same_rows(spark_rows(got), sql_rows(duck(base), sql))


SPEC_CASES = [
    (quality.rollup_reconciliation, "service_daily", quality.ROLLUP_RECONCILIATION_SQL),
    (quality.column_quality_profile, "service", quality.COLUMN_QUALITY_PROFILE_SQL),
    (quality.quarantine_bad_records, "service", quality.QUARANTINE_BAD_RECORDS_SQL),
]


@pytest.mark.parametrize("report,spec_name,sql", SPEC_CASES, ids=[c[0].__name__ for c in SPEC_CASES])
def test_spec_report_matches_reference_sql(spark, data_root, report, spec_name, sql):
    base = f"{data_root}/odd"
    got = report(read_table(spark, base, "service_calls"), load_spec(spark, base, spec_name))
    assert_same_rows(spark_rows(got), sql_rows(duck(base), sql))


JOB_CASES = [
    (service_jobs.publish_daily_rollup, service_jobs.PUBLISH_DAILY_ROLLUP_SQL),
    (service_jobs.service_rollup_full_spec, service_jobs.SERVICE_ROLLUP_FULL_SPEC_SQL),
    (service_jobs.rollup_without_time_column, service_jobs.ROLLUP_WITHOUT_TIME_COLUMN_SQL),
    (service_jobs.typed_dimensions, service_jobs.TYPED_DIMENSIONS_SQL),
    (service_jobs.project_fact_scoped, service_jobs.PROJECT_FACT_SCOPED_SQL),
    (service_jobs.publish_from_export, service_jobs.PUBLISH_FROM_EXPORT_SQL),
    (service_jobs.export_roundtrip_check, service_jobs.EXPORT_ROUNDTRIP_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", JOB_CASES, ids=[c[0].__name__ for c in JOB_CASES])
def test_fact_job_matches_reference_sql(spark, data_root, job, sql):
    base = f"{data_root}/odd"
    assert_same_rows(spark_rows(job(spark, base)), sql_rows(duck(base), sql))


def test_spec_validation_names_first_broken_rule(spark, data_root):
    rows = {r["fact_name"]: (r["valid"], r["error"]) for r in service_jobs.validate_fact_specs(spark, f"{data_root}/odd").collect()}
    assert rows["service"] == (True, None)
    assert rows["no_time"] == (True, None)
    assert rows["bad_source"] == (False, "unknown_source")
    assert rows["two_times"] == (False, "two_time_columns")
    assert rows["repeated_name"] == (False, "repeated_name")
    assert rows["missing_path"] == (False, "missing_path")
    assert rows["reserved_name"] == (False, "reserved_name")


def test_export_marks_nested_details(spark, data_root):
    import json

    base = f"{data_root}/odd"
    out = service_jobs.export_fact_ndjson(spark, base).where("detail IS NOT NULL").collect()
    src = {r[0] for r in duck(base).execute("SELECT atendimento.detalhes FROM service_calls WHERE atendimento.detalhes IS NOT NULL").fetchall()}
    for r in out:
        if r["detail_nested"]:
            assert isinstance(json.loads(r["detail"]), (dict, list))
        else:
            assert r["detail"] in src
