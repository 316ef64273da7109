"""Device-topic jobs against the single-process oracles, on the regular and odd tables."""

import pytest

from parkwing.plans import archive, messages, raw
from parkwing.streaming import routing
from tests import brute
from tests.compare import assert_same, rows_of

CASES = [
    ("dead_letter_messages", messages.dead_letter_messages, brute.dead_letter_messages),
    ("storage_vs_alert_counts", messages.storage_vs_alert_counts, brute.storage_vs_alert_counts),
    ("daily_message_volume", messages.daily_message_volume, brute.daily_message_volume),
    ("drone_traffic_hourly", messages.drone_traffic_hourly, brute.drone_traffic_hourly),
    ("alerts_to_send", messages.alerts_to_send, brute.alerts_to_send),
    ("alerts_with_missing_fields", messages.alerts_with_missing_fields, brute.alerts_with_missing_fields),
    ("extract_alert_fields", messages.extract_alert_fields, brute.extract_alert_fields),
    ("decode_messages_map", messages.decode_messages_map, brute.decode_messages_map),
    ("decode_messages_typed", messages.decode_messages_typed, brute.decode_messages_typed),
    ("dedupe_drone_messages", messages.dedupe_drone_messages, brute.dedupe_drone_messages),
    ("message_key_profile", messages.message_key_profile, brute.message_key_profile),
    ("offset_gap_report", messages.offset_gap_report, brute.offset_gap_report),
    ("duplicate_message_report", messages.duplicate_message_report, brute.duplicate_message_report),
    ("late_message_report", messages.late_message_report, brute.late_message_report),
    ("partition_load_report", messages.partition_load_report, brute.partition_load_report),
    ("drone_feed_cadence", messages.drone_feed_cadence, brute.drone_feed_cadence),
    ("summons_source_coverage", messages.summons_source_coverage, brute.summons_source_coverage),
    ("reconcile_feed_with_archive", messages.reconcile_feed_with_archive, brute.reconcile_feed_with_archive),
    ("reconcile_tickets_with_feed", messages.reconcile_tickets_with_feed, brute.reconcile_tickets_with_feed),
    ("archive_coverage_by_hour", messages.archive_coverage_by_hour, brute.archive_coverage_by_hour),
    ("read_archive", archive.read_archive, brute.read_archive),
    ("read_archive_typed", archive.read_archive_typed, brute.read_archive_typed),
    ("archive_bad_lines", archive.archive_bad_lines, brute.archive_bad_lines),
    ("archive_file_report", archive.archive_file_report, brute.archive_file_report),
    ("tickets_vs_raw_drift", raw.tickets_vs_raw_drift, brute.tickets_vs_raw_drift),
    ("raw_duplicate_summons", raw.raw_duplicate_summons, brute.raw_duplicate_summons),
    ("raw_quality_report", raw.raw_quality_report, brute.raw_quality_report),
    ("index_rows_dense", raw.index_rows_dense, brute.index_rows_dense),
    ("load_raw_violations", raw.load_raw_violations, brute.load_raw_violations),
]


@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_oracle(spark, request, which, name, job, oracle):
    d = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, d)), oracle(d), name)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_streamed_routes_match_oracle(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(rows_of(routing.route_drone_messages(spark, d)), brute.route(d), "routes")


def test_routing_restart_adds_nothing(spark, sf001, work_dir):
    work = f"{work_dir}/restart-routing"
    first = routing.route_drone_messages(spark, sf001, work_dir=work).count()
    again = routing.route_drone_messages(spark, sf001, work_dir=work).count()
    assert first == again == len(brute.route(sf001))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_drone_flight_sessions(spark, request, which):
    from parkwing.plans import sessions
    d = request.getfixturevalue(which)
    assert_same(rows_of(sessions.drone_flight_sessions(spark, d)), brute.drone_flight_sessions(d), "sessions")


def test_streamed_sessions_are_closed_batch_sessions(spark, sf001, work_dir):
    from parkwing.streaming import monitors
    streamed = rows_of(monitors.drone_sessions_stream(spark, sf001, work_dir=f"{work_dir}/sessions"))
    batch = {tuple(r) for r in brute.drone_flight_sessions(sf001)}
    assert streamed and all(tuple(r) in batch for r in streamed)


def test_dedupe_holds_no_message_bodies(spark, sf001):
    plan = messages.dedupe_drone_messages(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    holding = [line for line in plan.splitlines() if "Aggregate" in line or "Sort" in line]
    assert holding and not any("value#" in line for line in holding) and "ShuffledHashJoin" in plan
