"""Physical plans: all work stays in the JVM and scans read only what they need."""

import pytest

from parkwing.plans import archive, messages, publish, raw, tickets

BATCH_JOBS = [
    tickets.tickets_per_drone_daily, tickets.violations_by_code, tickets.violations_by_hour,
    tickets.violation_hotspots_grid, tickets.repeat_offender_plates, tickets.registration_state_mix,
    tickets.alert_rate_by_drone, tickets.approx_distinct_plates_per_drone, tickets.unlisted_drone_tickets,
    tickets.render_notifications, tickets.encode_tickets_json, tickets.flag_alerts_bernoulli,
    tickets.assign_drone_and_image, tickets.mask_coordinates_uniform, raw.project_ticket_columns,
    raw.index_rows_dense, raw.sample_violations_exact, raw.raw_duplicate_summons, raw.raw_quality_report,
    raw.tickets_vs_raw_drift, messages.daily_message_volume, messages.drone_traffic_hourly,
    messages.storage_vs_alert_counts, messages.dead_letter_messages, messages.decode_messages_map,
    messages.extract_alert_fields, messages.decode_messages_typed, messages.alerts_to_send,
    messages.alerts_with_missing_fields, messages.dedupe_drone_messages, messages.message_key_profile,
    messages.offset_gap_report, messages.duplicate_message_report, messages.late_message_report,
    messages.partition_load_report, messages.approx_gap_quantiles_per_drone, messages.drone_feed_cadence,
    messages.summons_source_coverage, messages.reconcile_feed_with_archive,
    messages.reconcile_tickets_with_feed, messages.archive_coverage_by_hour, archive.read_archive, archive.read_archive_typed,
    archive.archive_bad_lines, archive.archive_file_report, publish.replay_drone_feeds,
    publish.attach_flags_by_position,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF", "AggregateInPandas", "WindowInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_ticket_report_reads_two_columns(spark, sf001):
    df = tickets.violations_by_code(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<violation_code:int,alert:int>" in text or \
        "struct<violation_code:int,alert:int>" in text


AGGREGATES = ("HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec")
LIMITS = ("TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec")
ROW_SOURCES = ("FileSourceScanExec", "BatchScanExec", "RDDScanExec", "GenerateExec", "LocalTableScanExec")


def _tree(nodes):
    """Rebuild the plan tree from TreeNode.toJSON's pre-order list."""
    it = iter(nodes)

    def build():
        node = next(it)
        return node, [build() for _ in range(node.get("num-children", 0))]
    return build()


def _short(node):
    return node.get("class", "").rsplit(".", 1)[-1]


def _bounded(tree) -> bool:
    """Every path down reaches an aggregate or a limit before a row source."""
    node, children = tree
    name = _short(node)
    if name in AGGREGATES or name in LIMITS:
        return True
    if name in ROW_SOURCES or not children:
        return False
    return all(_bounded(c) for c in children)


def _unbounded_windows(tree):
    node, children = tree
    found = []
    if _short(node) == "WindowExec" and not node.get("partitionSpec"):
        if not all(_bounded(c) for c in children):
            found.append(node)
    for c in children:
        found += _unbounded_windows(c)
    return found


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_unpartitioned_window_over_table_rows(spark, sf001, job):
    import json
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan()
    assert not _unbounded_windows(_tree(json.loads(plan.toJSON())))


def test_alert_filter_reaches_the_scan(spark, sf001):
    text = plan_text(tickets.filter_alert_tickets(spark, sf001))
    assert "PushedFilters: [IsNotNull(alert), EqualTo(alert,1)]" in text
    assert "ReadSchema: struct<row_id:bigint,summons_number:bigint,plate_id:string," in text
