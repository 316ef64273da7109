"""Ticket and raw-export jobs against their expected-result SQL run in DuckDB."""

import glob
import os
from pathlib import Path

import duckdb
import pytest

from parkwing.plans import publish, raw, tickets
from tests.compare import assert_same, rows_of

SQL = {path.stem: path.read_text() for path in Path(tickets.__file__).parent.glob("*.sql")}
JOBS = {
    "tickets_per_drone_daily": tickets.tickets_per_drone_daily,
    "violations_by_code": tickets.violations_by_code,
    "violations_by_hour": tickets.violations_by_hour,
    "violation_hotspots_grid": tickets.violation_hotspots_grid,
    "repeat_offender_plates": tickets.repeat_offender_plates,
    "registration_state_mix": tickets.registration_state_mix,
    "alert_rate_by_drone": tickets.alert_rate_by_drone,
    "unlisted_drone_tickets": tickets.unlisted_drone_tickets,
    "filter_alert_tickets": tickets.filter_alert_tickets,
    "preview_tickets": tickets.preview_tickets,
    "format_violation_times": tickets.format_violation_times,
    "validate_tickets": tickets.validate_tickets,
    "split_tickets_by_drone": tickets.split_tickets_by_drone,
    "write_ticket_csv": tickets.write_ticket_csv,
    "project_ticket_columns": raw.project_ticket_columns,
    "replay_drone_feeds": publish.replay_drone_feeds,
    "attach_flags_by_position": publish.attach_flags_by_position,
    "raw_duplicate_summons": raw.raw_duplicate_summons,
    "index_rows_dense": raw.index_rows_dense,
    "tickets_vs_raw_drift": raw.tickets_vs_raw_drift,
    "raw_quality_report": raw.raw_quality_report,
    "load_raw_violations": raw.load_raw_violations,
}


def duck_rows(d: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(d, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def test_every_job_has_sql():
    assert set(JOBS) == set(SQL)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same(rows_of(JOBS[name](spark, d)), duck_rows(d, SQL[name]), name)
