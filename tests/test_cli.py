"""The command-line runner."""

from parkwing import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    for job in ("violations_by_code", "prepare_tickets", "route_drone_messages", "alert_flow",
                "drone_flight_sessions", "read_archive", "publish_drone_feeds"):
        assert job in names


def test_run_writes_result(spark, sf001, work_dir):
    out = f"{work_dir}/cli-out"
    assert cli.main(["run", "violations_by_hour", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_param_values_are_typed():
    assert cli._value("3") == 3 and cli._value("0.5") == 0.5 and cli._value("true") is True
    assert cli._value("Drone1") == "Drone1"
