"""Notifications are handed over until they are accepted, with alerts made up for the test."""

import json
from collections import Counter

from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.sources.tables import stream_table
from parkwing.streaming.delivery import deliver_round, incident_notifications, read_log, start_delivery


def alerts(spark, summons, first=0):
    rows = [("Drone_info", 0, first + k, None, None, json.dumps({"Alert": 1, "Summons Number": s})) for k, s in enumerate(summons)]
    return spark.createDataFrame(rows, S.message_schema())


def recipient(refusals, handed):
    """Refuses each incident as often as told; notes what it was handed."""
    def send(due):
        rows = due.collect()
        handed.update(r.incident for r in rows)
        accepted = [(r.incident,) for r in rows if handed[r.incident] > refusals.get(r.incident, 0)]
        return due.sparkSession.createDataFrame(accepted, "incident string")
    return send


def test_refused_notifications_wait_for_their_time(spark, work_dir):
    log, handed = f"{work_dir}/delivery-log", Counter()
    send = recipient({"7": 1}, handed)
    notes = incident_notifications(alerts(spark, [7, 7, 8, None]), "a@example.org", "b@example.org")
    deliver_round(notes, log, send, retry_seconds=3600)
    deliver_round(notes, log, send, retry_seconds=3600)  # nothing new, and nothing is due yet
    accepted, waiting = read_log(spark, log)
    assert handed == {"7": 1, "8": 1, "Drone_info/0/3": 1}
    assert sorted(r.incident for r in accepted.collect()) == ["8", "Drone_info/0/3"]
    left = waiting.withColumn("wait", F.unix_timestamp("next_try") - F.unix_timestamp(F.current_timestamp())).first()
    assert left.incident == "7" and left.subject == "Alert #7" and 3000 < left.wait <= 3600


def test_a_restart_sends_nothing_twice(spark, work_dir):
    base, handed = f"{work_dir}/delivery", Counter()
    send = recipient({"1": 2, "3": 1}, handed)
    for turn, summons in enumerate(([1, 2], [2, 3, 1], [])):
        if summons:
            alerts(spark, summons, 10 * turn).write.mode("append").parquet(f"{base}/drone_messages.parquet")
        stream = stream_table(spark, base, "drone_messages", S.message_schema())
        start_delivery(stream, f"{base}/log", f"{base}/checkpoint", send, "a@example.org", "b@example.org", retry_seconds=0)
    assert handed == {"1": 3, "2": 1, "3": 2}
    assert {tuple(r) for r in read_log(spark, f"{base}/log")[0].collect()} == {("1", 3), ("2", 1), ("3", 2)}
