"""Retries and restarts: no row is written twice and none is skipped."""

import os

from parkwing import schema as S
from parkwing.plans import tickets
from parkwing.sources.topics import FileTopics
from parkwing.streaming.common import run
from parkwing.streaming.files import read_readback_table, start_archive_readback, start_ticket_publisher
from parkwing.streaming.notifier import OUTBOX_COLUMNS, write_outbox_batch

# Notification rows made up for the test.
NOTES = [(0, 1, "7000000001", "a@example.org", "b@example.org", "Alert #7000000001", "<html></html>", []),
         (0, 2, "7000000002", "a@example.org", "b@example.org", "Alert #7000000002", "<html></html>", ["ImageID"])]
SCHEMA = ("partition int, offset bigint, summons_number string, sender string, recipient string, "
          "subject string, html string, missing_fields array<string>")


def test_retried_outbox_batch_replaces_itself(spark, work_dir):
    outbox = f"{work_dir}/outbox-retry"
    batch = spark.createDataFrame(NOTES, SCHEMA)
    write_outbox_batch(batch, 0, outbox)
    write_outbox_batch(batch, 0, outbox)
    write_outbox_batch(batch.limit(1), 1, outbox)
    rows = spark.read.parquet(outbox).select(*OUTBOX_COLUMNS, "batch_id").collect()
    assert sorted((r["batch_id"], r["offset"]) for r in rows) == [(0, 1), (0, 2), (1, 1)]


def test_delivery_hook_gets_idempotency_key(spark, work_dir):
    outbox = f"{work_dir}/outbox-deliver"
    sent_dir = f"{work_dir}/sent"
    os.makedirs(sent_dir)

    def deliver(rows):
        for r in rows:
            with open(os.path.join(sent_dir, r["summons_number"]), "w") as fh:
                fh.write(r["subject"])

    write_outbox_batch(spark.createDataFrame(NOTES, SCHEMA), 0, outbox, deliver)
    assert sorted(os.listdir(sent_dir)) == ["7000000001", "7000000002"]


def test_archive_files_are_read_once_across_restarts(spark, work_dir):
    # Made-up archive files: one readable line, one empty line and a cut-off line.
    base = f"{work_dir}/archive-stream"
    os.makedirs(f"{base}/archive")
    with open(f"{base}/archive/f1.txt", "w", encoding="utf-8") as fh:
        fh.write('{"_c0":1,"Summons Number":7000000001,"Alert":1}\n\n{"_c0":2,"Summo\n')
    args = (spark, f"{base}/archive", f"{base}/table", f"{base}/ck")
    run(start_archive_readback(*args))
    run(start_archive_readback(*args))
    first = read_readback_table(spark, f"{base}/table").collect()
    assert sorted(r["line_no"] for r in first) == [1, 2, 3]
    assert [r["summons_number"] for r in first if r["line_no"] == 1] == ["7000000001"]
    with open(f"{base}/archive/f2.txt", "w", encoding="utf-8") as fh:
        fh.write('{"_c0":3,"Alert":0}\n')
    run(start_archive_readback(*args))
    assert read_readback_table(spark, f"{base}/table").count() == 4


def test_ticket_files_published_once(spark, sf001, work_dir):
    base = f"{work_dir}/landing-restart"
    t = tickets.tickets(spark, sf001)
    tickets.write_tickets_csv(t, f"{base}/landing")
    topics = FileTopics(f"{base}/topics")
    reg = tickets.drones(spark, sf001)
    start_ticket_publisher(spark, f"{base}/landing", reg, topics, f"{base}/quarantine", f"{base}/ck")
    n = topics.read(spark, S.DEVICE_TOPIC).count()
    start_ticket_publisher(spark, f"{base}/landing", reg, topics, f"{base}/quarantine", f"{base}/ck")
    assert topics.read(spark, S.DEVICE_TOPIC).count() == n > 0
    bad = spark.read.parquet(f"{base}/quarantine").collect()
    assert bad and all(r["invalid_fields"] for r in bad)


def test_routing_keeps_out_of_order_records(spark, sf001, work_dir):
    """A topic folder whose files are not in event-time order, read one file per
    trigger: every record is still routed exactly once."""
    from tests import brute
    from parkwing.streaming.routing import route_stream, routed_schema
    from parkwing.sources.tables import stream_table
    folder = f"{work_dir}/scrambled"
    spark.read.parquet(f"{sf001}/drone_messages.parquet").repartition(6).write.parquet(
        f"{folder}/drone_messages.parquet")
    routes = FileTopics(f"{work_dir}/scrambled-routes")
    src = stream_table(spark, folder, "drone_messages", S.message_schema(), max_files_per_trigger=1)
    run(routes.publish_stream(route_stream(src), f"{work_dir}/scrambled-ck"))
    got = routes.read(spark, schema=routed_schema()).count()
    assert got == len(brute.route(sf001))


def test_merge_after_a_failed_write(spark, odd_dir, work_dir):
    from parkwing.plans import archive
    path = f"{work_dir}/merged-after-failure"
    # An interrupted write: a version folder with data files but no _SUCCESS marker.
    os.makedirs(f"{path}/v=00000001")
    with open(f"{path}/v=00000001/part-00000.parquet", "wb") as fh:
        fh.write(b"partial")
    assert archive.read_merged(spark, path) is None
    merged = archive.merge_latest(spark, path, archive.archive(spark, odd_dir))
    assert merged.count() > 0 and os.path.isdir(f"{path}/v=00000002")


def test_alert_counts_survive_restart(spark, sf001, work_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    from tests import brute
    from parkwing.streaming import monitors
    folder = f"{work_dir}/counts-src"
    msgs = spark.read.parquet(f"{sf001}/drone_messages.parquet")
    first, second = msgs.where(F.col("partition") % 2 == 0), msgs.where(F.col("partition") % 2 == 1)
    first.write.parquet(f"{folder}/drone_messages.parquet")
    work = f"{work_dir}/counts-restart"
    monitors.alert_counts_by_drone_stream(spark, folder, work_dir=work)
    second.write.mode("append").parquet(f"{folder}/drone_messages.parquet")
    monitors.alert_counts_by_drone_stream(spark, folder, work_dir=work)
    again = monitors.alert_counts_by_drone_stream(spark, folder, work_dir=work)
    expect = Counter()
    for r in brute.records(sf001):
        o = brute.obj(r["value"])
        if brute.is_alert(o):
            d = o.get("DroneID")
            expect[d if isinstance(d, str) else None] += 1
    assert {r["drone_id"]: r["alerts"] for r in again.collect()} == dict(expect)
