"""Streams that go on where they stopped: schedules, counts, limits and line numbers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.plans import publish, tickets
from parkwing.sources import files
from parkwing.sources.topics import FileTopics
from parkwing.streaming.common import run
from parkwing.streaming.routing import device_stream, routed_schema, routing_audit
from parkwing.streaming.schedule import read_schedule, schedule_batch, start_feed_scheduler
from tests import brute


def _times(spark, path):
    return {r["row_id"]: (r["drone_id"], r["emit_offset_ms"]) for r in read_schedule(spark, path).collect()}


def test_schedules_go_on_with_the_next_file(spark, sf001, work_dir):
    base = f"{work_dir}/schedule"
    registry, all_tickets = tickets.drones(spark, sf001), tickets.tickets(spark, sf001)
    middle = sorted(t["row_id"] for t in brute.load(sf001, "tickets"))[700]
    early, late = all_tickets.where(F.col("row_id") < middle), all_tickets.where(F.col("row_id") >= middle)
    for part in (early, late):
        tickets.write_tickets_csv(part.coalesce(1), f"{base}/landing", "append")
        run(start_feed_scheduler(spark, f"{base}/landing", registry, f"{base}/out", f"{base}/checkpoint"))
    valid, _ = publish.publishable(all_tickets, registry)
    whole = {r["row_id"]: (r["drone_id"], r["emit_offset_ms"]) for r in publish.replay_schedule(valid, registry).collect()}
    assert _times(spark, f"{base}/out") == whole
    schedule_batch(late, 1, registry, f"{base}/out")  # as after a crash
    assert _times(spark, f"{base}/out") == whole


def test_a_drone_that_pauses_keeps_its_place(spark, odd_dir, work_dir):
    base = f"{work_dir}/pause"
    registry = spark.createDataFrame([("D1", 2000), ("D4", 500)], "drone_id string, send_interval_ms int")
    some = tickets.tickets(spark, odd_dir).where(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    model = publish.publishable(some.withColumn("drone_id", F.lit("D1")), registry)[0].drop("send_interval_ms").limit(1)

    def land(batch_id, *rows):
        feed = spark.createDataFrame(rows, "row_id bigint, drone_id string")
        schedule_batch(model.drop("row_id", "drone_id").crossJoin(feed), batch_id, registry, base)

    land(0, (1, "D1"), (2, "D4"), (3, "D1"))
    land(1, (4, "D4"))
    land(2, (5, "D1"), (6, "D4"), (7, "unlisted"))
    assert _times(spark, base) == {1: ("D1", 0), 2: ("D4", 0), 3: ("D1", 2000), 4: ("D4", 500), 5: ("D1", 4000), 6: ("D4", 1000)}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_audit_counts_what_the_sink_holds(spark, request, work_dir, tables):
    source, base = request.getfixturevalue(tables), f"{work_dir}/audit-{tables}"
    # The same topic in four files, so that it takes four micro-batches.
    spark.read.schema(S.message_schema()).parquet(f"{source}/drone_messages.parquet").repartition(4).write.parquet(
        f"{base}/in/drone_messages.parquet")
    counts = [r.asDict() for r in routing_audit(spark, f"{base}/in", 1, base).collect()]
    assert sorted(c["batch_id"] for c in counts) == [0, 1, 2, 3]
    sink = Counter((r["topic"], r["reason"]) for r in FileTopics(f"{base}/routes").read(spark, schema=routed_schema()).collect())
    total = Counter()
    for c in counts:
        total.update({k: v for k, v in c.items() if k != "batch_id"})
    assert +total == +Counter(stored=sink[S.STORAGE_TOPIC, None], alerts=sink[S.ALERT_TOPIC, None],
                              malformed=sink[S.DEAD_LETTER_TOPIC, "malformed"], missing_key=sink[S.DEAD_LETTER_TOPIC, "missing_key"])


def test_batches_hold_no_more_records_than_asked(spark, sf001, work_dir):
    base = f"{work_dir}/limit"
    topics, streamed = (FileTopics(f"{base}/{how}", file_records=50) for how in ("batches", "stream"))
    messages = spark.read.schema(S.message_schema()).parquet(f"{sf001}/drone_messages.parquet").limit(430)

    def drain(source):
        sizes = []
        stream = source.subscribe(spark, S.DEVICE_TOPIC, messages.schema, max_offsets_per_trigger=100)
        run(stream.writeStream.foreachBatch(lambda df, _: sizes.append(df.count())).trigger(availableNow=True)
            .option("checkpointLocation", f"{source.root}-reader").start())
        return sum(sizes), max(sizes) <= 100

    topics.publish(messages)
    assert drain(topics) == (430, True)
    topics.publish(messages.limit(230))
    assert drain(topics) == (230, True)
    run(streamed.publish_stream(device_stream(spark, sf001).limit(430), f"{base}/publisher"))
    assert drain(streamed) == (430, True)
    with pytest.raises(ValueError, match="file_records"):
        topics.subscribe(spark, S.DEVICE_TOPIC, messages.schema, max_offsets_per_trigger=10)


def test_numbering_lines_shuffles_only_counts(spark, work_dir):
    spark.range(5000).selectExpr("concat('line ', id)").coalesce(2).write.text(f"{work_dir}/numbered")
    plan = files.text_lines(spark, f"{work_dir}/numbered")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_tickets_without_ids_are_quarantined_once(spark, odd_dir, work_dir):
    folders = {"topics_path": f"{work_dir}/once/topics", "quarantine_path": f"{work_dir}/once/quarantine"}
    publish.publish_drone_feeds(spark, odd_dir, **folders)
    first = spark.read.parquet(folders["quarantine_path"]).count()
    publish.publish_drone_feeds(spark, odd_dir, **folders)
    assert spark.read.parquet(folders["quarantine_path"]).count() == first
