"""Odd but possible input: text behind a message, long and deep messages, exact
numbers, line breaks, late copies and reruns.  All messages are made up."""

import json

import pytest
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions import json as J
from parkwing.functions.text import hour_of_day
from parkwing.operators.columns import conform_schema
from parkwing.operators.ordering import with_previous
from parkwing.plans import messages, publish, tickets
from parkwing.sources import files
from parkwing.sources.topics import FileTopics
from parkwing.streaming import flow, monitors, notifier
from parkwing.streaming.common import run
from parkwing.streaming.files import ticket_file_stream
from parkwing.streaming.routing import routed_schema, start_router


def parsed(spark, texts):
    df = J.with_parsed(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string"))
    return df.orderBy("i")


def test_only_whole_json_values_are_messages(spark):
    bad = ['{"Alert":1} x', '{"Alert":1}}', '{"Alert":1}{"Alert":0}', '{"Alert":1}]', '{"Alert":1},{"B":2}', "", None, "[1]"]
    good = ['{"Alert":1}', ' {"Alert":1}\n', '{"Alert":1,"note":"' + "x" * 25_000_000 + '"}',
            '{"Alert":1,"deep":' + "[" * 1200 + "]" * 1200 + "}"]
    rows = parsed(spark, bad + good).select(J.is_alert(F.col(J.PARSED)).alias("alert")).collect()
    assert [r.alert for r in rows] == [False] * len(bad) + [True] * len(good)


def test_messages_in_forms_that_json_lacks(spark):
    texts = ["{'Alert': 1}", '{"Alert": 1, "x": Infinity}', '{"Alert": 1, "x": -INF}', '{"Alert": NaN}', '{"Alert": 1}']
    rows = messages.M.classify(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")).orderBy("i").collect()
    assert [(r.reason, r.is_alert) for r in rows] == [("malformed", False)] * 4 + [(None, True)]


def test_each_message_is_parsed_once(spark, sf001):
    plan = messages.alerts_to_send(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_whole_numbers_with_an_exponent(spark):
    texts = ['{"a":7e9}', '{"a":1.5e1}', '{"a":1.5e0}', '{"a":1e30}', '{"a":3}', '{"a":"3"}']
    rows = parsed(spark, texts).select(J.as_integral(J.get(F.col(J.PARSED), "a")).alias("a")).collect()
    assert [r.a for r in rows] == [7_000_000_000, 15, None, None, 3, None]


def test_numbers_convert_only_without_loss(spark):
    texts = ["21.00000000001", "21.000", " 21 ", "21.", ".0", "21\n", "3000000000", "x", "", None]
    df = conform_schema(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i string, n string").select("i", "n"),
                        [("i", "int"), ("n", "int")])
    rows = {r.i: (r.n, r.invalid_fields) for r in df.collect()}
    assert [rows[i][0] for i in range(len(texts))] == [None, 21, 21, 21, 0, 21, None, None, None, None]
    assert [bool(rows[i][1]) for i in range(len(texts))] == [True, False, False, False, False, False, True, True, False, False]


def test_time_with_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("0752A",), ("0752A\n",)], "t string")
    assert [r.h for r in df.select(hour_of_day(F.col("t")).alias("h")).collect()] == [7, None]


def test_carriage_returns_stay_in_their_line(spark, work_dir):
    df = spark.createDataFrame([("a\rb",), ("c\r",)], "value string").coalesce(1)
    files.text_write(df, f"{work_dir}/carriage")
    assert sorted(r.value for r in files.text_scan(spark, f"{work_dir}/carriage").collect()) == ["a\rb", "c\r"]
    assert [r.value for r in files.text_lines(spark, f"{work_dir}/carriage").orderBy("line_no").collect()] == ["a\rb", "c\r"]


def record(offset, value, partition=0):
    return {"topic": "Drone_info", "partition": partition, "offset": offset, "timestamp": None, "key": "k", "value": value}


def write_records(spark, folder, rows):
    spark.createDataFrame([tuple(r.values()) for r in rows], S.message_schema()).coalesce(1).write.mode("append").parquet(folder)


def test_a_copy_after_a_restart_is_not_routed_again(spark, work_dir):
    base = f"{work_dir}/late-copy"
    routes = FileTopics(f"{base}/routes")
    for rows in ([record(1, '{"Alert":1}')], [record(1, '{"Alert":1}'), record(2, '{"Alert":0}')]):
        write_records(spark, f"{base}/in", rows)
        run(start_router(spark, spark.readStream.schema(S.message_schema()).parquet(f"{base}/in"), routes, f"{base}/ck"))
    out = routes.read(spark, schema=routed_schema()).collect()
    assert sorted((r.offset, r.topic) for r in out) == sorted([(1, S.ALERT_TOPIC), (1, S.STORAGE_TOPIC), (2, S.STORAGE_TOPIC)])


def test_flows_without_alerts_or_tickets_end_normally(spark, work_dir):
    base = f"{work_dir}/quiet"
    write_records(spark, f"{base}/drone_messages.parquet", [record(1, '{"Alert":0}')])
    assert notifier.notify_alerts(spark, base, work_dir=f"{base}/notify").count() == 0
    sinks = {r.sink: r.rows for r in flow.alert_flow(spark, base, work_dir=f"{base}/flow").collect()}
    assert sinks == {S.STORAGE_TOPIC: 1, "archive": 1, "outbox": 0}


def test_the_flow_takes_a_transport(spark, work_dir):
    base = f"{work_dir}/transport"
    write_records(spark, f"{base}/in", [record(1, '{"Alert":1}')])
    routes = FileTopics(f"{base}/elsewhere")
    flow.start_alert_flow(spark, spark.readStream.schema(S.message_schema()).parquet(f"{base}/in"), f"{base}/work",
                          "a@example.org", "b@example.org", routes=routes)
    assert routes.read(spark, S.ALERT_TOPIC, routed_schema()).count() == 1
    assert notifier.read_outbox(spark, f"{base}/work/outbox").count() == 1


def test_publishing_again_adds_nothing(spark, sf001, work_dir):
    paths = {"topics_path": f"{work_dir}/again-topics", "quarantine_path": f"{work_dir}/again-quarantine"}
    first = publish.publish_drone_feeds(spark, sf001, **paths).count()
    held = spark.read.parquet(paths["quarantine_path"])
    invalid = held.count()
    assert first and publish.publish_drone_feeds(spark, sf001, **paths).count() == first
    assert spark.read.parquet(paths["quarantine_path"]).count() == invalid > 0
    assert held.where(F.size("invalid_fields") == 0).count() == 0


def test_publishing_nothing(spark, sf001, work_dir):
    base = f"{work_dir}/no-tickets"
    spark.read.parquet(f"{sf001}/tickets.parquet").limit(0).write.parquet(f"{base}/tickets.parquet")
    spark.read.parquet(f"{sf001}/drones.parquet").write.parquet(f"{base}/drones.parquet")
    assert publish.publish_drone_feeds(spark, base).count() == 0


def test_an_outlier_does_not_gather_a_group_in_one_task(spark):
    rows = [("hot", -10**15)] + [("hot", i) for i in range(20_000)] + [("cold", i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, o long")
    out = with_previous(df, ["g"], "o", name="p", partitions=8)
    assert out.where("g = 'hot' AND p = o - 1").count() == 19_999
    sizes = [r["count"] for r in df.repartitionByRange(8, "g", "o").groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < len(rows) / 4


def test_reports_leave_bodies_unread(spark, sf001):
    plan = messages.partition_load_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "value:string" not in plan


def test_ticket_files_in_another_column_order_are_refused(spark, sf001, work_dir):
    folder = f"{work_dir}/swapped"
    tickets.write_tickets_csv(tickets.tickets(spark, sf001).limit(5).coalesce(1), f"{folder}/right")
    right = files.csv_scan(spark, f"{folder}/right")
    swapped = [c for c in right.columns]
    i, j = swapped.index("Plate ID"), swapped.index("Registration State")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    files.csv_write(right.select(*[F.col(f"`{c}`").alias("" if c == "_c0" else c) for c in swapped]), f"{folder}/wrong")

    def read(path, name):
        q = ticket_file_stream(spark, path).writeStream.format("parquet").option(
            "checkpointLocation", f"{folder}/ck-{name}").trigger(availableNow=True).start(f"{folder}/out-{name}")
        run(q)
        return spark.read.parquet(f"{folder}/out-{name}").count()
    assert read(f"{folder}/right", "right") == 5
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read(f"{folder}/wrong", "wrong")


def test_open_windows_are_counted_and_old_records_dropped(spark, sf001, work_dir):
    out = monitors.drone_traffic_windowed_stream(spark, sf001, work_dir=f"{work_dir}/open-windows")
    records = spark.read.parquet(f"{sf001}/drone_messages.parquet").select("topic", "partition", "offset").distinct().count()
    assert out.agg(F.sum("records")).first()[0] == records


def test_one_folder_per_drone(spark, sf001, work_dir):
    import os
    out = tickets.split_tickets_by_drone(spark, sf001)
    paths = {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()}
    assert paths == {f"drone_id={r.drone_id}" for r in out.select("drone_id").distinct().collect()}


def test_quarantines_name_the_invalid_fields(spark, sf001, work_dir):
    tickets.validate_tickets(spark, sf001, quarantine_path=f"{work_dir}/bad-tickets").count()
    held = spark.read.parquet(f"{work_dir}/bad-tickets")
    assert held.count() > 0 and held.where(F.size("invalid_fields") == 0).count() == 0
    assert json.loads(held.limit(1).toJSON().first())
