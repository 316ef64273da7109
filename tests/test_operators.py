"""Column, ordering, file and topic operators on small rows built here."""

import glob
import json

from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.operators import columns as C
from parkwing.operators import messages as M
from parkwing.operators.layout import numbered_in
from parkwing.operators.ordering import positional_join, preview_rows, replay_schedule
from parkwing.sources import files
from parkwing.sources.topics import FileTopics


def test_projection_and_renames(spark):
    df = spark.createDataFrame([(1, "a", "x")], "a int, b string, c string")
    assert C.rename_columns(df, {"b": "bb", "zz": "q"}).columns == ["a", "bb", "c"]
    assert C.rename_columns(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    assert C.project_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert C.drop_columns(df, ["b", "absent"]).columns == ["a", "c"]
    out = C.add_constant_columns(df, {"image_id": "", "drone_id": ""}).first()
    assert out["image_id"] == "" and out["drone_id"] == ""


def test_filter_and_flatten(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 2)], "row_id int, alert int")
    assert [r[0] for r in C.filter_alerts(df).collect()] == [1]
    nested = spark.createDataFrame([(1, ("x", 2))], "k int, s struct<a:string,b:int>")
    assert C.flatten_struct(nested, "s", keep=["k"]).columns == ["k", "a", "b"]


def test_split_by_device_exact_match(spark):
    df = spark.createDataFrame([(1, "Drone1"), (2, "drone1"), (3, " Drone1"), (4, None), (5, "Drone9")],
                               "row_id int, drone_id string")
    reg = spark.createDataFrame([("Drone1",), ("Drone2",)], "drone_id string")
    assert [r[0] for r in C.split_by_device(df, reg).collect()] == [1]
    assert sorted(r[0] for r in C.unlisted_devices(df, reg).collect()) == [2, 3, 4, 5]


def test_merge_feeds_keeps_duplicates(spark):
    a = spark.createDataFrame([("k", "v1"), ("k", "v1")], "key string, value string")
    b = spark.createDataFrame([("k", "v1")], "key string, value string")
    assert M.merge_feeds(a, b).count() == 3


def test_encode_then_decode_restores_ticket(spark):
    # A made-up ticket with text that needs JSON escaping.
    row = (7, 7000000007, 'P"1\\', "NY", None, "03/01/2024", 21, "VAN", "FORD", 20250101, "0752A", None,
           2013.0, 40.75, -74.25, 1, "https://img.example.org/1.jpg?a=1&b=2", "Drone1")
    df = spark.createDataFrame([row], S.ticket_schema())
    enc = M.json_encode(df).select("value")
    obj = json.loads(enc.first()[0])
    assert list(obj) == [w for n, w, _ in S.TICKET_FIELDS if n not in ("plate_type", "vehicle_color")]
    back = M.decode_typed(enc).select(*S.TICKET_COLUMNS).first()
    assert tuple(back) == row


def test_preview_and_positions(spark):
    left = spark.createDataFrame([(i,) for i in [5, 3, 9, 1]], "row_id int")
    right = spark.createDataFrame([("b", 1), ("a", 2), ("a", 1)], "f string, n int")
    assert [r[0] for r in preview_rows(left, ["row_id"], 2).collect()] == [1, 3]
    pairs = positional_join(left, right, ["row_id"], ["f", "n"]).orderBy("position").collect()
    assert [(r["position"], r["row_id"], r["f"], r["n"]) for r in pairs] == [(0, 1, "a", 1), (1, 3, "a", 2), (2, 5, "b", 1)]


def test_replay_schedule_intervals(spark):
    df = spark.createDataFrame([(1, "D1"), (2, "D4"), (3, "D1"), (4, "D4"), (5, "X")], "row_id long, drone_id string")
    reg = spark.createDataFrame([("D1", 2000), ("D4", 500)], "drone_id string, send_interval_ms int")
    out = {r["row_id"]: (r["emit_offset_ms"], r["emit_at"].isoformat())
           for r in replay_schedule(df, reg, start="2024-03-01 00:00:00").collect()}
    assert out == {1: (0, "2024-03-01T00:00:00"), 3: (2000, "2024-03-01T00:00:02"),
                   2: (0, "2024-03-01T00:00:00"), 4: (500, "2024-03-01T00:00:00.500000")}


def test_csv_scan_binds_by_header_name(spark, work_dir):
    path = f"{work_dir}/byname"
    import os
    os.makedirs(path)
    # A made-up export: columns out of order, one extra column, a quoted comma.
    with open(f"{path}/a.csv", "w", encoding="utf-8") as fh:
        fh.write('Plate ID,Street,Summons Number\n"AB,1",Main St,7000000001\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("Summons Number", T.StringType()), T.StructField("Plate ID", T.StringType()),
                           T.StructField("Latitude", T.StringType())])
    r = files.csv_scan(spark, path, schema).first()
    assert tuple(r) == ("7000000001", "AB,1", None)


def test_text_write_caps_records(spark, work_dir):
    path = f"{work_dir}/capped"
    files.text_write(spark.range(25).select(F.col("id").cast("string").alias("value")).coalesce(1), path,
                     max_records=10)
    counts = sorted(sum(1 for _ in open(p)) for p in glob.glob(f"{path}/part-*"))
    assert counts == [5, 10, 10]


def test_file_topics_round_trip(spark, work_dir):
    topics = FileTopics(f"{work_dir}/topics-rt")
    df = spark.createDataFrame([("storage_info", "k", "v1"), ("alert_info", "k", "v2")],
                               "topic string, key string, value string")
    topics.publish(df)
    assert [r["value"] for r in topics.read(spark, "alert_info").collect()] == ["v2"]


def test_numbered_in_looks_up_exactly(spark):
    some = [0, 7, 8, 32_767, 32_768, 32_769, 5 << 40, (5 << 40) + 9]
    rows = spark.createDataFrame([(n + d,) for n in some for d in (0, 0, 1) if n + d >= 0] + [(None,)], "n long")
    got = numbered_in(rows, spark.createDataFrame([(n,) for n in some], "n long"), F.col("n"))
    assert sorted(r.n for r in got.collect()) == sorted(r.n for r in rows.collect() if r.n in some)
