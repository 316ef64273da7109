"""The archiver's files over several runs, with messages made up for the test."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parkwing.streaming import archiver
from parkwing.streaming.archiver import archive_batch, archived_lines, close_archive, in_one_line, waiting_messages


def files_of(path):
    names = glob.glob(f"{path}/v=*/file=*/part-*") + glob.glob(f"{path}/closed/v=*/file=*/part-*")
    return [open(name, newline="").read() for name in names if os.path.getsize(name)]


def test_files_fill_up_across_batches(spark, work_dir):
    path, sent = f"{work_dir}/rolling", []
    for batch in range(7):
        texts = [f'{{"Alert":{batch},\n"n":{i}}}' if i % 10 == 0 else f'{{"Alert":{batch},"n":{i}}}' for i in range(40)]
        sent += texts
        df = spark.createDataFrame([(t,) for t in texts], "value string").repartition(3)
        archive_batch(df, batch, path, max_records=100)
        archive_batch(df, batch, path, max_records=100)  # a batch that runs again adds nothing
    assert len(files_of(path)) == 2 and waiting_messages(spark, path).count() == 80
    assert all(f.count("Alert") == 100 and f.endswith("}\n") for f in files_of(path))
    close_archive(spark, path)
    close_archive(spark, path)
    assert waiting_messages(spark, path).count() == 0
    lines = Counter(line for text in sent for line in text.split("\n"))
    assert Counter(r.value for r in archived_lines(spark, path).collect()) == lines
    archive_batch(spark.createDataFrame([("after",)], "value string"), 7, path)
    close_archive(spark, path)
    assert Counter(r.value for r in archived_lines(spark, path).collect()) == lines + Counter(["after"])


def test_files_end_at_a_size(spark, work_dir):
    path = f"{work_dir}/rolling-bytes"
    texts = ["x" * n for n in (9, 9, 9, 200, 9, 9)] * 30
    archive_batch(spark.createDataFrame([(t,) for t in texts], "value string"), 0, path, max_records=1000, max_bytes=100)
    close_archive(spark, path, 1000, 100)
    written = files_of(path)
    assert sorted("".join(written).split()) == sorted(texts)
    sizes = [(len(f), len(f) - len(f.split("\n")[-2]) - 1) for f in written]
    assert all(before < 100 for _, before in sizes) and sum(whole < 100 for whole, _ in sizes) <= 10


def test_a_failed_batch_goes_on(spark, work_dir, monkeypatch):
    path, df = f"{work_dir}/rolling-failure", spark.createDataFrame([("a",), ("b",), ("c",)], "value string")

    def stop(*_):
        raise OSError("stopped before its files were moved")
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(archiver, "move_folder", stop)
        archive_batch(df, 0, path, max_records=2)
    assert archived_lines(spark, path).count() == 0
    os.remove(f"{path}/_packed/v=00000001/_SUCCESS")  # as if the write had stopped, too
    archive_batch(df, 0, path, max_records=2)
    archive_batch(df, 0, path, max_records=2)
    assert archived_lines(spark, path).count() == 2 and waiting_messages(spark, path).count() == 1


def test_an_archive_of_nothing(spark, work_dir):
    close_archive(spark, f"{work_dir}/no-archive")
    assert archived_lines(spark, f"{work_dir}/no-archive").count() == 0


def test_messages_in_one_line(spark):
    texts = [None, "", "\n", '{"Alert":1}', '{"Alert":1,\r\n"DroneID":"Dröne 😀",\n\n"n":2}\n']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string").select("i", in_one_line(F.col("value")).alias("line"))
    assert [r.line for r in got.orderBy("i").collect()] == [t and t.replace("\n", " ") for t in texts]
    # No search character by character, which takes many times as long.
    assert "translate(" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("offsets", [[5, 5, 40_000, 70_000, 5], [0, 32_767, 32_768, 32_767]])
def test_routed_once_across_restarts(spark, work_dir, offsets):
    from parkwing import schema as S
    from parkwing.sources.tables import stream_table
    from parkwing.sources.topics import FileTopics
    from parkwing.streaming.common import run
    from parkwing.streaming.routing import routed_schema, start_router
    base = f"{work_dir}/copies-{offsets[0]}"
    routes = FileTopics(f"{base}/routes")
    for turn in range(3):  # all records come again in every run
        rows = [("Drone_info", p, o, None, None, '{"Alert":0}') for o in offsets for p in range(2)]
        spark.createDataFrame(rows, S.message_schema()).write.mode("append").parquet(f"{base}/drone_messages.parquet")
        run(start_router(spark, stream_table(spark, base, "drone_messages", S.message_schema()), routes, f"{base}/checkpoint"))
    got = [(r.partition, r.offset) for r in routes.read(spark, schema=routed_schema()).collect()]
    assert sorted(got) == [(p, o) for p in range(2) for o in sorted(set(offsets))]
