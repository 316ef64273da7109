"""Plate follow-up, resending, ticket history and offender flags against plain Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from parkwing.plans import follow_up, history
from parkwing.plans.archive import read_outbox
from parkwing.sources.topics import FileTopics
from parkwing.streaming import flow, offenders
from tests import brute
from tests.compare import assert_same, rows_of


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def key(text):
    return (brute._strip(text).upper() or None) if isinstance(text, str) else None


def day(text):
    if not isinstance(text, str) or not brute._valid_date(text):
        return None
    return dt.date(int(text[6:]), int(text[:2]), int(text[3:5]))


def summons(o):
    return brute.integral(o.get("Summons Number"))


def objects(rows):
    return [(r, o) for r in rows if (o := brute.obj(r["value"])) is not None]


def test_plates_on_several_vehicles(spark, tables):
    groups = defaultdict(lambda: (set(), set()))
    for r in brute.load(tables, "violations_raw"):
        if key(r["plate_id"]):
            makes, numbers = groups[key(r["plate_id"]), key(r["registration_state"])]
            makes.update({key(r["vehicle_make"])} - {None})
            numbers.add(r["summons_number"])
    want = [(*k, sorted(makes), len(numbers)) for k, (makes, numbers) in groups.items() if len(makes) > 1]
    assert want
    assert_same(rows_of(follow_up.plates_on_several_vehicles(spark, tables)), want)


def test_plate_alert_history(spark, tables):
    days = defaultdict(set)
    for _, o in objects(brute.load(tables, "drone_messages") + brute.load(tables, "archive_lines")):
        if brute.is_alert(o) and summons(o) is not None and key(o.get("Plate ID")):
            days[key(o["Plate ID"]), day(o.get("Issue Date"))].add(summons(o))
    so_far, want = Counter(), []
    for (plate, at), numbers in sorted(days.items(), key=lambda x: (x[0][0], x[0][1] is None, x[0][1] or dt.date.min)):
        so_far[plate] += len(numbers)
        want.append((plate, at, len(numbers), so_far[plate], sorted(numbers)))
    assert_same(rows_of(follow_up.plate_alert_history(spark, tables)), want)


def test_resend_undelivered_alerts(spark, tables, tmp_path):
    sent = defaultdict(list)
    for r in brute.load(tables, "alert_outbox"):
        sent[r["topic"], r["partition"], r["offset"]].append(r["delivered_at"])
    incidents = defaultdict(list)
    for r, o in objects(brute.records(tables)):
        if brute.is_alert(o):
            place = (r["topic"], r["partition"], r["offset"])
            incidents[place if summons(o) is None else summons(o)].append((r["timestamp"], r["partition"], r["offset"], r["topic"]))
    want = []
    for name, alerts in incidents.items():
        tries = [x for a in alerts for x in sent.get((a[3], a[1], a[2]), [])]
        if not any(tries):
            at, partition, offset, topic = min(alerts)
            want.append((topic, partition, offset, name if isinstance(name, int) else None, at, len(alerts), len(tries)))
    outbox = str(tmp_path / "outbox")
    for _ in range(2):  # the second run queues nothing
        assert_same(rows_of(follow_up.resend_undelivered_alerts(spark, tables, outbox_path=outbox)), want)
        queued = read_outbox(spark, outbox).select("topic", "partition", "offset", "subject", "html").collect()
        assert Counter(tuple(r)[:3] for r in queued) == Counter(w[:3] for w in want)
        assert all(r.subject.startswith("Alert #") and r.html for r in queued)


def test_resending_goes_on_from_an_outbox(spark, odd_dir, tmp_path):
    outbox = str(tmp_path / "outbox")
    follow_up.resend_undelivered_alerts(spark, odd_dir, outbox_path=outbox)
    queued = read_outbox(spark, outbox).count()
    follow_up.resend_undelivered_alerts(spark, odd_dir, outbox_path=outbox)
    assert 0 < queued == read_outbox(spark, outbox).count() == read_outbox(spark, outbox).select("incident").distinct().count()


def test_build_ticket_history(spark, tables, tmp_path):
    newest, copies = {}, Counter()
    live = [((1, r["timestamp"], r["partition"], r["offset"], r["topic"]), o) for r, o in objects(brute.records(tables))]
    stored = [((0, r["file_path"], r["line_no"]), o) for r, o in objects(brute.load(tables, "archive_lines"))]
    for place, o in live + stored:
        if (number := summons(o)) is not None:
            copies[number] += 1
            newest[number] = max(newest.get(number, ((-1,), None)), (place, o), key=lambda x: x[0])
    fields = [(w, t) for n, w, t in brute.TYPED if n != "summons_number"]
    want = [(number, *[brute.typed(o.get(w), t) for w, t in fields], day(o.get("Issue Date")),
             "topic" if place[0] else "archive", copies[number]) for number, (place, o) in newest.items()]
    path = str(tmp_path / "history")
    for _ in range(2):  # building it again changes nothing
        assert_same(rows_of(history.build_ticket_history(spark, tables, table_path=path)), want)


def test_watch_repeat_offenders(spark, tables, tmp_path):
    known = defaultdict(set)
    for _, o in objects(brute.load(tables, "archive_lines")):
        if key(o.get("Plate ID")) and summons(o) is not None:
            known[key(o["Plate ID"])].add(summons(o))
    want = []
    for r, o in objects(brute.records(tables)):
        others = known.get(key(o.get("Plate ID")), set()) - {summons(o)}
        if len(others) >= 2:
            want.append((r["topic"], r["partition"], r["offset"], key(o["Plate ID"]), summons(o), len(others)))
    for _ in range(2):  # a restart repeats no flag
        got = offenders.watch_repeat_offenders_stream(spark, tables, min_tickets=2, work_dir=str(tmp_path))
        assert_same(rows_of(got), want)


def test_alert_flow_over_topics(spark, tables, tmp_path):
    want = Counter()
    for r in brute.records(tables):
        o = brute.obj(r["value"])
        drone = o.get("DroneID") if o and isinstance(o.get("DroneID"), str) else None
        sinks = ["dead_letter"] if brute.reason(r["value"]) else ["storage_info", "archive"]
        for sink in sinks + ["alert_info", "outbox"] * brute.is_alert(o):
            want[sink, drone] += 1
    for _ in range(2):  # a restart repeats no message
        got = flow.alert_flow_over_topics(spark, tables, FileTopics(str(tmp_path / "topics")), work_dir=str(tmp_path / "work"))
        assert_same(rows_of(got), [(*k, n) for k, n in want.items()])


def test_flow_keeps_messages_with_line_breaks_whole(spark, tmp_path):
    # Made-up messages: one is laid out over several lines.
    texts = ['{"Alert": 1,\n "DroneID":\r\n "Drone1"}\n', '{"Alert": 0, "DroneID": "Drone1"}']
    spark.createDataFrame([("Drone_info", 0, i, dt.datetime(2024, 3, 1), None, t) for i, t in enumerate(texts)],
                          "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
                          ).write.parquet(str(tmp_path / "drone_messages.parquet"))
    got = flow.alert_flow_over_topics(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
    assert {tuple(r) for r in got.collect()} == {("storage_info", "Drone1", 2), ("archive", "Drone1", 2),
                                                 ("alert_info", "Drone1", 1), ("outbox", "Drone1", 1)}
