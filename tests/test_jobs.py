"""Jobs without a fixed output: checked by properties, round trips and brute force."""

import glob
import json
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.operators import sampling as R
from parkwing.operators.ordering import dense_row_index, group_order_statistic
from parkwing.plans import archive, messages, publish, raw, tickets
from parkwing.sources import files
from parkwing.sources.versions import newest_parts
from parkwing.streaming import archiver, flow, monitors, notifier
from tests import brute
from tests.compare import assert_same, rows_of


def raw_rows(d):
    return brute.load(d, "violations_raw")


def test_sample_exact_is_exact_and_layout_free(spark, odd_dir):
    df = raw.raw(spark, odd_dir)
    a = R.sample_exact(df, 11, 300)
    b = R.sample_exact(df.repartition(7), 11, 300)
    ra, rb = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert sum(ra.values()) == 300 and ra == rb
    source = Counter(tuple(r.values()) for r in raw_rows(odd_dir))
    assert all(source[k] >= n for k, n in ra.items())
    assert Counter(map(tuple, R.sample_exact(df, 12, 300).collect())) != ra


def test_sample_exact_small_table_returns_all(spark, sf001):
    df = raw.raw(spark, sf001)
    out = raw.sample_violations_exact(spark, sf001)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, df.collect()))


def test_sample_exact_copies_are_drawn_apart(spark):
    # Fifty identical rows and fifty distinct ones: a fair draw of 50 takes about half of each.
    rows = [("same",)] * 50 + [(f"r{i}",) for i in range(50)]
    df = spark.createDataFrame(rows, "v string")
    hits = [sum(1 for r in R.sample_exact(df, s, 50).collect() if r[0] == "same") for s in range(6)]
    assert all(10 <= h <= 40 for h in hits) and len(set(hits)) > 1


def test_dense_row_index_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 16):
        idx = dense_row_index(df.repartition(parts), ["k"], "i", partitions=parts + 2)
        assert [tuple(r) for r in idx.orderBy("k").collect()] == [(k, k) for k in range(5000)]


def test_group_order_statistic_lower_median(spark):
    rows = [("a", float(v), i) for i, v in enumerate([5, 1, 3, 9])] + [("b", 2.0, 9)] + [(None, 4.0, 10), (None, 6.0, 11)]
    df = spark.createDataFrame(rows, "g string, v double, t int")
    out = group_order_statistic(df, ["g"], "v", ["t"], lambda n: F.floor((n - 1) / 2), "m")
    assert {r["g"]: r["m"] for r in out.collect()} == {"a": 3.0, "b": 2.0, None: 4.0}


def test_bernoulli_flag(spark, sf001):
    f = tickets.flag_alerts_bernoulli(spark, sf001, seed=3, p=0.3)
    rows = f.collect()
    n, ones = len(rows), sum(r["flag"] for r in rows)
    assert abs(ones - 0.3 * n) < 6 * math.sqrt(n * 0.3 * 0.7)
    again = tickets.flag_alerts_bernoulli(spark, sf001, seed=3, p=0.3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_assign_drone_and_image(spark, sf001):
    out = tickets.assign_drone_and_image(spark, sf001, seed=5).collect()
    drones = Counter(r["drone_id"] for r in out)
    images = Counter(r["image_id"] for r in out)
    assert set(drones) == set(R.DEFAULT_DRONES) and set(images) == set(tickets.DEFAULT_IMAGES)
    n = len(out)
    assert all(abs(c - n / 4) < 6 * math.sqrt(n * 3 / 16) for c in [*drones.values(), *images.values()])
    pairs = Counter((r["drone_id"], r["image_id"]) for r in out)
    assert len(pairs) == 16


def test_mask_coordinates(spark, sf001):
    out = tickets.mask_coordinates_uniform(spark, sf001, seed=5).collect()
    assert all(40.5 <= r["latitude"] < 41 and -74.5 <= r["longitude"] < -74 for r in out)
    lat = sorted(r["latitude"] for r in out)
    assert abs(lat[len(lat) // 2] - 40.75) < 0.05


def test_prepare_tickets(spark, odd_dir, work_dir):
    out = raw.prepare_tickets(spark, odd_dir, seed=9, n=400, p=0.2, out_path=f"{work_dir}/prepared")
    rows = out.collect()
    assert len(rows) == 400 and sorted(r["row_id"] for r in rows) == list(range(400))
    source = Counter(tuple(r[c] for c in S.KEPT_RAW_COLUMNS if c not in ("latitude", "longitude"))
                     for r in raw_rows(odd_dir))
    got = Counter(tuple(r[c] for c in S.KEPT_RAW_COLUMNS if c not in ("latitude", "longitude")) for r in rows)
    assert all(source[k] >= n for k, n in got.items())
    assert all(40.5 <= r["latitude"] < 41 and -74.5 <= r["longitude"] < -74 for r in rows)
    assert {r["alert"] for r in rows} <= {0, 1} and {r["drone_id"] for r in rows} <= set(R.DEFAULT_DRONES)
    direct = raw.prepare(raw.raw(spark, odd_dir), 9, 400, 0.2)
    assert_same(rows_of(out), rows_of(direct), "csv round trip")
    header = open(sorted(glob.glob(f"{work_dir}/prepared/*.csv"))[0], encoding="utf-8").readline()
    assert header.startswith('"",Summons Number,') or header.startswith(",Summons Number,")


def test_ticket_csv_quotes_are_doubled(spark, work_dir):
    # Made-up ticket text with a comma, quotes and padding.
    df = spark.createDataFrame([(0, 'A "B", C ', "é")], "row_id bigint, plate_id string, drone_id string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(S.SQL_TYPE[c]).alias(c)
                       for c in S.TICKET_COLUMNS])
    tickets.write_tickets_csv(full, f"{work_dir}/quotes")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{work_dir}/quotes/*.csv"))
    assert '"A ""B"", C "' in text and "\\" not in text
    back = tickets.read_tickets_csv(spark, f"{work_dir}/quotes").first()
    assert back["plate_id"] == 'A "B", C ' and back["drone_id"] == "é" and back["alert"] is None


def test_encode_tickets_json(spark, odd_dir):
    out = {r["row_id"]: r["value"] for r in tickets.encode_tickets_json(spark, odd_dir).collect()}
    for t in brute.load(odd_dir, "tickets"):
        obj = json.loads(out[t["row_id"]])
        expect = [(w, t[n]) for n, w, _ in S.TICKET_FIELDS if t[n] is not None]
        assert list(obj.items()) == expect


def test_publish_drone_feeds(spark, odd_dir):
    out = publish.publish_drone_feeds(spark, odd_dir).collect()
    listed = {r["drone_id"]: r["send_interval_ms"] for r in brute.load(odd_dir, "drones")}
    valid = [t for t in brute.load(odd_dir, "tickets")
             if t["drone_id"] in listed and all(t[c] is not None for c in brute.REQUIRED)]
    assert sorted(r["row_id"] for r in out) == sorted(t["row_id"] for t in valid)
    rank = {}
    for t in sorted(valid, key=lambda t: (t["drone_id"], t["row_id"])):
        rank[t["row_id"]] = rank.get(t["drone_id"], 0)
        rank[t["drone_id"]] = rank[t["row_id"]] + 1
    by_id = {t["row_id"]: t for t in valid}
    for r in out:
        t = by_id[r["row_id"]]
        assert r["topic"] == "Drone_info" and r["key"] == "key"
        assert r["emit_offset_ms"] == rank[r["row_id"]] * listed[t["drone_id"]]
        assert json.loads(r["value"])["Summons Number"] == t["summons_number"]


def test_approximations(spark, sf001):
    est = {r["drone_id"]: r["plates"] for r in tickets.approx_distinct_plates_per_drone(spark, sf001).collect()}
    exact = {}
    for t in brute.load(sf001, "tickets"):
        p = (t["plate_id"] or "").strip().upper()
        exact.setdefault(t["drone_id"], set())
        if p:
            exact[t["drone_id"]].add(p)
    for k, s in exact.items():
        n = len(s)
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)
    _, gaps = brute.drone_gap_lists(sf001)
    q = {r["drone_id"]: r for r in messages.approx_gap_quantiles_per_drone(spark, sf001).collect()}
    for k, g in gaps.items():
        if not g:
            continue
        g = sorted(g)
        assert q[k]["gaps"] == len(g)
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((qq - 0.01) * len(g)), 1), len(g))
            hi = min(max(math.ceil((qq + 0.01) * len(g)), 1), len(g))
            assert g[lo - 1] - 1e-6 <= q[k][col] <= g[hi - 1] + 1e-6


def stored_values(d):
    return [v for (_, _, t, _, v, _) in brute.route(d) if t == "storage_info"]


def test_archive_storage_messages_caps_files(spark, odd_dir, work_dir):
    work = f"{work_dir}/archiving"
    out = archiver.archive_storage_messages(spark, odd_dir, max_records=300, work_dir=work)
    assert Counter(r[0] for r in out.collect()) == Counter(stored_values(odd_dir))
    parts = glob.glob(f"{work}/archive/**/part-*", recursive=True)
    parts = [p for p in parts if "_packed" not in p]
    counts = [sum(1 for _ in open(p, encoding="utf-8")) for p in parts]
    assert max(counts) <= 300 and sum(counts) == len(stored_values(odd_dir))
    again = archiver.archive_storage_messages(spark, odd_dir, max_records=300, work_dir=work)
    assert again.count() == len(stored_values(odd_dir))


def test_notify_alerts(spark, odd_dir, work_dir):
    work = f"{work_dir}/notify"
    delivered = []
    out = notifier.notify_alerts(spark, odd_dir, work_dir=work)
    rows = {(r["partition"], r["offset"]): r for r in out.collect()}
    expect = {}
    for r in brute.records(odd_dir):
        o = brute.obj(r["value"])
        if brute.is_alert(o):
            expect[(r["partition"], r["offset"])] = o
    assert set(rows) == set(expect)
    for k, o in expect.items():
        r = rows[k]
        s = brute.text(o.get("Summons Number"))
        assert r["subject"] == "Alert #" + (s or "")
        assert r["missing_fields"] == brute.missing(o)
        assert "secret" not in r["html"].lower() and "key=" not in r["html"]
        if o.get("Violation Time") is None:
            assert "unknown" in r["html"]
    again = notifier.notify_alerts(spark, odd_dir, work_dir=work)
    assert again.count() == len(expect) and not delivered


def test_alert_flow_summary(spark, sf001, work_dir):
    out = {r["sink"]: r["rows"] for r in flow.alert_flow(spark, sf001, work_dir=f"{work_dir}/flow").collect()}
    routes = Counter(t for (_, _, t, _, _, _) in brute.route(sf001))
    assert out["storage_info"] == routes["storage_info"] == out["archive"]
    assert out["alert_info"] == routes["alert_info"] == out["outbox"]


def test_alert_counts_stream(spark, odd_dir, work_dir):
    out = {r["drone_id"]: r["alerts"] for r in monitors.alert_counts_by_drone_stream(
        spark, odd_dir, work_dir=f"{work_dir}/counts").collect()}
    expect = Counter()
    for r in brute.records(odd_dir):
        o = brute.obj(r["value"])
        if brute.is_alert(o):
            d = o.get("DroneID")
            expect[d if isinstance(d, str) else None] += 1
    assert out == dict(expect)


def test_windowed_stream_counts(spark, sf001, work_dir):
    out = monitors.drone_traffic_windowed_stream(spark, sf001, work_dir=f"{work_dir}/windows").collect()
    assert out and all((r["window_end"] - r["window_start"]).total_seconds() == 60 for r in out)
    per = Counter()
    for r in brute.records(sf001):
        ts = r["timestamp"].replace(second=0, microsecond=0)
        per[(ts, r["key"])] += 1
    for r in out:
        assert r["records"] == per[(r["window_start"], r["key"])]


def test_backfill_notifications(spark, odd_dir, work_dir):
    out = archive.backfill_notifications_from_archive(spark, odd_dir, outbox_path=f"{work_dir}/backfill").collect()
    expect = brute.backfill_keys(odd_dir)
    assert sorted(r["summons_number"] for r in out) == sorted(expect)
    for r in out:
        subject, miss, _ = expect[r["summons_number"]]
        assert r["subject"] == subject and r["missing_fields"] == miss


def test_backfill_twice_adds_nothing(spark, odd_dir, work_dir):
    first, second = (sorted(r["summons_number"] for r in archive.backfill_notifications_from_archive(
        spark, odd_dir, outbox_path=f"{work_dir}/backfill-twice").collect()) for _ in range(2))
    assert first and first == second


def test_upsert_archive(spark, odd_dir, work_dir):
    out = archive.upsert_archive_into_ticket_table(spark, odd_dir, table_path=f"{work_dir}/merged")
    assert_same(rows_of(out), brute.upsert_archive(odd_dir), "upsert")


def test_merge_rewrites_only_the_parts_it_changes(spark, work_dir):
    # Made-up archive lines: (file, line number, summons number, drone).
    def lines(*rows):
        return spark.createDataFrame([(f, n, json.dumps({"Summons Number": s, "DroneID": d})) for f, n, s, d in rows],
                                     "file_path string, line_no long, value string")

    path = f"{work_dir}/merged-parts"
    first = [("a", 1, 5, "D1"), ("a", 2, 250_000, "D1"), ("a", 3, 6, "D2")]
    second = [("b", 1, 250_001, "D3"), ("b", 2, 250_000, "D4"), ("a", 1, 250_001, "D9")]
    assert archive.merge_latest(spark, path, lines()).count() == 0
    archive.merge_latest(spark, path, lines(*first))
    before = newest_parts(spark, path, "part")
    merged = archive.merge_latest(spark, path, lines(*second))
    assert sorted((r.summons_number, r.drone_id, r.source_file) for r in merged.collect()) == [
        (5, "D1", "a"), (6, "D2", "a"), (250_000, "D4", "b"), (250_001, "D3", "b")]
    after = newest_parts(spark, path, "part")
    assert before.keys() == after.keys() == {0, 2} and before[0] == after[0] and before[2] != after[2]
    again = archive.merge_latest(spark, path, lines(*first))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_recompact_archive(spark, odd_dir, work_dir):
    path = f"{work_dir}/compacted"
    out = archive.recompact_archive_files(spark, odd_dir, max_records=250, out_path=path)
    lines = [r["value"] for r in brute.load(odd_dir, "archive_lines") if r["value"] != ""]
    assert Counter(r[0] for r in out.collect()) == Counter(lines)
    counts = sorted(sum(1 for _ in open(p, encoding="utf-8")) for p in glob.glob(f"{path}/part-*"))
    assert max(counts) <= 250 and sum(1 for c in counts if c < 250) <= math.ceil(len(lines) / 250)


def test_text_lines_numbers_lines(spark, work_dir):
    # Made-up archive file contents, including an empty line and a cut-off one.
    path = f"{work_dir}/lines"
    os.makedirs(path)
    with open(f"{path}/a.txt", "w", encoding="utf-8") as fh:
        fh.write('{"Alert":1}\n\n{"Alert":0}\n{"Al')
    got = sorted((r["line_no"], r["value"]) for r in files.text_lines(spark, path).collect())
    assert got == [(1, '{"Alert":1}'), (2, ""), (3, '{"Alert":0}'), (4, '{"Al')]


def test_render_notifications_escapes(spark, sf001):
    out = tickets.render_notifications(spark, sf001).collect()
    alerts = [t for t in brute.load(sf001, "tickets") if t["alert"] == 1]
    assert len(out) == len(alerts)
    by_id = {t["row_id"]: t for t in alerts}
    for r in out:
        t = by_id[r["row_id"]]
        assert r["subject"] == f"Alert #{t['summons_number']}"
        html = r["html"]
        esc = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
        def e(v):
            return "".join(esc.get(ch, ch) for ch in str(v))
        parts = ["by " + e(t["drone_id"] or ""), "code: " + e(t["violation_code"] or ""),
                 "time: " + (e(brute.display_time(t["violation_time"])) if t["violation_time"] else "unknown"),
                 "src='" + e(t["image_id"])]
        pos = [html.find(p) for p in parts]
        assert all(p >= 0 for p in pos) and pos == sorted(pos)


def test_map_links(spark, sf001):
    out = tickets.build_map_links(spark, sf001, base="https://maps.example.org/m").collect()
    t = {r["row_id"]: r for r in brute.load(sf001, "tickets")}
    for r in out:
        lat, lon = t[r["row_id"]]["latitude"], t[r["row_id"]]["longitude"]
        url = r["map_url"]
        assert url.startswith("https://maps.example.org/m?center=")
        center = url.split("?center=")[1].split("&")[0]
        assert tuple(map(float, center.split(","))) == (lat, lon)
        assert "markers=size:mid%7Ccolor:0xff0000%7Clabel:%7C" in url and url.endswith(center)


def _neighbour_rows():
    import random
    rnd = random.Random(4)
    rows = []
    for g in ["a", "b", None]:
        for i in range(60):
            rows.append((g, rnd.randrange(0, 500), rnd.randrange(0, 10_000)))
    return rows


def test_with_previous_across_range_partitions(spark):
    from parkwing.operators.ordering import with_previous
    rows = _neighbour_rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    out = with_previous(df, ["g"], "o", name="p", partitions=7).collect()
    expect = Counter()
    for g in ["a", "b", None]:
        os_ = sorted(o for gg, o, _ in rows if gg == g)
        for prev, cur in zip([None] + os_[:-1], os_):
            expect[(g, cur, prev)] += 1
    assert Counter((r["g"], r["o"], r["p"]) for r in out) == expect


def test_with_prior_max_across_range_partitions(spark):
    from parkwing.operators.ordering import with_prior_max
    rows = [(g, i, v) for i, (g, _, v) in enumerate(_neighbour_rows())]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    out = with_prior_max(df, ["g"], "o", "v", name="m", partitions=5).collect()
    expect = {}
    for g in ["a", "b", None]:
        best = None
        for gg, o, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            expect[o] = best
            best = v if best is None else max(best, v)
    assert {r["o"]: r["m"] for r in out} == expect


def test_stream_table_reads_folder_tables(spark, sf001, work_dir):
    from parkwing import schema as S
    from parkwing.sources.tables import stream_table
    from parkwing.streaming.common import run
    folder = f"{work_dir}/tables"
    spark.read.parquet(f"{sf001}/drone_messages.parquet").repartition(3).write.parquet(
        f"{folder}/drone_messages.parquet")
    for d, tag in ((sf001, "file"), (folder, "folder")):
        out = f"{work_dir}/streamed-{tag}"
        q = (stream_table(spark, d, "drone_messages", S.message_schema()).writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/_ck").trigger(availableNow=True).start(f"{out}/data"))
        run(q)
        assert spark.read.parquet(f"{out}/data").count() == len(brute.load(sf001, "drone_messages"))


def test_prepare_from_csv_binds_by_header(spark, odd_dir, work_dir):
    # The raw table written as CSV with columns reversed, wire names for some, and an extra column.
    src = raw.raw(spark, odd_dir)
    renamed = {c: S.RAW_WIRE_NAME.get(c, c) for c in src.columns}
    shuffled = src.select(F.lit("x").alias("Unrelated"),
                          *[F.col(c).alias(renamed[c]) for c in reversed(src.columns)])
    files.csv_write(shuffled, f"{work_dir}/raw-csv")
    from_csv = raw.prepare_from_csv(spark, f"{work_dir}/raw-csv", f"{work_dir}/prep-csv", seed=5, n=300)
    direct = raw.prepare(src, 5, 300)
    assert_same(rows_of(from_csv), rows_of(direct), "prepare from csv")


def test_archiver_files_read_back(spark, odd_dir, work_dir):
    work = f"{work_dir}/archive-readback-files"
    archiver.archive_storage_messages(spark, odd_dir, max_records=400, work_dir=work)
    back = archive.read_archive_files(spark, f"{work}/archive")
    values = Counter(stored_values(odd_dir))
    assert back.count() == sum(values.values())
    texts = Counter(r["summons_number"] for r in back.collect())
    expect = Counter(brute.text((brute.obj(v) or {}).get("Summons Number")) for v in values.elements())
    from tests.compare import norm
    assert Counter({norm(k): c for k, c in texts.items()}) == Counter({norm(k): c for k, c in expect.items()})


def test_seeded_draws_survive_repartitioning(spark, sf001):
    t = tickets.tickets(spark, sf001).select("row_id")
    def draws(df):
        df = R.bernoulli_flag(df, "row_id", 11, 0.3, "flag")
        df = R.assign_category(df, "drone_id", R.DEFAULT_DRONES, "row_id", 11)
        df = R.uniform_coordinates(df, "row_id", 11)
        return sorted(map(tuple, df.collect()))
    assert draws(t) == draws(t.repartition(7, "row_id")) == draws(t.orderBy(F.desc("row_id")).coalesce(1))


def test_prepare_survives_repartitioning(spark, odd_dir):
    src = raw.raw(spark, odd_dir)
    a = raw.prepare(src, 21, 250)
    b = raw.prepare(src.repartition(5), 21, 250)
    assert_same(rows_of(a), rows_of(b), "prepare under repartitioning")


def test_publish_keyed_by_drone(spark, sf001):
    out = publish.publish_drone_feeds(spark, sf001, key_column="drone_id").collect()
    assert out and all(r["key"] == json.loads(r["value"])["DroneID"] for r in out)


def test_group_order_statistic_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    group = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
    rows = st.lists(st.tuples(group, st.integers(min_value=0, max_value=20)), min_size=1, max_size=120)

    @settings(max_examples=5, deadline=None)
    @given(rows, st.sampled_from([0.0, 0.5, 0.9, 1.0]))
    def check(data, q):
        df = spark.createDataFrame([(g, float(v), i) for i, (g, v) in enumerate(data)], "g string, v double, t int")
        out = group_order_statistic(df, ["g"], "v", ["t"],
                                    lambda n: F.least(F.floor(n * q), n - 1).cast("bigint"), "m", partitions=3)
        got = {r["g"]: r["m"] for r in out.collect()}
        want = {}
        for g in {g for g, _ in data}:
            vs = sorted(float(v) for gg, v in data if gg == g)
            want[g] = vs[min(int(len(vs) * q), len(vs) - 1)]
        assert got == want
    check()


def test_text_lines_numbers_split_files(spark, work_dir):
    # A made-up archive file large enough to be split into many read tasks.
    path = f"{work_dir}/split-lines"
    os.makedirs(path)
    lines = [("" if i % 97 == 0 else '{"_c0":%d,"Note":"%s"}' % (i, "x" * (i % 37))) for i in range(3000)]
    with open(f"{path}/big.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = files.text_lines(spark, path)
        rows = sorted((r["line_no"], r["value"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [(i + 1, v) for i, v in enumerate(lines)]


def test_load_raw_csv_matches_table(spark, odd_dir, work_dir):
    src = raw.raw(spark, odd_dir)
    wire = src.select(*[F.col(c).alias(S.RAW_WIRE_NAME.get(c, c)) for c in reversed(src.columns)])
    files.csv_write(wire, f"{work_dir}/raw-wire-csv")
    from_csv = raw.load_raw_csv(spark, f"{work_dir}/raw-wire-csv")
    direct = raw.load_violations(src)
    assert_same(rows_of(from_csv), rows_of(direct), "typed raw from csv")
