"""Straightforward single-process versions of the jobs, used as test oracles.

They read the same Parquet tables with pyarrow and follow each job's
definition literally in plain Python, so they share no code with the Spark
plans under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

NOTIFY_KEYS = ["Latitude", "Longitude", "Violation Time", "Summons Number", "DroneID",
               "Violation Code", "ImageID"]
TEXT17 = [("row_id", "_c0"), ("summons_number", "Summons Number"), ("plate_id", "Plate ID"),
          ("registration_state", "Registration State"), ("plate_type", "Plate Type"),
          ("issue_date", "Issue Date"), ("violation_code", "Violation Code"),
          ("vehicle_body_type", "Vehicle Body Type"), ("vehicle_make", "Vehicle Make"),
          ("vehicle_expiration_date", "Vehicle Expiration Date"), ("violation_time", "Violation Time"),
          ("vehicle_color", "Vehicle Color"), ("vehicle_year", "Vehicle Year"), ("latitude", "Latitude"),
          ("longitude", "Longitude"), ("alert", "Alert"), ("drone_id", "DroneID")]
TYPED = [("row_id", "_c0", "bigint"), ("summons_number", "Summons Number", "bigint"),
         ("plate_id", "Plate ID", "string"), ("registration_state", "Registration State", "string"),
         ("plate_type", "Plate Type", "string"), ("issue_date", "Issue Date", "string"),
         ("violation_code", "Violation Code", "int"), ("vehicle_body_type", "Vehicle Body Type", "string"),
         ("vehicle_make", "Vehicle Make", "string"),
         ("vehicle_expiration_date", "Vehicle Expiration Date", "int"),
         ("violation_time", "Violation Time", "string"), ("vehicle_color", "Vehicle Color", "string"),
         ("vehicle_year", "Vehicle Year", "double"), ("latitude", "Latitude", "double"),
         ("longitude", "Longitude", "double"), ("alert", "Alert", "int"), ("image_id", "ImageID", "string"),
         ("drone_id", "DroneID", "string")]
REQUIRED = ["row_id", "summons_number", "violation_code", "vehicle_expiration_date", "vehicle_year",
            "latitude", "longitude", "alert"]


def load(d: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def records(d: str) -> list[dict]:
    seen, out = set(), []
    for r in load(d, "drone_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _not_json(name):
    raise ValueError(name)


def obj(v):
    if v is None:
        return None
    try:
        x = json.loads(v, parse_constant=_not_json)
    except Exception:
        return None
    return x if isinstance(x, dict) else None


def is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def is_alert(o) -> bool:
    return o is not None and "Alert" in o and is_num(o["Alert"]) and o["Alert"] == 1


def reason(v):
    o = obj(v)
    if o is None:
        return "malformed"
    if "Alert" not in o:
        return "missing_key"
    return None


def text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if is_num(x):
        return repr(x)
    return json.dumps(x)


def integral(x, bits=64):
    if not is_num(x) or (isinstance(x, float) and not x.is_integer()):
        return None
    i = int(x)
    return i if -(2 ** (bits - 1)) <= i < 2 ** (bits - 1) else None


def typed(x, t):
    if t == "string":
        return x if isinstance(x, str) else None
    if t == "double":
        return float(x) if is_num(x) else None
    return integral(x, 32 if t == "int" else 64)


def display_time(t):
    if t is None:
        return None
    return t[0:2] + ":" + t[2:4] + " " + t[4:5] + "M"


def missing(o, keys=NOTIFY_KEYS):
    return [k for k in keys if o.get(k) is None]


def utc_micros(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


# ---- device topic ------------------------------------------------------

def dead_letter_messages(d):
    return [(r["partition"], r["offset"], r["timestamp"], r["key"], r["value"], reason(r["value"]))
            for r in records(d) if reason(r["value"])]


def route(d):
    out = []
    for r in records(d):
        why = reason(r["value"])
        if why:
            topics = ["dead_letter"]
        elif is_alert(obj(r["value"])):
            topics = ["storage_info", "alert_info"]
        else:
            topics = ["storage_info"]
        for t in topics:
            out.append((r["partition"], r["offset"], t, r["key"], r["value"], why))
    return out


def storage_vs_alert_counts(d):
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for r in records(d):
        why, a = reason(r["value"]), agg[r["key"]]
        if why == "malformed":
            a[2] += 1
        elif why == "missing_key":
            a[3] += 1
        else:
            a[0] += 1
            a[1] += is_alert(obj(r["value"]))
    return [(k, *v) for k, v in agg.items()]


def daily_message_volume(d):
    agg = defaultdict(lambda: [0, 0, 0])
    for r in records(d):
        a = agg[r["timestamp"].date()]
        a[0] += 1
        a[1] += is_alert(obj(r["value"]))
        a[2] += reason(r["value"]) == "malformed"
    return [(k, *v) for k, v in agg.items()]


def drone_traffic_hourly(d):
    agg = defaultdict(lambda: [0, 0])
    for r in records(d):
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        a = agg[(r["key"], h)]
        a[0] += 1
        a[1] += is_alert(obj(r["value"]))
    return [(*k, *v) for k, v in agg.items()]


def alerts_to_send(d):
    out = []
    for r in records(d):
        o = obj(r["value"])
        if not is_alert(o):
            continue
        s = text(o.get("Summons Number"))
        lat, lon = o.get("Latitude"), o.get("Longitude")
        out.append((r["partition"], r["offset"], "Alert #" + (s or ""), text(o.get("DroneID")),
                    text(o.get("Violation Code")), display_time(text(o.get("Violation Time"))),
                    float(lat) if is_num(lat) else None, float(lon) if is_num(lon) else None))
    return out


def alerts_with_missing_fields(d):
    out = []
    for r in records(d):
        o = obj(r["value"])
        if is_alert(o) and missing(o):
            out.append((r["partition"], r["offset"], r["key"], missing(o)))
    return out


def extract_alert_fields(d):
    cols = ["Latitude", "Longitude", "Violation Time", "Summons Number", "DroneID", "Violation Code", "ImageID"]
    out = []
    for r in records(d):
        o = obj(r["value"])
        if o is not None:
            out.append((r["partition"], r["offset"], *[text(o.get(c)) for c in cols], missing(o)))
    return out


def decode_messages_map(d):
    out = []
    for r in records(d):
        o = obj(r["value"])
        fields = None if o is None else {k: text(v) for k, v in o.items()}
        out.append((r["partition"], r["offset"], fields, o is None))
    return out


def decode_messages_typed(d):
    out = []
    for r in records(d):
        o = obj(r["value"])
        if o is None:
            continue
        vals, bad = [], []
        for name, wire, t in TYPED:
            x = o.get(wire)
            v = typed(x, t)
            vals.append(v)
            if x is not None and v is None:
                bad.append(name)
        out.append((r["partition"], r["offset"], *vals, bad))
    return out


def dedupe_drone_messages(d):
    best, copies = {}, Counter()
    for r in records(d):
        o = obj(r["value"])
        if o is None:
            continue
        s = integral(o.get("Summons Number"))
        if s is None or isinstance(o.get("Summons Number"), float):
            continue
        copies[s] += 1
        k = (r["timestamp"], r["partition"], r["offset"])
        if s not in best or k < best[s][0]:
            best[s] = (k, r)
    return [(s, r["partition"], r["offset"], r["timestamp"], r["key"], r["value"], copies[s])
            for s, (_, r) in best.items()]


def message_key_profile(d):
    agg = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in records(d):
        o = obj(r["value"])
        if o is None:
            continue
        for k, v in o.items():
            a = agg[k]
            a[0] += 1
            if v is None:
                a[1] += 1
            elif isinstance(v, str):
                a[2] += 1
            elif isinstance(v, bool):
                a[4] += 1
            elif is_num(v):
                a[3] += 1
            else:
                a[5] += 1
    return [(k, *v) for k, v in agg.items()]


def offset_gap_report(d):
    rows = load(d, "drone_messages")
    per = defaultdict(Counter)
    for r in rows:
        per[r["partition"]][r["offset"]] += 1
    out = []
    for p, c in per.items():
        offs = sorted(c)
        gaps = [b - a - 1 for a, b in zip(offs, offs[1:])]
        out.append((p, offs[0], offs[-1], len(offs), offs[-1] - offs[0] + 1 - len(offs),
                    sum(v - 1 for v in c.values()), max(gaps) if gaps else 0))
    return out


def duplicate_message_report(d):
    rows = load(d, "drone_messages")
    per_rec = Counter((r["topic"], r["partition"], r["offset"]) for r in rows)
    recs = records(d)
    agg = defaultdict(lambda: {"records": 0, "values": set(), "nulls": 0, "reread": 0})
    for r in recs:
        a = agg[r["key"]]
        a["records"] += 1
        if r["value"] is None:
            a["nulls"] += 1
        else:
            a["values"].add(r["value"])
        a["reread"] += per_rec[(r["topic"], r["partition"], r["offset"])] - 1
    return [(k, a["records"], len(a["values"]), a["records"] - len(a["values"]) - a["nulls"], a["reread"])
            for k, a in agg.items()]


def late_message_report(d, threshold_ms=60_000):
    per = defaultdict(list)
    for r in records(d):
        per[r["partition"]].append(r)
    out = []
    for p, rs in per.items():
        rs.sort(key=lambda r: r["offset"])
        mx = None
        for r in rs:
            if mx is not None:
                lag = utc_micros(mx) - utc_micros(r["timestamp"])
                if lag > threshold_ms * 1000:
                    out.append((p, r["offset"], r["timestamp"], mx, lag // 1000))
            mx = r["timestamp"] if mx is None else max(mx, r["timestamp"])
    return out


def partition_load_report(d):
    per = defaultdict(Counter)
    recs = records(d)
    for r in recs:
        per[r["partition"]][r["key"]] += 1
    total = len(recs)
    out = []
    for p, c in per.items():
        n = sum(c.values())
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[0]
        out.append((p, n, n / total, len([k for k in c if k is not None]), top[0], top[1]))
    return out


def drone_gap_lists(d):
    per = defaultdict(list)
    for r in records(d):
        o = obj(r["value"])
        if o is not None and isinstance(o.get("DroneID"), str):
            per[o["DroneID"]].append(r["timestamp"])
    gaps = {}
    for k, ts in per.items():
        ts.sort()
        gaps[k] = [(utc_micros(b) - utc_micros(a)) / 1000.0 for a, b in zip(ts, ts[1:])]
    return per, gaps


def drone_feed_cadence(d):
    per, gaps = drone_gap_lists(d)
    reg = {r["drone_id"]: r["send_interval_ms"] for r in load(d, "drones")}
    out = []
    for k, ts in per.items():
        g = sorted(gaps[k])
        med = g[(len(g) - 1) // 2] if g else None
        out.append((k, len(ts), min(ts), max(ts), med, reg.get(k)))
    return out


def summons_source_coverage(d):
    def summons(v):
        o = obj(v)
        if o is None:
            return None
        x = o.get("Summons Number")
        return x if isinstance(x, int) and not isinstance(x, bool) else None
    topic = Counter(s for s in (summons(r["value"]) for r in records(d)) if s is not None)
    arch = Counter(s for s in (summons(r["value"]) for r in load(d, "archive_lines")) if s is not None)
    return [(s, topic.get(s, 0), arch.get(s, 0)) for s in set(topic) | set(arch)]


def reconcile_feed_with_archive(d):
    covered = set()
    for r in load(d, "archive_lines"):
        o = obj(r["value"])
        if o is not None and is_num(o.get("Summons Number")):
            covered.add(o["Summons Number"])
    agg = {}
    for r in records(d):
        o = obj(r["value"])
        if o is None or "Alert" not in o:
            continue
        s = o.get("Summons Number")
        if not (isinstance(s, int) and not isinstance(s, bool)):
            continue
        if s in covered:
            continue
        n, first = agg.get(s, (0, r["timestamp"]))
        agg[s] = (n + 1, min(first, r["timestamp"]))
    return [(s, n, f) for s, (n, f) in agg.items()]


def reconcile_tickets_with_feed(d):
    listed = {r["drone_id"] for r in load(d, "drones")}
    seen = set()
    for r in load(d, "drone_messages"):
        o = obj(r["value"])
        if o is not None and is_num(o.get("Summons Number")):
            seen.add(o["Summons Number"])
    return [(t["row_id"], t["summons_number"], t["drone_id"]) for t in load(d, "tickets")
            if t["drone_id"] in listed and all(t[c] is not None for c in REQUIRED)
            and t["summons_number"] not in seen]


# ---- archive ---------------------------------------------------------

def read_archive(d):
    out = []
    for r in load(d, "archive_lines"):
        o = obj(r["value"]) or {}
        out.append((r["file_path"], r["line_no"], *[text(o.get(w)) for _, w in TEXT17]))
    return out


def read_archive_typed(d):
    out = []
    for r in load(d, "archive_lines"):
        o = obj(r["value"])
        p = o is not None
        o = o or {}
        out.append((r["file_path"], r["line_no"], p, *[typed(o.get(w), t) for _, w, t in TYPED]))
    return out


def line_reason(v):
    if v is None or v.strip() == "" or re.fullmatch(r"\s*", v):
        return "empty"
    return "malformed" if obj(v) is None else None


def archive_bad_lines(d):
    return [(r["file_path"], r["line_no"], r["value"], line_reason(r["value"]))
            for r in load(d, "archive_lines") if line_reason(r["value"])]


def archive_file_report(d, max_records=10_000):
    per = defaultdict(dict)
    for r in load(d, "archive_lines"):
        per[r["file_path"]][r["line_no"]] = r["value"]
    out = []
    for f, lines in per.items():
        reasons = {n: line_reason(v) for n, v in lines.items()}
        rep = sum(1 for n, v in lines.items() if n - 1 in lines and lines[n - 1] == v)
        last = max(lines)
        out.append((f, len(lines), sum(1 for x in reasons.values() if x == "empty"),
                    sum(1 for x in reasons.values() if x == "malformed"), rep, len(lines) > max_records,
                    reasons[last] is not None))
    return out


def upsert_archive(d):
    best = {}
    for r in load(d, "archive_lines"):
        o = obj(r["value"])
        if o is None:
            continue
        s = o.get("Summons Number")
        if integral(s) is None:
            continue
        s = integral(s)
        k = (r["file_path"], r["line_no"])
        if s not in best or k > best[s][0]:
            best[s] = (k, o)
    fields = [("_c0", "bigint"), ("DroneID", "string"), ("Alert", "int"), ("Violation Code", "int"),
              ("Violation Time", "string"), ("Issue Date", "string"), ("Plate ID", "string"),
              ("Latitude", "double"), ("Longitude", "double")]
    return [(s, *[typed(o.get(w), t) for w, t in fields], k[0], k[1]) for s, (k, o) in best.items()]


def backfill_keys(d):
    best = {}
    for r in load(d, "archive_lines"):
        o = obj(r["value"])
        if not is_alert(o) or "Summons Number" not in o or o["Summons Number"] is None:
            continue
        s = text(o["Summons Number"])
        k = (r["file_path"], r["line_no"])
        if s not in best or k > best[s][0]:
            best[s] = (k, o)
    return {s: ("Alert #" + s, missing(o), o) for s, (k, o) in best.items()}


# ---- tickets and raw export ------------------------------------------

def tickets_vs_raw_drift(d):
    fields = ["plate_id", "registration_state", "plate_type", "issue_date", "vehicle_body_type",
              "vehicle_make", "violation_time", "vehicle_color"]
    raw = defaultdict(list)
    for r in load(d, "violations_raw"):
        raw[r["summons_number"]].append({c: (None if r[c] == "" else r[c]) for c in fields})
    out = []
    for t in load(d, "tickets"):
        cands = raw.get(str(t["summons_number"]), [])
        if any(all(c[f] == t[f] for f in fields) for c in cands):
            continue
        out.append((t["row_id"], t["summons_number"], "changed" if cands else "absent"))
    return out


def raw_duplicate_summons(d):
    per = defaultdict(list)
    for r in load(d, "violations_raw"):
        per[r["summons_number"]].append(tuple(r.values()))
    return [(s, len(v), len(set(v))) for s, v in per.items() if len(v) >= 2]


def _strip(v):
    return re.sub(r"^\s+|\s+$", "", v)


def _valid_date(t):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t):
        return False
    try:
        dt.date(int(t[6:]), int(t[:2]), int(t[3:5]))
        return True
    except ValueError:
        return False


def raw_quality_report(d):
    rows = load(d, "violations_raw")
    forms = {"summons_number": r"[+-]?[0-9]+", "violation_code": r"[+-]?[0-9]+",
             "vehicle_expiration_date": r"[+-]?[0-9]+", "issuer_precinct": r"[+-]?[0-9]+",
             "vehicle_year": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
             "latitude": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
             "longitude": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
             "violation_time": r"(0[1-9]|1[0-2])[0-5][0-9][AP]"}
    out = []
    for c in rows[0].keys():
        miss = pad = bad = 0
        for r in rows:
            v = r[c]
            if v is None or _strip(v) == "":
                miss += 1
                continue
            t = _strip(v)
            pad += v != t
            if c == "issue_date":
                bad += not _valid_date(t)
            elif c in forms:
                bad += re.fullmatch(forms[c], t) is None
        out.append((c, len(rows), miss, pad, bad))
    return out


def index_rows_dense(d):
    rows = load(d, "violations_raw")
    cols = list(rows[0].keys())
    order = ["summons_number"] + [c for c in cols if c != "summons_number"]

    def key(r):
        return tuple((r[c] is not None, (r[c] or "").encode("utf-8")) for c in order)

    return [(i, *[r[c] for c in cols]) for i, r in enumerate(sorted(rows, key=key))]


def load_raw_violations(d):
    kept = [("summons_number", "bigint"), ("plate_id", "string"), ("registration_state", "string"),
            ("plate_type", "string"), ("issue_date", "string"), ("violation_code", "int"),
            ("vehicle_body_type", "string"), ("vehicle_make", "string"),
            ("vehicle_expiration_date", "int"), ("violation_time", "string"), ("vehicle_color", "string"),
            ("vehicle_year", "double"), ("latitude", "double"), ("longitude", "double")]
    out = []
    dec = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    for r in load(d, "violations_raw"):
        vals, bad = [], []
        for c, t in kept:
            v = r[c]
            if t == "string":
                vals.append(None if v == "" else v)
                continue
            s = None if v is None else v.strip(" ")
            if s is None or s == "":
                vals.append(None)
                continue
            conv = None
            if dec.fullmatch(s):
                if t == "double":
                    conv = float(s)
                else:
                    from decimal import Decimal
                    x = Decimal(s)
                    if x == x.to_integral_value():
                        i = int(x)
                        lim = 2 ** 31 if t == "int" else 2 ** 63
                        conv = i if -lim <= i < lim else None
            vals.append(conv)
            if conv is None:
                bad.append(c)
        out.append((*vals, bad))
    return out


def sqrt_bound(n: int) -> float:
    return 6 * math.sqrt(n)


def drone_flight_sessions(d, gap_minutes=10.0):
    per = defaultdict(list)
    for r in records(d):
        o = obj(r["value"])
        if o is not None and isinstance(o.get("DroneID"), str):
            per[o["DroneID"]].append((r["timestamp"], is_alert(o)))
    out = []
    gap = dt.timedelta(minutes=gap_minutes)
    for k, evs in per.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((k, cur[0][0], cur[-1][0], len(cur), sum(a for _, a in cur)))
                cur = [e]
            else:
                cur.append(e)
        out.append((k, cur[0][0], cur[-1][0], len(cur), sum(a for _, a in cur)))
    return out


def archive_coverage_by_hour(d):
    covered = set()
    for r in load(d, "archive_lines"):
        o = obj(r["value"])
        if o is not None and integral(o.get("Summons Number")) is not None:
            covered.add(integral(o.get("Summons Number")))
    agg = defaultdict(lambda: [0, 0])
    for r in records(d):
        o = obj(r["value"])
        if o is None or "Alert" not in o:
            continue
        s = integral(o.get("Summons Number"))
        if s is None:
            continue
        a = agg[r["timestamp"].replace(minute=0, second=0, microsecond=0)]
        a[0] += 1
        a[1] += s in covered
    return [(h, n, k, k / n) for h, (n, k) in agg.items()]
