"""Delivery lag of alerts against a plain Python version."""

import json
from collections import defaultdict

import pytest

from parkwing.plans.delivery import alert_delivery_lag
from tests import brute


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_alert_delivery_lag(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sent, lags = {}, defaultdict(list)
    for r in brute.load(folder, "alert_outbox"):
        key = (r["topic"], r["partition"], r["offset"])
        if r["batch_at"] is not None:
            sent[key] = min(sent.get(key, r["batch_at"]), r["batch_at"])
    for r in brute.records(folder):
        try:
            o = json.loads(r["value"] or "")
        except ValueError:
            continue
        if isinstance(o, dict) and brute.is_alert(o):
            at = sent.get((r["topic"], r["partition"], r["offset"]))
            drone = o.get("DroneID") if isinstance(o.get("DroneID"), str) else None
            lags[drone].append(None if at is None else (at - r["timestamp"]).total_seconds() * 1000)
    want = {}
    for drone, all_ in lags.items():
        have = sorted(x for x in all_ if x is not None)
        n = len(have)
        picks = [have[-(-n // 2) - 1], have[-(-95 * n // 100) - 1], have[-1]] if n else [None] * 3
        want[drone] = (len(all_), len(all_) - n, *picks)
    got = {r.drone_id: tuple(r)[1:] for r in alert_delivery_lag(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[d] == pytest.approx(want[d]) for d in want)
