"""Typed parsing, lookup changes, history, notices and ticks against plain-Python rules."""

import os

import pandas as pd
import pytest

import brute
from veilstream.plans import lookups as LK

FOLDERS = ["odd", "sf001"]


def _valid(versions):
    return sorted((w, sid) for sid, (w, ok, _, _) in versions.items() if ok)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_and_history(spark, request, folder):
    d = request.getfixturevalue(folder)
    versions = brute.lookup_versions(d)
    order = [sid for _, sid in _valid(versions)]
    exp = set()
    for a, b in zip(order, order[1:]):
        ua, ub = versions[a][2], versions[b][2]
        for u in set(ua) | set(ub):
            if u not in ua:
                exp.add((a, b, u, "added"))
            elif u not in ub:
                exp.add((a, b, u, "removed"))
            elif ua[u] != ub[u]:
                exp.add((a, b, u, "changed"))
    got = {tuple(r) for r in LK.snapshot_changes(spark, d).select("from_snapshot", "to_snapshot", "user_id", "change").collect()}
    assert got == exp
    hist = set()
    runs = {}
    for i, sid in enumerate(order):
        w = versions[sid][0]
        users = versions[sid][2]
        for u in list(runs):
            if u not in users or users[u] != runs[u][0]:
                hist.add((u, *runs[u][0], runs[u][1], w))
                del runs[u]
        for u, names in users.items():
            if u not in runs:
                runs[u] = (names, w)
    for u, (names, start) in runs.items():
        hist.add((u, *names, start, None))
    got = {(r.user_id, r.first_name, r.last_name, brute.micros(r.valid_from),
            brute.micros(r.valid_to) if r.valid_to else None) for r in LK.user_lookup_history_scd2(spark, d).collect()}
    assert got == hist


@pytest.mark.parametrize("folder", FOLDERS)
def test_notices_and_ticks(spark, request, folder):
    d = request.getfixturevalue(folder)
    versions = brute.lookup_versions(d)
    notices = pd.read_parquet(os.path.join(d, "file_notices.parquet")).groupby("notice_id").received_ts.min()
    rows = sorted((brute.micros(t), n) for n, t in notices.items())
    exp, prev = {}, None
    for t, n in rows:
        sid = brute.latest_valid_at(versions, t, False)
        exp[n] = (sid, sid is not None and sid != prev)
        prev = sid if sid is not None else prev
    got = {r.notice_id: (r.snapshot_id, r.changed) for r in LK.notification_snapshot_versions(spark, d).collect()}
    assert got == exp
    msgs = pd.read_parquet(os.path.join(d, "messages.parquet"))
    lo = brute.micros(msgs.publish_ts.min())
    hi = brute.micros(msgs.publish_ts.max())
    step = 60_000_000
    ticks = LK.tick_snapshot_assignment(spark, d).collect()
    assert len(ticks) == (hi - hi % step - (lo - lo % step)) // step + 1
    for r in ticks[:: max(1, len(ticks) // 500)]:
        assert r.snapshot_id == brute.latest_valid_at(versions, brute.micros(r.tick_ts), False)
