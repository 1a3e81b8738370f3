"""Name-service enrichment, reply cache and request keys against plain-Python rules."""

import datetime as dt
import json
import os
import urllib.parse

import pandas as pd
import pytest

import brute
from veilstream.plans import enrichment as EN

AS_OF = dt.datetime(2024, 4, 1)
LIVE_AFTER = AS_OF - dt.timedelta(days=1)


def name_messages(d):
    out = []
    for r in brute.first_messages(d).itertuples():
        if r.subscription != "sub-name-events":
            continue
        try:
            obj = brute.strict_loads(r.payload)
        except Exception:
            continue
        if isinstance(obj, dict) and obj.get("first_name") is not None:
            out.append((r.msg_id, brute.json_text(obj["first_name"]), brute.json_text(obj.get("last_name"))))
    return out


def replies(d):
    t = pd.read_parquet(os.path.join(d, "name_service.parquet"))
    return {r.name: (r.status, r.gender, r.probability) for r in t.itertuples()}


def live_cache(d):
    c = pd.read_parquet(os.path.join(d, "reply_cache.parquet"))
    c["ts"] = c.stored_ts.dt.tz_convert("UTC").dt.tz_localize(None) if c.stored_ts.dt.tz is not None else c.stored_ts
    out, seen = {}, {}
    for r in c.sort_values("ts").itertuples():
        seen[r.cache_key] = True
        if r.ts > LIVE_AFTER:
            out[r.cache_key] = (r.reply, r.ts)
    return out, seen


def _nan(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_service_enrichment(spark, request, folder):
    d = request.getfixturevalue(folder)
    rep = replies(d)
    exp = {}
    for mid, first, _last in name_messages(d):
        status, gender, prob = rep.get(first, (None, None, None))
        if status == 200:
            exp[mid] = (status, _nan(gender), _nan(prob))
        else:
            exp[mid] = (status, "unknown", None)
    got = {r.msg_id: (r.status, r.gender, r.probability) for r in EN.enrich_service_batch(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_cached_enrichment_and_cache(spark, request, folder):
    d = request.getfixturevalue(folder)
    rep = replies(d)
    live, seen = live_cache(d)
    msgs = name_messages(d)
    got = {r.msg_id: r for r in EN.enrich_service_cached_batch(spark, d).collect()}
    assert set(got) == {m for m, _, _ in msgs}
    for mid, first, _ in msgs:
        r = got[mid]
        key = "entity_id: " + first
        if key in live:
            reply = json.loads(live[key][0])
            assert (r.from_cache, r.status, r.gender) == (True, None, reply.get("gender"))
        else:
            status = rep.get(first, (None,))[0]
            assert r.from_cache is False and r.status == status
    outcome = {}
    for first in {f for _, f, _ in msgs}:
        key = "entity_id: " + first
        o = "hit" if key in live else ("expired" if key in seen else "absent")
        n = sum(1 for _, f, _ in msgs if f == first)
        a, b = outcome.get(o, (0, 0))
        outcome[o] = (a + 1, b + n)
    assert {r.outcome: (r.names, r.messages) for r in EN.cache_hit_report(spark, d).collect()} == outcome
    refreshed = {r.cache_key: r for r in EN.reply_cache_refresh(spark, d).collect()}
    exp_keys = set(live) | {"entity_id: " + f for _, f, _ in msgs
                            if "entity_id: " + f not in live and rep.get(f, (None,))[0] == 200}
    assert set(refreshed) == exp_keys


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_request_keys(spark, request, folder):
    d = request.getfixturevalue(folder)
    counts = {}
    for _, first, _ in name_messages(d):
        counts[first] = counts.get(first, 0) + 1
    got = {r.first_name: (r.cache_key, r.name_param, r.messages) for r in EN.service_request_keys(spark, d).collect()}
    assert got == {f: ("entity_id: " + f, urllib.parse.quote(f, safe="-_.~"), n) for f, n in counts.items()}
