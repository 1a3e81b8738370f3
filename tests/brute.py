"""Plain-Python versions of the lookup and enrichment rules, for checking the Spark jobs."""

import json
import math
import os

import pandas as pd


def strict_loads(text):
    def no_constants(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=no_constants)


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer() and not math.isinf(v):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def micros(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return int(ts.value // 1000)


def lookup_versions(data_dir):
    """{snapshot_id: (written_us, valid, {user_id: (first, last)}, stats)}"""
    pdf = pd.read_parquet(os.path.join(data_dir, "user_snapshots.parquet"))
    out = {}
    for sid, g in pdf.groupby("snapshot_id"):
        users, lines_per_user = {}, {}
        blank = bad = missing = 0
        for r in g.sort_values("line_no").itertuples():
            if r.line is None or r.line.strip(" \t\n\r\x0b\x0c") == "":
                blank += 1
                continue
            try:
                obj = strict_loads(r.line)
            except Exception:
                obj = None
            if not isinstance(obj, dict):
                bad += 1
                continue
            if obj.get("user_id") is None:
                missing += 1
                continue
            uid = json_text(obj["user_id"])
            users[uid] = (json_text(obj.get("first_name")), json_text(obj.get("last_name")))
            lines_per_user[uid] = lines_per_user.get(uid, 0) + 1
        stats = dict(lines=len(g), blank=blank, bad_json=bad, missing_key=missing, users=len(users),
                     repeated=sum(1 for v in lines_per_user.values() if v > 1))
        out[int(sid)] = (micros(g.written_ts.min()), bad == 0 and missing == 0, users, stats)
    return out


def first_messages(data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "messages.parquet"))
    return pdf.sort_values("received_ts").groupby("msg_id", as_index=False).first()


def valid_user_messages(data_dir):
    out = []
    for r in first_messages(data_dir).itertuples():
        if r.subscription != "sub-user-events":
            continue
        try:
            obj = strict_loads(r.payload)
        except Exception:
            continue
        if not isinstance(obj, dict) or obj.get("user_id") is None:
            continue
        out.append(dict(msg_id=r.msg_id, publish_us=micros(r.publish_ts), received_us=micros(r.received_ts),
                        user_id=json_text(obj["user_id"]), event=json_text(obj.get("event")), payload=r.payload))
    return out


def latest_valid_at(versions, t_us, fallback_first=True):
    valid = sorted((w, sid) for sid, (w, ok, _, _) in versions.items() if ok)
    chosen = None
    for w, sid in valid:
        if w <= t_us:
            chosen = sid
    if chosen is None and fallback_first and valid:
        chosen = valid[0][1]
    return chosen


def enrich(msg, users):
    hit = msg["user_id"] in users
    first, last = users.get(msg["user_id"], (None, None))
    name = f"{first or ''} {last or ''}" if hit else "unknown"
    return dict(matched=hit, first_name=first, last_name=last, user_name=name)
