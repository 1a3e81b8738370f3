"""Lookup-file versions, version choice and enrichment against the plain-Python rules."""

import datetime as dt

import pytest

import brute
from veilstream.operators import lookup as L
from veilstream.plans import enrichment as EN
from veilstream.plans import lookups as LK
from veilstream.sources import lookup_file as LF

FOLDERS = ["odd", "sf001"]


def _us(ts):
    return brute.micros(ts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_report(spark, request, folder):
    d = request.getfixturevalue(folder)
    exp = brute.lookup_versions(d)
    got = {r.snapshot_id: r for r in LK.lookup_file_quality_report(spark, d).collect()}
    assert set(got) == set(exp)
    for sid, (_, valid, _, stats) in exp.items():
        r = got[sid]
        assert r.valid == valid
        assert {k: r[k] for k in stats} == stats


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_keep_last_line_per_user(spark, request, folder):
    d = request.getfixturevalue(folder)
    exp = {(sid, u): names for sid, (_, ok, users, _) in brute.lookup_versions(d).items() if ok for u, names in users.items()}
    got = {(r.snapshot_id, r.user_id): (r.first_name, r.last_name) for r in LK.load_user_lookup_versions(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_enrichment(spark, request, folder):
    d = request.getfixturevalue(folder)
    users = brute.lookup_versions(d)[6][2]
    exp = {m["msg_id"]: brute.enrich(m, users) for m in brute.valid_user_messages(d)}
    got = {r.msg_id: dict(matched=r.matched, first_name=r.first_name, last_name=r.last_name, user_name=r.user_name)
           for r in EN.enrich_file_batch(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_periodic_and_windowed_choice(spark, request, folder):
    d = request.getfixturevalue(folder)
    versions = brute.lookup_versions(d)
    msgs = {m["msg_id"]: m for m in brute.valid_user_messages(d)}
    for r in EN.enrich_periodic_batch(spark, d).collect():
        m = msgs[r.msg_id]
        bucket = m["received_us"] - m["received_us"] % 60_000_000
        sid = brute.latest_valid_at(versions, bucket)
        assert r.snapshot_id == sid
        assert r.matched == (m["user_id"] in versions[sid][2])
    for r in EN.enrich_windowed_batch(spark, d).collect():
        m = msgs[r.msg_id]
        tick = m["publish_us"] - m["publish_us"] % 60_000_000
        assert r.snapshot_id == brute.latest_valid_at(versions, tick)
        assert _us(r.window_start) == m["publish_us"] - m["publish_us"] % 20_000_000


@pytest.mark.parametrize("folder", FOLDERS)
def test_on_change_choice(spark, request, folder):
    import os
    import pandas as pd
    d = request.getfixturevalue(folder)
    versions = brute.lookup_versions(d)
    notices = pd.read_parquet(os.path.join(d, "file_notices.parquet")).groupby("notice_id").received_ts.min()
    loads = sorted((_us(t), brute.latest_valid_at(versions, _us(t), False)) for t in notices)
    loads = [(t, s) for t, s in loads if s is not None]
    msgs = {m["msg_id"]: m for m in brute.valid_user_messages(d)}
    for r in EN.enrich_on_change_batch(spark, d).collect():
        m = msgs[r.msg_id]
        before = [s for t, s in loads if t <= m["publish_us"]]
        assert r.snapshot_id == (before[-1] if before else loads[0][1])


def test_removed_user_misses_and_changes_are_listed(spark):
    t1, t2, t3 = (dt.datetime(2024, 3, d, 6) for d in (2, 7, 12))
    lines = spark.createDataFrame([
        (1, t1, 1, '{"user_id": "a", "first_name": "Ann", "last_name": "X"}'),
        (1, t1, 2, '{"user_id": "b", "first_name": "Bob", "last_name": "Y"}'),
        (1, t1, 3, '{"user_id": "b", "first_name": "Bobby", "last_name": "Y"}'),
        (2, t2, 1, '{"user_id": "a", "first_name": "Ann", "last_name": "X"}'),
        (2, t2, 2, '{"user_id": "c", "first_name": null}'),
        (2, t2, 3, '{"user_id": "c"'),
        (3, t3, 1, '{"user_id": "a", "first_name": "Anne", "last_name": "X"}'),
        (3, t3, 2, '   '),
        (3, t3, 3, '{"user_id": 5, "first_name": "Num"}'),
    ], "snapshot_id long, written_ts timestamp, line_no long, line string")
    report = {r.snapshot_id: r.valid for r in LF.quality_report(lines).collect()}
    assert report == {1: True, 2: False, 3: True}
    rec = {(r.snapshot_id, r.user_id): r.first_name for r in LF.lookup_records(lines).collect()}
    assert rec == {(1, "a"): "Ann", (1, "b"): "Bobby", (3, "a"): "Anne", (3, "5"): "Num"}
    changes = {(r.from_snapshot, r.to_snapshot, r.user_id, r.change)
               for r in L.snapshot_changes(LF.lookup_records(lines), LF.valid_versions(lines)).collect()}
    assert changes == {(1, 3, "a", "changed"), (1, 3, "b", "removed"), (1, 3, "5", "added")}
    hist = {(r.user_id, r.first_name, r.valid_to is None) for r in L.lookup_history(LF.lookup_records(lines), LF.valid_versions(lines)).collect()}
    assert hist == {("a", "Ann", False), ("a", "Anne", True), ("b", "Bobby", False), ("5", "Num", True)}


def test_history_rerun_changes_nothing(spark, sf001, tmp_path):
    first = LK.user_lookup_history_scd2(spark, sf001, history_dir=str(tmp_path / "h"))
    second = LK.user_lookup_history_scd2(spark, sf001, history_dir=str(tmp_path / "h"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_upsert_rerun_is_unchanged(spark, sf001):
    from veilstream.operators.lookup import latest_profiles, merge_profiles
    merged = LK.upsert_user_profiles_from_snapshot(spark, sf001)
    ln = LK.lines(spark, sf001)
    latest_id = LF.valid_versions(ln).orderBy("written_ts", ascending=False).first().snapshot_id
    source = LF.lookup_records(ln).filter(f"snapshot_id = {latest_id}")
    again = merge_profiles(latest_profiles(merged.drop("action")), source)
    assert {r.action for r in again.collect()} == {"unchanged"}


def test_invalid_or_absent_version_fails_at_start(spark, sf001):
    with pytest.raises(ValueError, match="invalid"):
        LK.lookup_version(spark, sf001, 4)
    with pytest.raises(ValueError, match="does not exist"):
        LK.lookup_version(spark, sf001, 99)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookup_coverage_by_version(spark, request, folder):
    d = request.getfixturevalue(folder)
    versions = brute.lookup_versions(d)
    msgs = brute.valid_user_messages(d)
    per_user = {}
    for m in msgs:
        per_user[m["user_id"]] = per_user.get(m["user_id"], 0) + 1
    got = {r.snapshot_id: r for r in EN.lookup_coverage_by_version(spark, d).collect()}
    assert set(got) == {s for s, v in versions.items() if v[1]}
    for sid, r in got.items():
        users = versions[sid][2]
        assert r.known_users == sum(1 for u in per_user if u in users)
        assert r.known_messages == sum(n for u, n in per_user.items() if u in users)
        assert (r.message_users, r.messages) == (len(per_user), len(msgs))


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_over_file_enrichment(spark, request, folder):
    import os
    import pandas as pd
    d = request.getfixturevalue(folder)
    versions = brute.lookup_versions(d)
    users6 = versions[6][2]
    msgs = brute.valid_user_messages(d)
    # match rate by event and outcome
    firsts = brute.first_messages(d)
    rejected = sum(1 for r in firsts.itertuples() if r.subscription == "sub-user-events") - len(msgs)
    exp = {}
    for m in msgs:
        k = (m["event"], "matched" if m["user_id"] in users6 else "unknown")
        exp[k] = exp.get(k, 0) + 1
    if rejected:
        exp[(None, "rejected")] = rejected
    got = {(r.event, r.outcome): r.messages for r in EN.enrichment_match_rate_by_event(spark, d).collect()}
    assert got == exp
    # unknown users
    unk = {}
    for m in msgs:
        if m["user_id"] not in users6:
            n, lo, hi = unk.get(m["user_id"], (0, m["publish_us"], m["publish_us"]))
            unk[m["user_id"]] = (n + 1, min(lo, m["publish_us"]), max(hi, m["publish_us"]))
    got = {r.user_id: (r.messages, _us(r.first_ts), _us(r.last_ts)) for r in EN.unknown_user_report(spark, d).collect()}
    assert got == unk
    # versions used by the change-driven job, and messages held before the first load
    notices = pd.read_parquet(os.path.join(d, "file_notices.parquet")).groupby("notice_id").received_ts.min()
    loads = sorted((_us(t), brute.latest_valid_at(versions, _us(t), False)) for t in notices)
    loads = [(t, s) for t, s in loads if s is not None]
    usage = {}
    for m in msgs:
        before = [s for t, s in loads if t <= m["publish_us"]]
        sid = before[-1] if before else loads[0][1]
        n, k = usage.get(sid, (0, 0))
        usage[sid] = (n + 1, k + (m["user_id"] in versions[sid][2]))
    got = {r.snapshot_id: (r.messages, r.matched) for r in EN.snapshot_usage_on_change(spark, d).collect()}
    assert got == usage
    held = {m["msg_id"] for m in msgs if m["publish_us"] < loads[0][0]}
    got = EN.hold_until_snapshot(spark, d).collect()
    assert {r.msg_id for r in got} == held and all(r.snapshot_id == loads[0][1] for r in got)
