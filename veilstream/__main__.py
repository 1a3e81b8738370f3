"""Command line: run one job over a data folder, or the SQL transform job.

    python -m veilstream list
    python -m veilstream run <job> --data <folder> [--out <folder>] [--show N]
    python -m veilstream transform --src <table or path> --dst <table or path> --query "<sql>"

``run`` writes the job's result as Parquet to ``--out`` (or prints ``--show`` rows). ``transform``
exposes the source as view ``source``, registers ``encrypt`` (FF3-1 over names, padded to six
characters) and appends the query result to the destination.
"""

from __future__ import annotations

import argparse
import sys

from veilstream.plans import analytics, enrichment, inference, lookups, messages, names, privacy, sql_jobs, streams

MODULES = (messages, lookups, enrichment, streams, privacy, names, inference, analytics, sql_jobs)


def jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, data_dir)``."""
    import inspect

    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = "DataFrame" in str(sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and fn.__doc__ and returns_frame:
                out[name] = fn
    return out


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="veilstream")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("--data", required=True)
    r.add_argument("--out")
    r.add_argument("--show", type=int, default=20)
    r.add_argument("--master")
    t = sub.add_parser("transform")
    t.add_argument("--src", required=True)
    t.add_argument("--dst", required=True)
    t.add_argument("--query", required=True)
    t.add_argument("--key-hex", default=privacy.SAMPLE_FPE_KEY)
    t.add_argument("--tweak-hex", default=privacy.SAMPLE_FPE_TWEAK)
    t.add_argument("--master")
    a = p.parse_args(argv)
    if a.cmd == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {fn.__doc__.strip().splitlines()[0]}")
        return 0
    from veilstream.session import build_session

    spark = build_session(a.master)
    if a.cmd == "run":
        fn = jobs().get(a.job)
        if fn is None:
            print(f"unknown job {a.job!r}; see `python -m veilstream list`", file=sys.stderr)
            return 2
        df = fn(spark, a.data)
        if a.out:
            df.write.mode("errorifexists").parquet(a.out)
        else:
            df.show(a.show, truncate=False)
        return 0
    from veilstream.functions import ff3

    key = ff3.FpeKey(spark, a.key_hex, a.tweak_hex, ff3.NAME_ALPHABET)
    sql_jobs.sql_transform_job(spark, a.src, a.dst, a.query, key)
    return 0


if __name__ == "__main__":
    sys.exit(main())
