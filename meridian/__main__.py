"""Run one job from the command line.

    python -m meridian kpi_cards /data/shop --param period=30 --param channel=organic --out /shared/out/cards
    spark-submit --master yarn meridian/__main__.py build_session_mart /data/shop --param out_dir=/shared/marts

Without ``--out`` the first rows are shown; with it the result is written by
Spark (Parquet by default, or JSON/CSV with ``--format``); an existing ``--out``
folder is an error unless ``--replace`` is given.  ``--list`` prints
the available jobs.  A build or gate job whose result blocks publication ends with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from meridian.plans import audiences, audit, build, customers, export, extras, files, forecast, gates, history, kpis, lenses, pages, paths, provenance, releases, streams
from meridian.session import build_session, checkpoint_dir

MODULES = (kpis, pages, history, lenses, build, audit, gates, files, export, extras, streams, customers, releases, audiences, paths, forecast, provenance)

# Rows of a gate job's result that block publication.
BLOCKING = {"validate_build": "NOT passed", "gate_rollup": "verdict = 'blocked'"}


def jobs() -> dict:
    """Public job functions of the plan modules, by name: those taking (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    if text.lower() == "none":
        return None
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="meridian", description="Run one growth-analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--shared", help="shared folder for results without a path of their own (default: spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder (see --list)")
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _value(value)
    if "path" in params and isinstance(params["path"], str):
        params["path"] = [tuple(step.split(":", 1)) for step in params["path"].split(",") if step]
    spark = build_session(args.master, shuffle_partitions=None if args.master is None else 8,
                          app_name=f"meridian-{args.job}")
    if args.shared:
        checkpoint_dir(spark, args.shared)
    result = available[args.job](spark, args.data_dir, **params)
    if args.out:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(50, truncate=False)
    return int(args.job in BLOCKING and not result.where(BLOCKING[args.job]).isEmpty())


if __name__ == "__main__":
    sys.exit(main())
