"""Run one job over a warehouse folder and write its result.

    python -m dayfold fill_calendar /data/warehouse --out /data/out/dense
    python -m dayfold --list

The result is written as Parquet (``--format csv`` for CSV with a header).
Spark settings come from the usual places (spark-submit, spark-defaults);
``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from dayfold.plans import demand, evaluation, features, forecasting, lines, modelling, pooled
from dayfold.plans import revisions, streams, warehouse
from dayfold.session import build_session

MODULES = (lines, demand, features, evaluation, forecasting, modelling, pooled, revisions,
           streams, warehouse)


def jobs() -> dict:
    """Every public job of the plans modules: functions of ``(spark, folder)``
    that return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "folder"] and returns == "DataFrame":
                found[name.removesuffix("_job")] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m dayfold", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder or not args.out:
        parser.error("give a job from --list, a warehouse folder and --out")
    spark = build_session(master=args.master, app_name=f"dayfold-{args.job}")
    result = available[args.job](spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
