"""Run one job on a folder of tables and write its result.

    python -m logrill JOB TABLE_FOLDER OUTPUT [--format parquet|json|csv] [--master local[8]]

JOB is ``module.function`` inside ``logrill.plans`` (for example
``startup.startup_tumbling_counts_job`` or ``words.word_count_every_row``).
Run without arguments to list the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from logrill.session import build_session

MODULES = ["archive", "exports", "logs", "startup", "streams", "ticks", "words"]


def jobs() -> dict[str, object]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"logrill.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and runnable:
                found[f"{name}.{attr}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logrill", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(available))}")
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
