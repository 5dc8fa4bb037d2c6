"""Run one job from the command line and save or show its result.

    python -m cobble.run <module>:<job> <tables folder> [--out PATH] [--format parquet|csv|json]
                         [--master local[8]] [--show N]

``<module>`` is a module under ``cobble.plans`` or ``cobble.streaming`` (for
example ``listings:listings_category_report`` or
``word_count:log_word_count_stream``). The job reads ``<tables folder>/<table>.parquet``.
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from cobble.session import build_session


def resolve(target: str):
    module, _, name = target.partition(":")
    for package in ("cobble.plans", "cobble.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise SystemExit(f"no job {target!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
