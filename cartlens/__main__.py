"""Command line: ``python -m cartlens JOB TABLE_FOLDER [--out FOLDER] [--param name=value ...]``.

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. Parameters are passed to the job as keyword arguments (numbers are
converted).
"""

from __future__ import annotations

import argparse

from cartlens.jobs import JOBS, run
from cartlens.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cartlens", description="Run a cartlens job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("table_folder", help="folder holding <table>.parquet for the shop's tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    df = run(spark, args.job, args.table_folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
