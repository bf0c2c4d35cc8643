"""Run one job from the command line.

    python -m reelstat top_category_by_rental_hours /data/rental --show 20
    python -m reelstat customer_activity_by_city /data/rental --out /data/reports/activity

``--out`` writes the result as Parquet; otherwise up to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from reelstat.plans import jobs
from reelstat.session import build_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstat", description="Run a rental report or feed job.")
    parser.add_argument("job", choices=available())
    parser.add_argument("root", help="folder holding the tables as <root>/<table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
