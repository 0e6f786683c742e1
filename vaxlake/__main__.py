"""Command line: run one query over a folder of raw sheets.

    python -m vaxlake symptom_frequency /data/immunization --out /data/reports/sf
    python -m vaxlake --list

Without ``--out`` the first rows are printed. Spark settings come from the
usual places (``spark-submit --conf``, ``spark-defaults.conf``); ``--master``
sets the master for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vaxlake.plans import (
    catalog,
    coldchain,
    coverage,
    integrity,
    load,
    logistics,
    models,
    release,
    safety,
    staffing,
    suites,
    supply,
)
from vaxlake.streaming import doses as streaming

MODULES = (staffing, logistics, coverage, safety, coldchain, integrity, load, catalog, models, release, suites,
           supply, streaming)


def find_query(name: str):
    """The public query function ``name`` of the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and _takes_source(fn):
            return fn
    raise SystemExit(f"unknown query {name!r}; see --list")


def _takes_source(fn) -> bool:
    """True for functions of (spark, source) whose other parameters have defaults."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    return ([p.name for p in params[:2]] == ["spark", "source"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def query_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and inspect.isfunction(fn)
                    and fn.__module__ == module.__name__ and _takes_source(fn)):
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaxlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("source", nargs="?", help="folder with one <sheet>.parquet per sheet")
    parser.add_argument("--out", help="write the result here as parquet (must not exist)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if not args.source:
        parser.error("source folder is required")
    from vaxlake.session import build_session

    spark = build_session(args.master)
    result = find_query(args.query)(spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
