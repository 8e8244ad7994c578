"""Run one job from the command line (also under spark-submit).

    python -m linkfunnel region_rollup_range /data/campaign date_from=2024-12-03 date_to=2024-12-18
    spark-submit --py-files linkfunnel.zip linkfunnel/__main__.py click_upsert /data/campaign

Jobs are the ``(spark, folder)`` functions of ``linkfunnel.plans``; ``key=value`` arguments
become keyword parameters (integers are converted). Without ``--write`` the result is shown.
"""

from __future__ import annotations

import argparse
import inspect

from linkfunnel.plans import admin, audits, campaign_jobs, campaign_run, clicks, reports
from linkfunnel.session import build_session

MODULES = (reports, campaign_jobs, campaign_run, clicks, admin, audits)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="linkfunnel", description="Run a campaign funnel job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder with <table>.parquet per campaign table")
    parser.add_argument("params", nargs="*", help="key=value job parameters")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --write")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session()
    df = known[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
