"""Command line: run one named report over a cut-off's tables and write it.

    python -m recoverykit REPORT --tables DIR --out DIR [--format parquet|csv]
    python -m recoverykit cutoff --tables DIR --out DIR [--run-date YYYY-MM-DD]
        [--cutoff YYYY-MM-DD] [--since YYYY-MM-DD] [--aged-before YYYY-MM-DD]
"""

from __future__ import annotations

import argparse
import datetime as dt

from recoverykit.plans.cutoff import run_cutoff
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.reports import REPORT_NAMES, report
from recoverykit.session import build_session
from recoverykit.sinks.datasets import write_dataset


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="recoverykit")
    parser.add_argument("report", choices=("cutoff", *REPORT_NAMES))
    parser.add_argument("--tables", required=True, help="folder of the cut-off's source tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    for name in ("cutoff", "since", "aged_before"):
        parser.add_argument(f"--{name.replace('_', '-')}", type=dt.date.fromisoformat,
                            default=getattr(DEFAULT_PARAMS, name), help="of the cut-off job")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.report == "cutoff":
        run = run_cutoff(spark, args.tables, args.out, run_date=args.run_date,
                         params=CutoffParams(args.since, args.cutoff, args.aged_before))
        print(run.folder, ", ".join(run.written))
    else:
        fmt_df = report(args.report)(spark, args.tables)
        if args.format == "csv":
            fmt_df.write.mode("overwrite").option("header", True).csv(args.out)
        else:
            write_dataset(fmt_df, args.out)
        print(args.out)


if __name__ == "__main__":
    main()
