"""Command line: run the whole payments analysis once.

    python -m paylens --source <folder of input tables> --out <publish folder> [--overwrite]

On a cluster, ship the package and submit this file:

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files paylens.zip \\
        paylens/__main__.py --source <folder> --out <folder>

Prints the audit of the stored method report and the action taken
('published' or 'skipped').
"""

from __future__ import annotations

import argparse

from paylens.plans.run import run_analysis
from paylens.session import build_session


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder holding the input tables as Parquet")
    parser.add_argument("--out", required=True, help="folder receiving tables, CSV folders and the run state")
    parser.add_argument("--overwrite", action="store_true", help="recompute even after a completed run")
    parser.add_argument("--rate", type=float, default=None, help="use this BRL to CLP rate")
    args = parser.parse_args(argv)
    spark = build_session()
    action, audit = run_analysis(spark, args.source, args.out,
                                 "overwrite" if args.overwrite else "skip", rate=args.rate)
    audit.orderBy("rank").show(truncate=False)
    print(action)
    return action


if __name__ == "__main__":
    main()
