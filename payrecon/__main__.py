"""Run one job over a folder of tables and print or save its result.

    python -m payrecon JOB TABLES_DIR [--out FOLDER] [--master local[8]]
"""

from __future__ import annotations

import argparse

from payrecon.catalog import JOBS
from payrecon.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="payrecon")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as parquet to this folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
