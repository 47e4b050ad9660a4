"""Run one job over a data folder: ``python -m repopulse JOB DATA_DIR``.

``--output PATH`` writes the result as Parquet (replacing PATH); otherwise
the first rows are shown.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from repopulse.plans.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="repopulse", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landing tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder (see --list)")
    spark = SparkSession.builder.appName(f"repopulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
