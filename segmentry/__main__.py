"""Run one named job from the command line.

    python -m segmentry JOB ROOT [--out DIR] [--show N] [--master URL]

ROOT is the folder holding the datasets (``<name>.parquet`` each). With
``--out`` jobs that have a save step write there; ``--show`` prints the
first rows, otherwise the result is written as Parquet under
``DIR/<JOB>.result``.
"""

from __future__ import annotations

import argparse
import os

from segmentry.jobs import JOBS
from segmentry.session import OUTPUT_DIR_CONF, build_session


def main(argv: list[str] | None = None, stop: bool = True) -> None:
    parser = argparse.ArgumentParser(prog="segmentry")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    conf = {OUTPUT_DIR_CONF: args.out} if args.out else {}
    spark = build_session(args.master, **conf)
    result = JOBS[args.job](spark, args.root)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("overwrite").parquet(os.path.join(args.out, f"{args.job}.result"))
    if stop:
        spark.stop()


if __name__ == "__main__":
    main()
