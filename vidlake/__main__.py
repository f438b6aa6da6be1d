"""Run one job over a feed folder and write its result as Parquet.

    python -m vidlake --list
    python -m vidlake channel_engagement /data/feeds /data/out/channel_engagement
    python -m vidlake best_fields_search /data/feeds /data/out/search --master local[8]

On a cluster, submit it with spark-submit and set ``spark.checkpoint.dir`` to
a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidlake", description="Run a vidlake job over a feed folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder with one <table>.parquet per feed")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder or not args.output:
        parser.error("give a job from --list, a feed folder and an output path")
    if args.master:
        spark = build_session(master=args.master)
    else:
        spark = build_session(master=None, shuffle_partitions=None)
    getattr(jobs, args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
