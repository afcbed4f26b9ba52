"""Run one job over a folder of tables: ``python -m parlour JOB TABLES [OUT]``.

JOB is a job name from ``parlour.plans`` (for example
``revenue_by_branch_category``, ``booking_intake`` or ``nightly_refresh``).
The result is written as Parquet to OUT when given, else shown. On a
cluster, submit this file with spark-submit and the package on the Python
path; the session's ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse

from parlour.plans import changes, documents, listings, records, refresh, reports
from parlour.session import build_session

MODULES = (reports, listings, changes, documents, records, refresh)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="parlour", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--cluster", action="store_true", help="use the cluster settings")
    args = parser.parse_args()
    spark = build_session(cluster=args.cluster)
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
