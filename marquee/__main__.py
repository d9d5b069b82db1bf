"""Run one named job over a folder of tables and write its result.

    python -m marquee top_rated_movies /data/tables /data/out/top_rated
    python -m marquee upsert_catalog /data/tables /data/out/catalog --table movies
    python -m marquee --list

Jobs whose work is a side effect (snapshots, loads, streams) write that
output under ``spark.checkpoint.dir`` as well; the result written here is
what they return. Warehouse tables are looked up in the catalogue of a Hive
metastore, so that they last from one run to the next.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import catalog, curation, etl, ingest, loads, metrics, retrieval, streams

JOB_MODULES = [curation, catalog, etl, ingest, loads, metrics, retrieval, streams]


def jobs() -> dict:
    """Every job by name: functions of ``(spark, tables_dir)``, and of a warehouse ``table`` where they load one."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv ...)")
    parser.add_argument("--table", help="name of the warehouse table that a load adds to")
    parser.add_argument("--workdir", help="folder that the daily run keeps between runs")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    takes = inspect.signature(available[args.job]).parameters
    extra = {name: getattr(args, name) for name in ("table", "workdir") if name in takes}
    if None in extra.values():
        parser.error(f"{args.job} needs --{' and --'.join(extra)}")
    from marquee.session import build_session

    lasting = {"spark.sql.catalogImplementation": "hive"} if "table" in extra else {}
    spark = build_session(args.master, app_name=f"marquee-{args.job}", **lasting)
    available[args.job](spark, args.tables_dir, **extra).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
