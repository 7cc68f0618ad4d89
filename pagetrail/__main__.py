"""Command line: run the jobs with ``spark-submit`` or ``python -m pagetrail``.

  ingest-logs         beacon log text files -> event store (+ rejects)
  ingest-event-lines  flat event-line text files -> event store (+ rejects)
  visitor-report      event store -> page catalogue and numeric archive
  module-report       event store -> blob archive
  query               any table-level run over a folder of tables -> Parquet

Writing jobs need ``--work`` (or the cluster's ``spark.checkpoint.dir``)
on storage every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pagetrail.session import build_session, new_work_dir


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pagetrail", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    a = sub.add_parser("ingest-logs", help="ingest beacon log files")
    a.add_argument("--logs", required=True, nargs="+", help="log files, folders or globs")
    a.add_argument("--store", required=True)
    a.add_argument("--rejects", required=True)
    a.add_argument("--work")
    a.add_argument("--key-buckets", type=int, default=1,
                   help="slices per day when the store is created")

    e = sub.add_parser("ingest-event-lines", help="ingest flat event-line files")
    e.add_argument("--lines", required=True, nargs="+")
    e.add_argument("--store", required=True)
    e.add_argument("--rejects", required=True)
    e.add_argument("--work")

    for job in (a, e):
        job.add_argument("--strict", action="store_true",
                         help="fail before writing if anything is refused")

    for name in ("visitor-report", "module-report"):
        r = sub.add_parser(name)
        r.add_argument("--store", required=True)
        r.add_argument("--apps", required=True, help="Parquet table of applications")
        r.add_argument("--archive", required=True)
        r.add_argument("--work")
        r.add_argument("--first-day")
        r.add_argument("--last-day")
        if name == "visitor-report":
            r.add_argument("--catalog", required=True)

    q = sub.add_parser("query", help="run one table-level query and write it as Parquet")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--name", required=True)
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("pagetrail-" + args.job)
    from pagetrail.plans import ingest, reports, runs, store
    from pagetrail.sources import logs, tables

    def work() -> str:
        return args.work or new_work_dir(spark, args.job)

    if args.job == "ingest-logs":
        if store.store_buckets(spark, args.store) is None and args.key_buckets > 1:
            store.init_store(spark.createDataFrame([], tables.SCHEMAS["page_events"]),
                             args.store, key_buckets=args.key_buckets)
        ingest.ingest_beacon_lines(spark, logs.read_log_lines(spark, args.logs), args.store,
                                   args.rejects, work(), strict=args.strict)
    elif args.job == "ingest-event-lines":
        ingest.ingest_event_lines(spark, logs.read_event_line_files(spark, args.lines),
                                  args.store, args.rejects, work(), strict=args.strict)
    elif args.job in ("visitor-report", "module-report"):
        events = store.read_store(spark, args.store)
        apps = spark.read.schema(tables.SCHEMAS["apps"]).parquet(args.apps)
        if args.job == "visitor-report":
            added = reports.visitor_report(spark, events, apps, args.catalog, args.archive,
                                           work(), first_day=args.first_day,
                                           last_day=args.last_day)
        else:
            added = reports.module_report(spark, events, apps, args.archive, work(),
                                          first_day=args.first_day, last_day=args.last_day)
        print(f"archived {added.count()} new rows")
    elif args.job == "query":
        run = getattr(runs, args.name, None)
        if run is None:
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 2
        run(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
