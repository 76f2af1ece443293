"""Command-line batch jobs: read raw comma-separated inputs, write text reports.

Each job takes its input paths (files or folders of headerless or headed
comma-separated text, read by position with the declared schemas) and an
output folder. For example::

    spark-submit --py-files socialframe.zip socialframe/jobs.py top-pages \\
        --people in/people --accesses in/accesses --out out/top_pages

or ``python -m socialframe <job> --help`` for a local session.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from socialframe.operators.graph import checkpointed
from socialframe.plans import activity, friends, generate, ingest, members, quality, reports
from socialframe.session import build_session
from socialframe.sources import sinks
from socialframe.sources.rawtext import read_feed, read_lines

log = logging.getLogger("socialframe.jobs")

FAIL = "errorifexists"
REPLACE = "overwrite"


def _people(spark, a):
    return read_feed(spark, a.people, "people")


def _friendships(spark, a):
    return read_feed(spark, a.friendships, "friendships")


def _accesses(spark, a):
    return read_feed(spark, a.accesses, "accesses")


def job_people_by_nationality(spark: SparkSession, a) -> None:
    lines = reports.nationality_report_lines(_people(spark, a), a.nationality)
    sinks.write_report(lines, a.out, FAIL)


def job_top_pages(spark: SparkSession, a) -> None:
    people, accesses = _people(spark, a), _accesses(spark, a)
    lines = reports.top_pages_report_lines(people, accesses, a.k)
    sinks.write_report(lines, a.out, FAIL, banner=reports.top_pages_banner(accesses))


def job_people_per_country(spark: SparkSession, a) -> None:
    sinks.write_report(reports.country_report_lines(_people(spark, a)), a.out, FAIL)


def job_friend_counts(spark: SparkSession, a) -> None:
    sinks.write_report(reports.friend_count_report_lines(_people(spark, a), _friendships(spark, a)), a.out, REPLACE)


def job_visit_summary(spark: SparkSession, a) -> None:
    summary = activity.visit_summary(_people(spark, a), _accesses(spark, a), distinct_on=a.distinct_on)
    sinks.write_report(reports.summary_lines(summary), a.out, REPLACE)


def job_visited_pages(spark: SparkSession, a) -> None:
    pages = activity.visited_pages(_people(spark, a), _accesses(spark, a))
    sinks.write_report(reports.visited_pages_lines(pages), a.out, REPLACE)


def job_connected_non_visitors(spark: SparkSession, a) -> None:
    rows = activity.connected_non_visitors(_people(spark, a), _friendships(spark, a), _accesses(spark, a))
    sinks.write_report(reports.id_name_lines(rows), a.out, REPLACE)


def job_inactive_people(spark: SparkSession, a) -> None:
    accesses = _accesses(spark, a)
    missing = accesses.where(F.col("access_time").isNull())
    if a.missing_times:
        sinks.write_parquet(missing, a.missing_times, REPLACE)
    else:
        log.warning("%d accesses have no readable time and are never recent", missing.count())
    rows = activity.inactive_people(_people(spark, a), accesses, a.as_of, a.days)
    sinks.write_report(reports.id_name_lines(rows), a.out, REPLACE)


def job_degree_above(spark: SparkSession, a) -> None:
    edges = _friendships(spark, a)
    rows = friends.degree_above_average(edges) if a.above_average else friends.degree_above(edges, a.threshold)
    sinks.write_report(reports.id_degree_lines(rows), a.out, FAIL)


def job_orphans(spark: SparkSession, a) -> None:
    rows = quality.orphan_references(_people(spark, a), _friendships(spark, a), _accesses(spark, a),
                                     on_orphans=a.on_orphans)
    sinks.write_parquet(rows, a.out, REPLACE)


def job_dedupe_people(spark: SparkSession, a) -> None:
    sinks.write_parquet(members.dedupe_people(_people(spark, a)), a.out, REPLACE)


def job_ingest(spark: SparkSession, a) -> None:
    """Typed tables, rejects and unreadable access times from a landing folder of ``incoming/<feed>/...`` files."""
    # number the raw lines once; every output re-reads the checkpointed copy
    lines = checkpointed(read_lines(spark, a.landing, root=a.landing))
    out = a.out.rstrip("/")
    sinks.write_parquet(ingest.ingest_people_lines(lines), f"{out}/people", a.mode)
    sinks.write_parquet(ingest.ingest_friendship_lines(lines), f"{out}/friendships", a.mode)
    sinks.write_parquet(ingest.ingest_access_lines(lines), f"{out}/accesses", a.mode)
    sinks.write_parquet(ingest.landing_rejects(lines), f"{out}/rejects", a.mode)
    sinks.write_parquet(ingest.bad_access_times(lines), f"{out}/bad_access_times", a.mode)


def job_strip_headers(spark: SparkSession, a) -> None:
    """Each landed file without its header lines, in line order, one folder per file."""
    kept = ingest.strip_header_lines(read_lines(spark, a.landing, root=a.landing))
    (kept.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode(FAIL).partitionBy("file_name").text(a.out))


def job_export(spark: SparkSession, a) -> None:
    generate.write_tables_csv(_people(spark, a), _friendships(spark, a), _accesses(spark, a), a.out,
                              header=a.header, mode=a.mode)


def job_generate(spark: SparkSession, a) -> None:
    countries = spark.read.parquet(a.countries)
    hobbies = spark.read.parquet(a.hobbies)
    sizes = {"people": a.n_people, "friendships": a.n_friendships, "accesses": a.n_accesses}
    generate.generate_dataset(spark, countries, hobbies, sizes, a.seed, a.out).show()


STREAM_VIEWS = {
    "page-counts": ("page_visit_counts", None),
    "hourly-page-visits": ("hourly_page_visits", None),
    "last-seen": ("last_seen", None),
    "daily-active-visitors": ("daily_active_visitors", None),
    "dedupe": (None, "append"),
    "top-pages": ("page_visit_counts", "top"),
}


def job_stream(spark: SparkSession, a) -> None:
    """Keep one view of the access log current: process what has landed and stop
    (``--once``), or run one micro-batch per ``--every``."""
    from socialframe.streaming import access_stream as S
    from socialframe.streaming import tables as T

    stream = S.access_stream(spark, a.source, glob=a.glob, files_per_batch=a.files_per_batch)
    if a.view == "dedupe":
        query, sink, mode = stream, S.clean_log_writer(a.table), "append"
    elif a.view == "top-pages":
        query, sink, mode = (S.page_visit_counts(stream),
                             S.topk_publisher(f"{a.table}/counts", f"{a.table}/top", a.k), "update")
    else:
        query, sink, mode = getattr(S, STREAM_VIEWS[a.view][0])(stream), T.batch_writer(a.table), "update"
    if a.once:
        T.run_available(query, sink, a.checkpoint, output_mode=mode, state_partitions=a.state_partitions)
    else:
        T.start(query, sink, a.checkpoint, output_mode=mode, processing_time=a.every,
                state_partitions=a.state_partitions).awaitTermination()


def job_ingest_stream(spark: SparkSession, a) -> None:
    """Ingest access-feed files as they land under ``--landing``: typed rows and rejects."""
    from socialframe.streaming import landing_stream as L

    out = a.out.rstrip("/")
    L.run_ingest_access_files(spark, a.landing, f"{out}/accesses", f"{out}/rejects", a.checkpoint,
                              files_per_batch=a.files_per_batch)


def job_append_log(spark: SparkSession, a) -> None:
    """Append newly landed access files to the typed access log, each file exactly once."""
    from socialframe.streaming import landing_stream as L

    if a.initial:
        L.init_access_log(read_feed(spark, a.initial, "accesses"), a.log)
    L.append_access_log(spark, a.log, a.landing, f"{a.log.rstrip('/')}_rejects", a.checkpoint,
                        files_per_batch=a.files_per_batch)


def job_inactive_from_stream(spark: SparkSession, a) -> None:
    """Members inactive at ``--as-of`` according to a last-seen table kept by ``stream --view last-seen``."""
    from socialframe.streaming import access_stream as S

    seen = S.read_last_seen(spark, a.table)
    rows = S.inactive_from_last_seen(_people(spark, a), seen, a.as_of, a.days)
    sinks.write_report(reports.id_name_lines(rows), a.out, REPLACE)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="socialframe.jobs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, fn, *inputs):
        s = sub.add_parser(name)
        for i in inputs:
            s.add_argument(f"--{i}", required=True, help=f"{i} input file or folder")
        s.add_argument("--out", required=True, help="output folder")
        s.set_defaults(fn=fn)
        return s

    job("people-by-nationality", job_people_by_nationality, "people").add_argument("--nationality", required=True)
    job("top-pages", job_top_pages, "people", "accesses").add_argument("--k", type=int, default=10)
    job("people-per-country", job_people_per_country, "people")
    job("friend-counts", job_friend_counts, "people", "friendships")
    s = job("visit-summary", job_visit_summary, "people", "accesses")
    s.add_argument("--distinct-on", default="what_page", choices=["what_page", "access_id"])
    job("visited-pages", job_visited_pages, "people", "accesses")
    job("connected-non-visitors", job_connected_non_visitors, "people", "friendships", "accesses")
    s = job("inactive-people", job_inactive_people, "people", "accesses")
    s.add_argument("--as-of", help="yyyy-MM-dd HH:mm:ss, no zone (default: now)")
    s.add_argument("--days", type=int, default=90)
    s.add_argument("--missing-times", help="folder for accesses whose time is missing")
    s = job("degree-above", job_degree_above, "friendships")
    s.add_argument("--threshold", type=int, default=1)
    s.add_argument("--above-average", action="store_true")
    job("orphans", job_orphans, "people", "friendships", "accesses").add_argument(
        "--on-orphans", default="warn", choices=["ignore", "warn", "fail"])
    job("dedupe-people", job_dedupe_people, "people")
    job("ingest", job_ingest, "landing").add_argument("--mode", default=REPLACE, choices=[FAIL, REPLACE])
    job("strip-headers", job_strip_headers, "landing")
    s = job("export", job_export, "people", "friendships", "accesses")
    s.add_argument("--header", action="store_true")
    s.add_argument("--mode", default=FAIL, choices=[FAIL, REPLACE])
    s = job("generate", job_generate, "countries", "hobbies")
    s.add_argument("--n-people", type=int, required=True)
    s.add_argument("--n-friendships", type=int, required=True)
    s.add_argument("--n-accesses", type=int, required=True)
    s.add_argument("--seed", type=int, default=42)

    s = job("inactive-from-stream", job_inactive_from_stream, "people")
    s.add_argument("--table", required=True, help="last-seen table of a running stream")
    s.add_argument("--as-of", help="yyyy-MM-dd HH:mm:ss, no zone (default: now)")
    s.add_argument("--days", type=int, default=90)

    s = sub.add_parser("stream", help="keep a view of the access log current")
    s.add_argument("--view", required=True, choices=sorted(STREAM_VIEWS))
    s.add_argument("--source", required=True, help="folder the access log's Parquet files land in")
    s.add_argument("--glob", default="*.parquet")
    s.add_argument("--table", required=True, help="output table folder")
    s.add_argument("--checkpoint", required=True, help="shared folder for the stream's checkpoint")
    s.add_argument("--k", type=int, default=10)
    s.add_argument("--files-per-batch", type=int)
    s.add_argument("--state-partitions", type=int)
    s.add_argument("--once", action="store_true", help="process what is there, then stop")
    s.add_argument("--every", default="1 minute")
    s.set_defaults(fn=job_stream)
    for name, fn in (("ingest-stream", job_ingest_stream), ("append-log", job_append_log)):
        s = sub.add_parser(name)
        s.add_argument("--landing", required=True, help="root of incoming/<feed>/<date>/<file> files")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--files-per-batch", type=int)
        s.set_defaults(fn=fn)
        if name == "ingest-stream":
            s.add_argument("--out", required=True)
        else:
            s.add_argument("--log", required=True, help="access log folder")
            s.add_argument("--initial", help="comma-separated access files that start a new log")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    session = spark or build_session(f"socialframe-{args.job}")
    args.fn(session, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
