"""The report job: one parse of the logs, then every requested report.

Steps:

1. check the options; unknown tasks fail before any work;
2. skip reports already committed (``_SUCCESS``) by a run with the same options
   and inputs, so a run
   that stopped part-way finishes without touching finished reports, and a
   partial directory is rewritten through Spark's commit protocol;
3. parse the padded month window once and write the resolutions as a Parquet
   table partitioned by month under the checkpoint folder; this cuts lineage,
   so a lost executor costs a re-read of the table, not a re-parse;
4. count the domain family once by ``(full_domain, domain, domain_name,
   period)`` and the DOI family once by ``(doi, domain, period)``, and roll the
   smaller reports up from those shared aggregates;
5. write each report as its own directory of JSON lines, in the fixed order,
   beside the old version, and put it in its place by a rename.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from resolog.functions import periods as P
from resolog.operators import reports as RP
from resolog.operators.resolutions import RESOLUTION_COLUMNS, build_resolutions
from resolog.plans.tasks import ALL_TIME_REPORTS, directories, parse_tasks, spec_for
from resolog.session import fresh_dir
from resolog.sinks.publish import publish, staging_folder
from resolog.sinks.reports import exists, is_complete, touch, write_report
from resolog.sources.logs import in_file_window, require_months, window_lines

log = logging.getLogger("resolog")


def write_resolutions_table(res: DataFrame, path: str) -> None:
    """Write resolutions partitioned by month, so month filters prune files."""
    res.withColumn("month", F.date_format(F.col("date"), "yyyy-MM")).write.mode("overwrite").partitionBy(
        "month"
    ).parquet(path)


def read_resolutions_table(spark: SparkSession, path: str) -> DataFrame:
    """Written resolutions; the stated schema also reads a table without any row."""
    schema = ", ".join(f"{c} {'date' if c == 'date' else 'string'}" for c in RESOLUTION_COLUMNS)
    return spark.read.schema(f"{schema}, month string").parquet(path).select(*RESOLUTION_COLUMNS)


def content_mark(df: DataFrame, *columns: str) -> tuple[int, int]:
    """Number of rows and an order-free sum of their hashes."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def run_mark(lines: DataFrame, suffixes: DataFrame, files: DataFrame | None, *options: object) -> str:
    """Name of a marker file that tells runs with other options or inputs apart.

    Log files count by name, size and modification time if their listing is given, else
    by their lines, which reads them once more; suffix rules count by content.
    """
    logs = content_mark(lines, "log_file", "value") if files is None else content_mark(files, "file_name", "size_bytes", "modified_at")
    parts = [*logs, *content_mark(suffixes, suffixes.columns[0]), *map(str, options)]
    return "_RUN-" + hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def _period_report(name: str, res: DataFrame, period: str, domain_base, doi_base) -> DataFrame:
    task = name.rsplit("-", 1)[0]
    if task == "status":
        return RP.status_counts(res, period)
    if task in ("fullDomain", "domain", "domainName"):
        key = {"fullDomain": "full_domain", "domain": "domain", "domainName": "domain_name"}[task]
        rolled = RP.sum_counts(domain_base(), key, "_bucket")
        return rolled.select(key, RP.labelled(rolled, period), "count")
    if task == "doiDomain":
        base = doi_base()
        return base.select("doi", "domain", RP.labelled(base, period), "count")
    if task == "doi":
        rolled = RP.sum_counts(doi_base(), "doi", "_bucket")
        return rolled.select("doi", RP.labelled(rolled, period), "count")
    if task == "topDomains":
        return RP.nest_top(RP.sum_counts(domain_base(), "domain", "_bucket"), "domain", period)
    raise ValueError(name)


def _list_report(name: str, domain_base) -> DataFrame:
    lists = RP.domain_lists(domain_base())
    return lists.filter(F.col("list") == name).drop("list")


def run_reports(
    spark: SparkSession,
    lines: DataFrame,
    suffixes: DataFrame,
    first_month: _dt.date,
    last_month: _dt.date,
    period: str,
    tasks: str | list[str],
    outputdir: str,
    zone: str = "UTC",
    work_dir: str | None = None,
    files: DataFrame | None = None,
    strict: bool = False,
) -> dict:
    """Run the tasks and write their reports under ``outputdir``.

    ``lines`` is the full ``(log_file, value)`` log table; only the padded
    month window is read. With ``files``, the listing of the log directory
    (``file_name, size_bytes, modified_at``), a month of the range without any
    file stops the run, and changed files are told by size and time. With
    ``strict``, so does a line with an unreadable timestamp. Either way nothing is
    written then. A reader of a report finds the old one or the new one.
    Resolutions stored in ``work_dir`` by a run with the same range and inputs are used
    again, so that a restarted run doesn't parse the logs anew; a strict run always does.
    Returns ``{"written": [...], "skipped": [...], "dropped": {...}}``; ``dropped`` is
    empty if no line was parsed.
    """
    P.check_period(period)
    wanted = parse_tasks(tasks)
    base = outputdir.rstrip("/")
    if files is not None:
        require_months(files, first_month, last_month)
        files = files.where(in_file_window(F.col("file_name"), first_month, last_month))
    mark = run_mark(window_lines(lines, first_month, last_month), suffixes, files, first_month, last_month, zone)

    def is_current(path: str) -> bool:
        return is_complete(spark, path) and exists(spark, f"{path}/{mark}")

    todo = [d for d in directories(wanted, period) if not is_current(f"{base}/{d}")]
    done = [d for d in directories(wanted, period) if d not in todo]
    if not todo:
        return {"written": [], "skipped": done, "dropped": {}}

    table = (work_dir or fresh_dir(spark, "resolutions")).rstrip("/")
    dropped = {}
    if strict or not is_current(table):
        observation = Observation("dropped_lines")
        res = build_resolutions(
            window_lines(lines, first_month, last_month), suffixes, first_month, last_month, zone, observation, strict=strict
        )
        write_resolutions_table(res, table)
        touch(spark, f"{table}/{mark}")
        dropped = dict(observation.get)
        log.info("report run read %s", dropped)
    res = read_resolutions_table(spark, table)

    cached: dict[str, DataFrame] = {}

    def domain_base() -> DataFrame:
        if "domain" not in cached:
            counted = RP.count_by(RP.with_bucket(res, period), "full_domain", "domain", "domain_name", "_bucket")
            cached["domain"] = counted.persist(StorageLevel.MEMORY_AND_DISK)
        return cached["domain"]

    def doi_base() -> DataFrame:
        if "doi" not in cached:
            counted = RP.count_by(RP.with_bucket(res, period), "doi", "domain", "_bucket")
            cached["doi"] = counted.persist(StorageLevel.MEMORY_AND_DISK)
        return cached["doi"]

    try:
        for name in todo:
            if name in ("domainList", "domainNameList", "fullDomainList"):
                report = _list_report(name, domain_base)
            else:
                report = _period_report(name, res, period, domain_base, doi_base)
            staged = staging_folder(base)
            write_report(report, spec_for(name), staged)
            touch(spark, f"{staged}/{mark}")
            publish(spark, staged, f"{base}/{name}")
    finally:
        for df in cached.values():
            df.unpersist()
    return {"written": todo, "skipped": done, "dropped": dropped}


def report_frame(name: str, res: DataFrame, period: str) -> DataFrame:
    """One report computed straight from resolutions, with no shared aggregate."""
    task = name.rsplit("-", 1)[0]
    if name in ("domainList", "domainNameList", "fullDomainList"):
        return RP.domain_lists(res).filter(F.col("list") == name).drop("list")
    keys = {
        "fullDomain": ["full_domain"],
        "domain": ["domain"],
        "domainName": ["domain_name"],
        "doi": ["doi"],
        "doiDomain": ["doi", "domain"],
    }
    if task == "status":
        return RP.status_counts(res, period)
    if task == "topDomains":
        return RP.top_domains_nested(res, period)
    return RP.period_counts(res, keys[task], period)


def write_single_report(
    spark: SparkSession,
    lines: DataFrame,
    suffixes: DataFrame,
    task: str,
    period: str,
    first_month: _dt.date,
    last_month: _dt.date,
    outputdir: str,
    zone: str = "UTC",
) -> tuple[list[str], dict]:
    """Parse, count and write one task's report directories.

    A count task is a single job: scan, parse, partial and final count, write.
    The domainList task deduplicates the domain triples once and writes its
    three lists from that small result. Returns the written paths and the
    dropped-line counts.
    """
    P.check_period(period)
    names = directories(parse_tasks([task]), period)
    observation = Observation("dropped_lines")
    res = build_resolutions(
        window_lines(lines, first_month, last_month), suffixes, first_month, last_month, zone, observation
    )
    base = outputdir.rstrip("/")
    paths = [f"{base}/{n}" for n in names]
    if task == "domainList":
        triples = res.select("full_domain", "domain", "domain_name").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, path in zip(names, paths):
                write_report(report_frame(name, triples, period), spec_for(name), path)
        finally:
            triples.unpersist()
    else:
        write_report(report_frame(names[0], res, period), spec_for(names[0]), paths[0])
    dropped = dict(observation.get)
    log.info("%s read %s", task, dropped)
    return paths, dropped


def run_all_time_reports(
    spark: SparkSession,
    lines: DataFrame,
    suffixes: DataFrame,
    first_month: _dt.date,
    last_month: _dt.date,
    outputdir: str,
    zone: str = "UTC",
) -> dict:
    """Write the five counts over the whole month range, each to its own directory.

    The logs are parsed once. Returns the dropped-line counts.
    """
    observation = Observation("dropped_lines")
    window = window_lines(lines, first_month, last_month)
    table = fresh_dir(spark, "resolutions")
    write_resolutions_table(build_resolutions(window, suffixes, first_month, last_month, zone, observation), table)
    res = read_resolutions_table(spark, table)
    for name, spec in ALL_TIME_REPORTS.items():
        keys = [column for column, _ in spec if column != "count"]
        write_report(RP.all_time_counts(res, keys), spec, f"{outputdir.rstrip('/')}/{name}")
    dropped = dict(observation.get)
    log.info("all-time reports read %s", dropped)
    return dropped
