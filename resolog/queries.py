"""Ready-made runs of the library over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. They run the
jobs a log-analysis team runs routinely, over the whole span of the logs
(September 2012 to May 2015, reporting zone UTC, unless a function says
otherwise). Functions whose job writes files write under the session's
checkpoint folder (see :mod:`resolog.session`) and return what they read back,
so the result is the written output itself.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from resolog import tables
from resolog.functions.periods import parse_month
from resolog.operators import analytics as AN
from resolog.operators import approx as AP
from resolog.operators import parse as PA
from resolog.operators import quality as QL
from resolog.operators import reports as RP
from resolog.operators.hosts import split_hosts as _split_hosts
from resolog.operators.resolutions import build_resolutions as _build, classify_referrer_column
from resolog.plans.job import read_resolutions_table, run_reports as _run_reports
from resolog.plans.job import run_all_time_reports as _run_all_time_reports
from resolog.plans.job import write_resolutions_table, write_single_report
from resolog.plans import options as OP
from resolog.plans.monthly import MonthlyReports
from resolog.plans.queue import run_queue
from resolog.plans.tasks import ALL_TIME_REPORTS, TASK_ORDER, directories, spec_for
from resolog.session import fresh_dir, written
from resolog.sinks import export as EX
from resolog.sinks.reports import read_report, write_report
from resolog.sources import logs
from resolog.sources.suffixes import suffix_set as _suffix_set

log = logging.getLogger("resolog")

FIRST_MONTH = "2012-09"
LAST_MONTH = "2015-05"
ZONE = "UTC"


def _range():
    return parse_month(FIRST_MONTH), parse_month(LAST_MONTH)


def _suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suffix_set(tables.suffix_rules(spark, data_dir))


def resolutions(spark: SparkSession, data_dir: str, zone: str = ZONE, observation=None) -> DataFrame:
    """Resolutions of the standard span, built in-pipeline (not written)."""
    first, last = _range()
    lines = logs.window_lines(tables.log_lines(spark, data_dir), first, last)
    return _build(lines, _suffixes(spark, data_dir), first, last, zone, observation)


# ---------------------------------------------------------------- building blocks


def suffix_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suffix set of the rule file: ``suffix, labels``."""
    return _suffixes(spark, data_dir)


def _parsed(spark: SparkSession, data_dir: str, observation=None) -> DataFrame:
    return PA.parse_log_lines(logs.access_lines(tables.log_lines(spark, data_dir)), observation)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines that fit the layout, as ``log_file, time_text, doi, status, referrer``.

    The lines are written out; how many were read and dropped goes to the log.
    """
    observation = Observation("dropped_lines")
    parsed = written(_parsed(spark, data_dir, observation), "parsed-lines")
    log.info("lines read %s", observation.get)
    return parsed


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct timestamp text of the usable lines: ``time_text, epoch_ms, day``."""
    texts = _parsed(spark, data_dir).select("time_text").distinct()
    return PA.parse_timestamps(texts)


def classify_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct referrer of the usable lines: ``referrer, class, host``."""
    refs = _parsed(spark, data_dir).select("referrer").distinct()
    out = classify_referrer_column(refs)
    return out.select("referrer", F.col("_cls").alias("class"), F.col("_host").alias("host"))


def split_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct referring host: ``host, subdomain, domain_name, suffix``."""
    hosts = classify_referrers(spark, data_dir).filter(F.col("class") == "host").select("host").distinct()
    return _split_hosts(hosts, _suffixes(spark, data_dir))


def build_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the resolutions table partitioned by month and read it back."""
    observation = Observation("dropped_lines")
    path = fresh_dir(spark, "resolutions")
    write_resolutions_table(resolutions(spark, data_dir, observation=observation), path)
    log.info("resolutions read %s", observation.get)
    return read_resolutions_table(spark, path)


# ---------------------------------------------------------------- report tasks


def _task_report(spark: SparkSession, data_dir: str, task: str, period: str) -> DataFrame:
    first, last = _range()
    out = fresh_dir(spark, "reports")
    paths, _ = write_single_report(
        spark, tables.log_lines(spark, data_dir), _suffixes(spark, data_dir), task, period, first, last, out, ZONE
    )
    (name,) = directories([task], period)
    return read_report(spark, paths[0], spec_for(name))


def status_report(spark, data_dir):
    """Status task per month, written to ``status-month``."""
    return _task_report(spark, data_dir, "status", "month")


def status_report_daily(spark, data_dir):
    return _task_report(spark, data_dir, "status", "day")


def status_report_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "status", "year")


def full_domain_report(spark, data_dir):
    """fullDomain task per month, written to ``fullDomain-month``."""
    return _task_report(spark, data_dir, "fullDomain", "month")


def full_domain_report_daily(spark, data_dir):
    return _task_report(spark, data_dir, "fullDomain", "day")


def full_domain_report_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "fullDomain", "year")


def domain_report(spark, data_dir):
    """domain task per month, written to ``domain-month``."""
    return _task_report(spark, data_dir, "domain", "month")


def domain_report_daily(spark, data_dir):
    return _task_report(spark, data_dir, "domain", "day")


def domain_report_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "domain", "year")


def domain_name_report(spark, data_dir):
    """domainName task per month, written to ``domainName-month``."""
    return _task_report(spark, data_dir, "domainName", "month")


def domain_name_report_daily(spark, data_dir):
    return _task_report(spark, data_dir, "domainName", "day")


def domain_name_report_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "domainName", "year")


def doi_report(spark, data_dir):
    """doi task per month, written to ``doi-month``."""
    return _task_report(spark, data_dir, "doi", "month")


def doi_report_daily(spark, data_dir):
    return _task_report(spark, data_dir, "doi", "day")


def doi_report_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "doi", "year")


def doi_domain_report(spark, data_dir):
    """doiDomain task per month, written to ``doiDomain-month``."""
    return _task_report(spark, data_dir, "doiDomain", "month")


def doi_domain_report_daily(spark, data_dir):
    return _task_report(spark, data_dir, "doiDomain", "day")


def doi_domain_report_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "doiDomain", "year")


def top_domains_report(spark, data_dir):
    """topDomains task per month, written to ``topDomains-month``."""
    return _task_report(spark, data_dir, "topDomains", "month")


def top_domains_daily(spark, data_dir):
    return _task_report(spark, data_dir, "topDomains", "day")


def top_domains_yearly(spark, data_dir):
    return _task_report(spark, data_dir, "topDomains", "year")


def domain_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lookup lists, written and read back as ``list, key, domain_name``."""
    first, last = _range()
    out = fresh_dir(spark, "reports")
    paths, _ = write_single_report(
        spark, tables.log_lines(spark, data_dir), _suffixes(spark, data_dir), "domainList", "month", first, last, out
    )
    names = read_report(spark, paths[0], spec_for("domainList")).select(
        F.lit("domainList").alias("list"), "key", F.col("key").alias("domain_name")
    )
    others = [
        read_report(spark, p, spec_for(n)).select(F.lit(n).alias("list"), "key", "domain_name")
        for n, p in zip(["domainNameList", "fullDomainList"], paths[1:])
    ]
    return functools.reduce(DataFrame.unionByName, others, names)


def top_domains_ranked(spark, data_dir):
    """Each month's top 100 domains above 100 resolutions, as ranked rows."""
    return RP.top_ranked(resolutions(spark, data_dir), "domain", "month")


# ---------------------------------------------------------------- all-time counts


def _all_time(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    spec = ALL_TIME_REPORTS[directory]
    keys = [c for c, _ in spec if c != "count"]
    observation = Observation("dropped_lines")
    counts = RP.all_time_counts(resolutions(spark, data_dir, observation=observation), keys)
    path = f"{fresh_dir(spark, 'reports')}/{directory}"
    write_report(counts, spec, path)
    log.info("resolutions read %s", observation.get)
    return read_report(spark, path, spec)


def full_domain_all_time(spark, data_dir):
    return _all_time(spark, data_dir, "fullDomainCount")


def domain_all_time(spark, data_dir):
    return _all_time(spark, data_dir, "domainCount")


def domain_name_all_time(spark, data_dir):
    return _all_time(spark, data_dir, "domainNameCount")


def doi_all_time(spark, data_dir):
    return _all_time(spark, data_dir, "doiCount")


def doi_domain_all_time(spark, data_dir):
    return _all_time(spark, data_dir, "doiDomainCount")


# ---------------------------------------------------------------- the job


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight tasks per month in one run; every written line as ``report, line``."""
    first, last = _range()
    out = fresh_dir(spark, "run")
    _run_reports(
        spark, tables.log_lines(spark, data_dir), _suffixes(spark, data_dir), first, last, "month", TASK_ORDER, out,
        files=tables.log_files(spark, data_dir),
    )
    return read_written_lines(spark, out, directories(TASK_ORDER, "month"))


def read_written_lines(spark: SparkSession, outputdir: str, names: list[str]) -> DataFrame:
    """``report, line`` for every line of the named report directories."""
    frames = [spark.read.text(f"{outputdir}/{n}").select(F.lit(n).alias("report"), F.col("value").alias("line")) for n in names]
    return functools.reduce(DataFrame.unionByName, frames)


def refresh_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reports of all tasks as the newest month's files arrive, and the ledger of deliveries.

    The files before the newest month are loaded together, as when the reports are first set up.
    """
    lines, suffixes = tables.log_lines(spark, data_dir), _suffixes(spark, data_dir)
    store = MonthlyReports(spark, fresh_dir(spark, "monthly"), parse_month("2012-08"), parse_month("2015-06"), ZONE)
    newest = logs.named_months(lines, "log_file")[-1:]
    store.refresh(lines.where(~logs.file_month(F.col("log_file")).isin(newest)), suffixes)
    store.refresh(lines, suffixes)
    return store.ledger()


def run_submitted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted report run, and the ledger of what was written or why a run failed."""
    inputs = (tables.read(spark, data_dir, name) for name in ("job_options", "log_files", "log_lines"))
    return run_queue(spark, *inputs, _suffixes(spark, data_dir), fresh_dir(spark, "queue"), ZONE)


# ---------------------------------------------------------------- analyses


def suffix_report(spark, data_dir):
    """Resolutions per public suffix and month."""
    return AN.suffix_report(resolutions(spark, data_dir))


def status_by_doi(spark, data_dir):
    """Resolutions per DOI and normalised status over the range."""
    return AN.status_by_doi(resolutions(spark, data_dir))


def status_by_domain(spark, data_dir):
    """Resolutions per referring domain, normalised status and month."""
    return AN.status_by_domain(resolutions(spark, data_dir))


def first_seen_domains(spark, data_dir):
    """First and last day, active months and total resolutions of each domain."""
    return AN.first_seen_domains(resolutions(spark, data_dir))


def domain_monthly_change(spark, data_dir):
    """Month-over-month change of each domain's resolutions."""
    return AN.domain_monthly_change(resolutions(spark, data_dir))


def status_share_by_month(spark, data_dir):
    """Share of each normalised status in each month."""
    first, last = _range()
    return AN.status_share_by_month(resolutions(spark, data_dir), first, last)


def domain_counts_all_periods(spark, data_dir):
    """Domain counts at year, month and day grain in one table."""
    return AN.domain_counts_all_periods(resolutions(spark, data_dir))


def distinct_dois_by_month(spark, data_dir):
    """Exact resolutions and distinct DOIs, domains, full domains and names per month."""
    return AN.distinct_dois_by_month(resolutions(spark, data_dir))


def referrer_classes_by_month(spark, data_dir):
    """Resolutions per month by referrer class."""
    return AN.referrer_classes_by_month(resolutions(spark, data_dir))


def top_dois(spark, data_dir):
    """The 100 most resolved DOIs of each month (no threshold)."""
    return AN.top_items(resolutions(spark, data_dir), "doi", 100, None)


def top_domain_names(spark, data_dir):
    """Top 100 domain names per month above 100 resolutions."""
    return AN.top_items(resolutions(spark, data_dir), "domain_name", RP.TOP_N, RP.TOP_THRESHOLD)


def top_full_domains(spark, data_dir):
    """Top 100 full domains per month above 100 resolutions."""
    return AN.top_items(resolutions(spark, data_dir), "full_domain", RP.TOP_N, RP.TOP_THRESHOLD)


def top_domains_per_doi(spark, data_dir):
    """The five domains that referred each DOI most."""
    return AN.top_per_key(resolutions(spark, data_dir), "doi", "domain", 5)


def top_dois_per_domain(spark, data_dir):
    """The ten DOIs each domain referred most."""
    return AN.top_per_key(resolutions(spark, data_dir), "domain", "doi", 10)


def doi_prefix_report(spark, data_dir):
    """Resolutions per DOI prefix (the registrant part) and month."""
    return AN.doi_prefix_report(resolutions(spark, data_dir))


def new_domains_by_month(spark, data_dir):
    """Each referring domain in the month it first appeared, with that month's count."""
    return AN.new_domains_by_month(resolutions(spark, data_dir))


def domain_report_new_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain task per day in zone America/New_York, written to ``domain-day``."""
    first, last = _range()
    out = fresh_dir(spark, "reports")
    paths, _ = write_single_report(
        spark,
        tables.log_lines(spark, data_dir),
        _suffixes(spark, data_dir),
        "domain",
        "day",
        first,
        last,
        out,
        "America/New_York",
    )
    return read_report(spark, paths[0], spec_for("domain-day"))


# ---------------------------------------------------------------- approximate analyses


def approx_distinct_dois_by_month(spark, data_dir):
    """Distinct DOIs per month estimated from mergeable daily HLL sketches."""
    return AP.approx_distinct_dois_by_month(resolutions(spark, data_dir))


def approx_distinct_dois_by_domain(spark, data_dir):
    """Distinct DOIs per referring domain from HLL sketches."""
    return AP.approx_distinct_dois_by_domain(resolutions(spark, data_dir))


def approx_top_domains_by_month(spark, data_dir):
    """Each month's heavy-hitter domains from a frequent-items sketch."""
    return AP.approx_heavy_hitters(resolutions(spark, data_dir), "domain", "month")


def approx_doi_count_quantiles(spark, data_dir):
    """Median, 90th and 99th percentile of per-DOI monthly counts."""
    return AP.approx_doi_count_quantiles(resolutions(spark, data_dir))


# ---------------------------------------------------------------- line quality and files


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable access lines with their reason, written to a quarantine table."""
    path = fresh_dir(spark, "quarantine")
    QL.rejected_lines(tables.log_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def line_quality_by_file(spark, data_dir):
    """Usable and dropped lines per listed access file."""
    return QL.line_quality_by_file(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir))


def spilled_rows_by_file(spark, data_dir):
    """Usable rows per access file dated before, in or after the file's month."""
    return QL.spilled_rows_by_file(tables.log_lines(spark, data_dir))


def repeated_lines_by_file(spark, data_dir):
    """Lines written more than once in the same file, with their copies."""
    return QL.repeated_lines_by_file(tables.log_lines(spark, data_dir))


def select_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a 2013-01 to 2014-12 run reads; fails if a month inside has none."""
    return logs.select_log_files(tables.log_files(spark, data_dir), parse_month("2013-01"), parse_month("2014-12"))


def validate_job_options(spark, data_dir):
    """Each submitted run setting checked, naming the first bad option."""
    return OP.validate_job_options(tables.job_options(spark, data_dir))


def task_plan(spark, data_dir):
    """Report directories each valid run setting will write, in order."""
    return OP.task_plan(tables.job_options(spark, data_dir))


def export_sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain-month report merged into one sorted export: ``position, line``."""
    first, last = _range()
    out = fresh_dir(spark, "reports")
    paths, _ = write_single_report(
        spark, tables.log_lines(spark, data_dir), _suffixes(spark, data_dir), "domain", "month", first, last, out
    )
    return EX.export_sorted(spark.read.text(paths[0]), f"{out}/domain-month-sorted")


def robot_traffic_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain counts per month after removing robot client-hours."""
    from resolog.operators import robots as RB

    first, last = _range()
    lines = logs.window_lines(tables.log_lines(spark, data_dir), first, last)
    res = _build(lines, _suffixes(spark, data_dir), first, last, ZONE, extra=("client", "epoch_ms"))
    return RB.human_domain_counts(res)


def merge_doi_spellings(spark, data_dir):
    """Resolutions per DOI with its spellings in the logs brought together."""
    return AN.merge_doi_spellings(resolutions(spark, data_dir))


def referrer_class_by_status(spark, data_dir):
    """How each referrer class splits over statuses per month: do links or typed-in requests fail?"""
    return AN.referrer_class_by_status(resolutions(spark, data_dir))


def doi_report_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolutions per DOI and month, with and without a client's repeats within 30 seconds."""
    first, last = _range()
    lines = logs.window_lines(tables.log_lines(spark, data_dir), first, last)
    res = _build(lines, _suffixes(spark, data_dir), first, last, ZONE, extra=("client", "epoch_ms"))
    return AN.doi_counts_without_repeats(res)


def strict_run_check(spark, data_dir):
    """Months whose run would fail if a missing file or an unreadable timestamp stopped it."""
    return QL.strict_run_check(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir), *_range())


def run_all_time_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five all-time reports for 2012-10 to 2015-04, written, then read as ``report, doi, referrer, count``."""
    out = fresh_dir(spark, "reports")
    first, last = parse_month("2012-10"), parse_month("2015-04")
    _run_all_time_reports(spark, tables.log_lines(spark, data_dir), _suffixes(spark, data_dir), first, last, out, ZONE)
    frames = []
    for name, spec in ALL_TIME_REPORTS.items():
        keys = [column for column, _ in spec if column != "count"]
        referrer = next((F.col(k) for k in keys if k != "doi"), F.lit(""))
        doi = F.col("doi") if "doi" in keys else F.lit("")
        report = read_report(spark, f"{out}/{name}", spec)
        frames.append(report.select(F.lit(name).alias("report"), doi.alias("doi"), referrer.alias("referrer"), "count"))
    return functools.reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the runs above return for the standard span. They
# are independent of the Spark code and serve as its test.

RESOLUTIONS_SQL_FILE = "resolutions.sql"
ANNOTATED_LINES_SQL_FILE = "annotated_lines.sql"
REFERRER_CLASSES_SQL_FILE = "referrer_classes.sql"
HOST_SPLITS_SQL_FILE = "host_splits.sql"

_PERIOD_LABEL = {
    "year": "CAST(year(date) AS VARCHAR)",
    "month": "concat_ws('-', year(date), month(date))",
    "day": "concat_ws('-', year(date), month(date), day(date))",
}

COUNTS_PER_PERIOD_SQL = "SELECT {keys}, {label} AS period, count(*) AS count FROM res GROUP BY ALL"
COUNTS_OVER_RANGE_SQL = "SELECT {keys}, count(*) AS count FROM res GROUP BY ALL"
NORMALISED_STATUS_SQL = "lower(split_part(status, '/', 1))"
TOP_PER_GROUP_SQL = """
SELECT {group_out}, CAST(rank AS INTEGER) AS rank, {item}, count FROM (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY count DESC, {item}) AS rank
  FROM (SELECT {group_in}, {item}, count(*) AS count FROM res GROUP BY ALL) WHERE count > {threshold}
) WHERE rank <= {n}"""
TOP_DOMAINS_NESTED_SQL = """
SELECT p.period, coalesce(t.top, []) AS top
FROM (SELECT DISTINCT {label} AS period FROM res) p
LEFT JOIN (
  SELECT period, list({{'domain': domain, 'count': count}} ORDER BY count DESC, domain) AS top
  FROM (SELECT {label} AS period, domain, count(*) AS count FROM res GROUP BY ALL)
  WHERE count > 100
  GROUP BY period
) t USING (period)"""
DOMAIN_LISTS_SQL = """
SELECT DISTINCT 'domainList' AS list, domain_name AS key, domain_name FROM res
UNION ALL SELECT DISTINCT 'domainNameList', domain, domain_name FROM res
UNION ALL SELECT DISTINCT 'fullDomainList', full_domain, domain_name FROM res"""
FIRST_SEEN_SQL = """
SELECT domain, min(date) AS first_day, max(date) AS last_day,
       CAST(count(DISTINCT date_trunc('month', date)) AS INTEGER) AS months, count(*) AS count
FROM res GROUP BY domain"""
MONTHLY_CHANGE_SQL = """
WITH m AS (SELECT domain, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS count FROM res GROUP BY ALL)
SELECT a.domain, a.month, a.count, coalesce(b.count, 0) AS previous, a.count - coalesce(b.count, 0) AS change
FROM m a LEFT JOIN m b ON a.domain = b.domain AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""
STATUS_SHARE_SQL = """
WITH c AS (SELECT {status} AS status, {label} AS period, count(*) AS count FROM res GROUP BY ALL)
SELECT status, period, count, sum(count) OVER (PARTITION BY period) AS total,
       count / sum(count) OVER (PARTITION BY period) AS share FROM c"""
ALL_GRAINS_SQL = """
SELECT 'year' AS grain, domain, {year} AS period, count(*) AS count FROM res GROUP BY ALL
UNION ALL SELECT 'month', domain, {month}, count(*) FROM res GROUP BY ALL
UNION ALL SELECT 'day', domain, {day}, count(*) FROM res GROUP BY ALL"""
DISTINCTS_PER_MONTH_SQL = """
SELECT {label} AS period, count(*) AS resolutions, count(DISTINCT doi) AS dois, count(DISTINCT domain) AS domains,
       count(DISTINCT full_domain) AS full_domains, count(DISTINCT domain_name) AS domain_names
FROM res GROUP BY 1"""
REFERRER_CLASSES_SQL = """
SELECT {label} AS period,
       count(*) FILTER (WHERE domain_name = 'no-reffer' AND suffix = '') AS no_referrer,
       count(*) FILTER (WHERE domain_name = 'local-file' AND suffix = '') AS local_file,
       count(*) FILTER (WHERE domain_name = 'malformed' AND suffix = '') AS malformed,
       count(*) FILTER (WHERE domain_name = 'ip-address' AND suffix = '') AS ip_address,
       count(*) FILTER (WHERE NOT (domain_name IN ('no-reffer', 'local-file', 'malformed', 'ip-address') AND suffix = '')) AS hosts
FROM res GROUP BY 1"""
DOI_PREFIX_SQL = "SELECT split_part(doi, '/', 1) AS prefix, {label} AS period, count(*) AS count FROM res GROUP BY ALL"
NEW_DOMAINS_SQL = """
WITH m AS (SELECT domain, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS count FROM res GROUP BY ALL)
SELECT domain, min(month) AS month, arg_min(count, month) AS count FROM m GROUP BY domain"""
REPEATED_LINES_SQL = "SELECT log_file, value, count(*) AS copies FROM log_lines GROUP BY ALL HAVING count(*) >= 2"
SUFFIX_SET_SQL = """
SELECT DISTINCT array_to_string(labels[k:], '.') AS suffix, CAST(len(labels) - k + 1 AS INTEGER) AS labels
FROM (SELECT string_split(value, '.') AS labels FROM suffix_rules
      WHERE value <> '' AND NOT starts_with(value, '//') AND NOT starts_with(value, '!')) r,
     range(1, len(labels) + 1) t(k)"""
PARSED_LINES_SQL = "SELECT log_file, time_text, doi, status, referrer FROM ann WHERE layout_ok"
TIMESTAMPS_SQL = "SELECT DISTINCT time_text, epoch_ms, day FROM ann WHERE layout_ok"
REJECTED_LINES_SQL = """
SELECT log_file, value, CASE WHEN NOT layout_ok THEN 'layout' ELSE 'timestamp' END AS reason
FROM ann WHERE NOT layout_ok OR epoch_ms IS NULL"""
LINE_QUALITY_SQL = """
SELECT f.file_name AS log_file, coalesce(q.lines, 0) AS lines, coalesce(q.bad_layout, 0) AS bad_layout,
       coalesce(q.bad_timestamp, 0) AS bad_timestamp,
       coalesce(q.lines, 0) - coalesce(q.bad_layout, 0) - coalesce(q.bad_timestamp, 0) AS usable
FROM log_files f LEFT JOIN (
  SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE NOT layout_ok) AS bad_layout,
         count(*) FILTER (WHERE layout_ok AND epoch_ms IS NULL) AS bad_timestamp
  FROM ann GROUP BY log_file) q ON q.log_file = f.file_name
WHERE regexp_matches(f.file_name, '^access.log.')"""
SPILLED_ROWS_SQL = """
WITH u AS (
  SELECT log_file, make_date(CAST(substr(log_file, 12, 4) AS INTEGER), CAST(substr(log_file, 16, 2) AS INTEGER), 1) AS file_month,
         CAST(date_trunc('month', day) AS DATE) AS m
  FROM ann
  WHERE layout_ok AND epoch_ms IS NOT NULL AND regexp_matches(log_file, '^access.log.[0-9]{6}')
    AND CAST(substr(log_file, 16, 2) AS INTEGER) BETWEEN 1 AND 12)
SELECT log_file, file_month, count(*) FILTER (WHERE m < file_month) AS earlier,
       count(*) FILTER (WHERE m = file_month) AS same, count(*) FILTER (WHERE m > file_month) AS later
FROM u GROUP BY ALL"""
_TASK_NAMES_SQL = "('domainList', 'status', 'fullDomain', 'domain', 'domainName', 'doi', 'doiDomain', 'topDomains')"
OPTION_CHECK_SQL = """
WITH o AS (
  SELECT *, string_split(startdate, '-') AS sp, string_split(enddate, '-') AS ep, string_split(tasks, ',') AS tp
  FROM job_options)
SELECT *, CASE
    WHEN inputdir IS NULL OR inputdir = '' OR NOT ends_with(inputdir, '/') THEN 'inputdir'
    WHEN outputdir IS NULL OR outputdir = '' THEN 'outputdir'
    WHEN startdate IS NULL OR len(sp) < 2 OR NOT regexp_full_match(sp[1], '[0-9]+')
         OR NOT regexp_full_match(sp[2], '[0-9]+') THEN 'startdate'
    WHEN enddate IS NULL OR len(ep) < 2 OR NOT regexp_full_match(ep[1], '[0-9]+')
         OR NOT regexp_full_match(ep[2], '[0-9]+') THEN 'enddate'
    WHEN period IS NOT NULL AND period NOT IN ('year', 'month', 'day') THEN 'period'
    WHEN tasks IS NULL OR NOT list_bool_and(list_transform(tp, lambda t: t IN """ + _TASK_NAMES_SQL + """)) THEN 'tasks'
  END AS error
FROM o"""
VALIDATED_OPTIONS_SQL = "SELECT run_id, error IS NULL AS valid, error FROM (" + OPTION_CHECK_SQL + ")"
TASK_PLAN_SQL = """
WITH v AS (SELECT * FROM (""" + OPTION_CHECK_SQL + """) WHERE error IS NULL),
d AS (
  SELECT run_id, outputdir,
         make_date(CAST((CAST(sp[1] AS BIGINT) * 12 + CAST(sp[2] AS BIGINT) - 1) // 12 AS INTEGER),
                   CAST((CAST(sp[1] AS BIGINT) * 12 + CAST(sp[2] AS BIGINT) - 1) % 12 + 1 AS INTEGER), 1) AS first_month,
         make_date(CAST((CAST(ep[1] AS BIGINT) * 12 + CAST(ep[2] AS BIGINT) - 1) // 12 AS INTEGER),
                   CAST((CAST(ep[1] AS BIGINT) * 12 + CAST(ep[2] AS BIGINT) - 1) % 12 + 1 AS INTEGER), 1) AS last_month,
         list_concat(
           CASE WHEN list_contains(tp, 'domainList') THEN ['domainList', 'domainNameList', 'fullDomainList'] ELSE [] END,
           CASE WHEN list_contains(tp, 'status') THEN ['status-' || coalesce(period, 'month')] ELSE [] END,
           CASE WHEN list_contains(tp, 'fullDomain') THEN ['fullDomain-' || coalesce(period, 'month')] ELSE [] END,
           CASE WHEN list_contains(tp, 'domain') THEN ['domain-' || coalesce(period, 'month')] ELSE [] END,
           CASE WHEN list_contains(tp, 'domainName') THEN ['domainName-' || coalesce(period, 'month')] ELSE [] END,
           CASE WHEN list_contains(tp, 'doi') THEN ['doi-' || coalesce(period, 'month')] ELSE [] END,
           CASE WHEN list_contains(tp, 'doiDomain') THEN ['doiDomain-' || coalesce(period, 'month')] ELSE [] END,
           CASE WHEN list_contains(tp, 'topDomains') THEN ['topDomains-' || coalesce(period, 'month')] ELSE [] END
         ) AS dirs
  FROM v)
SELECT run_id, CAST(i AS INTEGER) AS seq, dirs[i] AS directory,
       outputdir || CASE WHEN ends_with(outputdir, '/') THEN '' ELSE '/' END || dirs[i] AS path, first_month, last_month
FROM d, range(1, len(dirs) + 1) t(i)"""
SELECTED_FILES_SQL = """
SELECT file_name, make_date(CAST(substr(file_name, 12, 4) AS INTEGER), CAST(substr(file_name, 16, 2) AS INTEGER), 1) AS month,
       CAST(substr(file_name, 12, 6) AS INTEGER) NOT BETWEEN 201301 AND 201412 AS padding, size_bytes
FROM log_files
WHERE regexp_matches(file_name, '^access.log.[0-9]{6}') AND CAST(substr(file_name, 16, 2) AS INTEGER) BETWEEN 1 AND 12
  AND CAST(substr(file_name, 12, 6) AS INTEGER) BETWEEN 201212 AND 201501"""

_KEYS = {
    "status": NORMALISED_STATUS_SQL + " AS status",
    "full_domain": "full_domain",
    "domain": "domain",
    "domain_name": "domain_name",
    "doi": "doi",
    "doi_domain": "doi, domain",
}


def _sql_file(name: str) -> str:
    import os

    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), name), encoding="utf-8") as f:
        return f.read()


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH`` the named statements, merging a body that has its own ``WITH``."""
    head = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {head},\n{body[5:]}"
    return f"WITH {head}\n{body}"


def _with_annotated(body: str) -> str:
    return _with([("ann", _sql_file(ANNOTATED_LINES_SQL_FILE))], body)


def _referrer_ctes() -> list[tuple[str, str]]:
    return [
        ("ann", _sql_file(ANNOTATED_LINES_SQL_FILE)),
        ("refclass", _sql_file(REFERRER_CLASSES_SQL_FILE)),
        ("hostsplit", _sql_file(HOST_SPLITS_SQL_FILE)),
    ]


def _with_resolutions(body: str) -> str:
    return _with(_referrer_ctes() + [("res", _sql_file(RESOLUTIONS_SQL_FILE))], body)


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what the run ``name`` returns."""
    standalone = {
        "repeated_lines_by_file": REPEATED_LINES_SQL,
        "suffix_set": SUFFIX_SET_SQL,
        "select_log_files": SELECTED_FILES_SQL,
        "validate_job_options": VALIDATED_OPTIONS_SQL,
        "task_plan": TASK_PLAN_SQL,
    }
    if name in standalone:
        return standalone[name]
    line_level = {
        "parse_log_lines": PARSED_LINES_SQL,
        "parse_timestamps": TIMESTAMPS_SQL,
        "rejected_lines": REJECTED_LINES_SQL,
        "line_quality_by_file": LINE_QUALITY_SQL,
        "spilled_rows_by_file": SPILLED_ROWS_SQL,
    }
    if name in line_level:
        return _with_annotated(line_level[name])
    if name == "classify_referrers":
        return _with(_referrer_ctes()[:2], "SELECT * FROM refclass")
    if name == "split_hosts":
        return _with(_referrer_ctes(), "SELECT * FROM hostsplit")
    grains = {"": "month", "_daily": "day", "_yearly": "year"}
    for task, keys in _KEYS.items():
        for ending, period in grains.items():
            if name == f"{task}_report{ending}":
                return _with_resolutions(COUNTS_PER_PERIOD_SQL.format(keys=keys, label=_PERIOD_LABEL[period]))
        if name == f"{task}_all_time":
            return _with_resolutions(COUNTS_OVER_RANGE_SQL.format(keys=keys))
    for ending, period in {"_report": "month", "_daily": "day", "_yearly": "year"}.items():
        if name == f"top_domains{ending}":
            return _with_resolutions(TOP_DOMAINS_NESTED_SQL.format(label=_PERIOD_LABEL[period]))
    month = _PERIOD_LABEL["month"]
    top = {
        "top_domains_ranked": ("period", month, "domain", 100, 100),
        "top_dois": ("period", month, "doi", 100, 0),
        "top_domain_names": ("period", month, "domain_name", 100, 100),
        "top_full_domains": ("period", month, "full_domain", 100, 100),
        "top_domains_per_doi": ("doi", "doi", "domain", 5, 0),
        "top_dois_per_domain": ("domain", "domain", "doi", 10, 0),
    }
    if name in top:
        out, expr, item, n, threshold = top[name]
        return _with_resolutions(
            TOP_PER_GROUP_SQL.format(
                group_out=out, group=out, group_in=f"{expr} AS {out}", item=item, n=n, threshold=threshold
            )
        )
    simple = {
        "build_resolutions": "SELECT * FROM res",
        "domain_lists": DOMAIN_LISTS_SQL,
        "suffix_report": COUNTS_PER_PERIOD_SQL.format(keys="suffix", label=month),
        "status_by_doi": COUNTS_OVER_RANGE_SQL.format(keys=f"doi, {NORMALISED_STATUS_SQL} AS status"),
        "status_by_domain": f"SELECT domain, {NORMALISED_STATUS_SQL} AS status, {month} AS period, count(*) AS count "
        "FROM res GROUP BY ALL",
        "first_seen_domains": FIRST_SEEN_SQL,
        "domain_monthly_change": MONTHLY_CHANGE_SQL,
        "status_share_by_month": STATUS_SHARE_SQL.format(status=NORMALISED_STATUS_SQL, label=month),
        "domain_counts_all_periods": ALL_GRAINS_SQL.format(
            year=_PERIOD_LABEL["year"], month=month, day=_PERIOD_LABEL["day"]
        ),
        "distinct_dois_by_month": DISTINCTS_PER_MONTH_SQL.format(label=month),
        "referrer_classes_by_month": REFERRER_CLASSES_SQL.format(label=month),
        "doi_prefix_report": DOI_PREFIX_SQL.format(label=month),
        "new_domains_by_month": NEW_DOMAINS_SQL,
    }
    if name in simple:
        return _with_resolutions(simple[name])
    raise KeyError(name)


REFERENCE_SQL_QUERIES = (
    [f"{t}_report{e}" for t in _KEYS for e in ("", "_daily", "_yearly")]
    + [f"{t}_all_time" for t in _KEYS if t != "status"]
    + ["top_domains_report", "top_domains_daily", "top_domains_yearly"]
    + ["top_domains_ranked", "top_dois", "top_domain_names", "top_full_domains"]
    + ["top_domains_per_doi", "top_dois_per_domain", "build_resolutions", "domain_lists", "suffix_report"]
    + ["status_by_doi", "status_by_domain", "first_seen_domains", "domain_monthly_change", "status_share_by_month"]
    + ["domain_counts_all_periods", "distinct_dois_by_month", "referrer_classes_by_month", "repeated_lines_by_file"]
    + ["suffix_set", "select_log_files", "parse_log_lines", "parse_timestamps", "rejected_lines"]
    + ["line_quality_by_file", "spilled_rows_by_file", "validate_job_options", "task_plan"]
    + ["doi_prefix_report", "new_domains_by_month", "classify_referrers", "split_hosts"]
)
