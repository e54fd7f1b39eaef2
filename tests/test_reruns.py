"""Reruns of the jobs: other options, empty ranges and a ledger that was cut short."""

import pytest
from pyspark.sql import functions as F

from resolog import tables
from resolog.functions.periods import parse_month
from resolog.plans.job import run_reports
from resolog.session import fresh_dir
from resolog.sinks.reports import exists
from resolog.sources.logs import MissingLogMonth
from resolog.sources.suffixes import suffix_set


@pytest.fixture
def inputs(spark, small_dir):
    return tables.log_lines(spark, small_dir), suffix_set(tables.suffix_rules(spark, small_dir))


def test_other_dates_replace_a_report_and_the_same_run_keeps_it(spark, inputs):
    out = fresh_dir(spark, "reruns")
    early, late = parse_month("2012-10"), parse_month("2014-01")
    text = lambda: {r[0] for r in spark.read.text(f"{out}/status-month").collect()}
    assert run_reports(spark, *inputs, early, early, "month", "status", out)["written"] == ["status-month"]
    assert run_reports(spark, *inputs, early, early, "month", "status", out)["written"] == []
    assert all('"2012-10"' in line for line in text())
    assert run_reports(spark, *inputs, late, late, "month", "status", out)["written"] == ["status-month"]
    assert text() and all('"2014-1"' in line for line in text())


def test_a_range_without_rows_gives_empty_reports(spark, inputs):
    lines, suffixes = inputs
    out, month = fresh_dir(spark, "empty"), parse_month("2012-10")
    result = run_reports(spark, lines.limit(0), suffixes, month, month, "month", "domainList,status,topDomains", out)
    assert len(result["written"]) == 5
    assert all(spark.read.text(f"{out}/{name}").count() == 0 for name in result["written"])


def test_corrected_lines_renew_a_report(spark, inputs):
    lines, suffixes = inputs
    out, month = fresh_dir(spark, "corrected"), parse_month("2013-03")
    text = lambda: sorted(r[0] for r in spark.read.text(f"{out}/status-month").collect())
    run_reports(spark, lines, suffixes, month, month, "month", "status", out)
    before = text()
    # The same number of lines, each with another status.
    corrected = lines.withColumn("value", F.regexp_replace("value", " 200 ", " 500 "))
    assert run_reports(spark, corrected, suffixes, month, month, "month", "status", out)["written"] == ["status-month"]
    assert text() != before


def test_strict_runs_and_missing_months_write_nothing(spark, small_dir, inputs):
    lines, suffixes = inputs
    out, month = fresh_dir(spark, "strict"), parse_month("2013-03")
    bad = spark.createDataFrame([("access_log_201303_bad", '10.0.0.1 HTTP:HDL "yesterday" 1 1 5ms 10.1/a 200 ""')], lines.schema)
    assert run_reports(spark, bad, suffixes, month, month, "month", "status", fresh_dir(spark, "lax"))["dropped"]["bad_timestamp"] == 1
    with pytest.raises(Exception, match="unreadable timestamp in access_log_201303_bad"):
        run_reports(spark, bad, suffixes, month, month, "month", "status", out, strict=True)
    files = tables.log_files(spark, small_dir).where("file_name not like '%201303%'")
    with pytest.raises(MissingLogMonth, match="2013-03"):
        run_reports(spark, lines, suffixes, month, month, "month", "status", out, files=files)
    assert not exists(spark, f"{out}/status-month")


def test_a_restarted_run_uses_stored_resolutions(spark, inputs):
    out, work, month = fresh_dir(spark, "again"), fresh_dir(spark, "work"), parse_month("2013-03")
    text = lambda path: sorted(r[0] for r in spark.read.text(f"{path}/domain-month").collect())
    assert run_reports(spark, *inputs, month, month, "month", "status", out, work_dir=work)["dropped"]["lines"] > 0
    assert run_reports(spark, *inputs, month, month, "month", "domain", out, work_dir=work) == {"written": ["domain-month"], "skipped": [], "dropped": {}}
    clean, later = fresh_dir(spark, "clean"), parse_month("2013-04")
    run_reports(spark, *inputs, month, month, "month", "domain", clean)
    assert text(out) == text(clean) != []
    # Resolutions of another range are not taken for these.
    assert run_reports(spark, *inputs, later, later, "month", "domain", out, work_dir=work)["dropped"]["lines"] > 0
    assert all('"2013-4"' in line for line in text(out))
