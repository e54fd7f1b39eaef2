import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from resolog.functions.periods import parse_month
from resolog.plans.job import run_reports
from resolog.plans.tasks import UnknownTask
from resolog.sinks.export import export_sorted
from resolog.sinks.reports import is_complete
from resolog.sources.logs import MissingLogMonth, read_log_dir, select_log_files, window_glob
from resolog.sources.suffixes import suffix_set


def _line(ts, doi="10.5555/x", referrer="http://www.google.com/"):
    return f'192.0.2.1 HTTP "{ts}" 1 0 5ms {doi} 200 "{referrer}"'


OCT = "2012-10-15 12:00:00.000Z"
SEP = "2012-09-15 12:00:00.000Z"
NOV = "2012-11-15 12:00:00.000Z"


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def logdir(tmp_path):
    d = str(tmp_path / "logs")
    os.makedirs(d)
    _write(d, "access_log_201208_a", [_line(OCT, "10.1/never")])
    _write(d, "access_log_201209_a", [_line(SEP, "10.1/sep"), _line(OCT, "10.1/from-sep")])
    _write(d, "access_log_201210_a", [_line(OCT, "10.1/oct-a")])
    _write(d, "access.log.201210", [_line(OCT, "10.1/oct-dot")])
    _write(d, "access_log_201210_b", [])
    _write(d, "access_log_201211_a", [_line(OCT, "10.1/from-nov"), _line(NOV, "10.1/nov")])
    _write(d, "error_log_201210_a", ["[2012-10-02 14:20:08] [error] lookup failed"])
    return d


def test_window_glob():
    assert window_glob("in", parse_month("2012-12"), parse_month("2013-01")) == "in/access?log?{201211,201212,201301,201302}*"


def test_read_log_dir_month_window(spark, logdir):
    oct_ = parse_month("2012-10")
    df = read_log_dir(spark, logdir, oct_, oct_)
    files = {r.log_file for r in df.select("log_file").distinct().collect()}
    assert files == {"access_log_201209_a", "access_log_201210_a", "access.log.201210", "access_log_201211_a"}


def test_missing_month_inside_range_raises(spark, logdir):
    with pytest.raises(MissingLogMonth):
        read_log_dir(spark, logdir, parse_month("2012-10"), parse_month("2012-12"))


def test_padding_month_may_be_missing(spark, logdir):
    # December, a padding month, has no file; October's files still count.
    df = read_log_dir(spark, logdir, parse_month("2012-11"), parse_month("2012-11"))
    assert df.count() == 4


def test_select_log_files(spark):
    listing = spark.createDataFrame(
        [("access_log_201211_a", 1), ("access.log.201212.x", 2), ("access_log_201301_a", 0), ("error_log_201212_a", 5)],
        "file_name string, size_bytes bigint",
    )
    got = sorted(tuple(r) for r in select_log_files(listing, parse_month("2012-12"), parse_month("2012-12")).collect())
    assert got == [
        ("access.log.201212.x", dt.date(2012, 12, 1), False, 2),
        ("access_log_201211_a", dt.date(2012, 11, 1), True, 1),
        ("access_log_201301_a", dt.date(2013, 1, 1), True, 0),
    ]
    with pytest.raises(MissingLogMonth):
        select_log_files(listing, parse_month("2012-12"), parse_month("2013-02"))


def _rules(spark):
    return suffix_set(spark.createDataFrame([("com",), ("uk",), ("co.uk",)], "value string"))


def _read_dir(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_run_reports_from_files_to_files(spark, logdir, tmp_path):
    oct_ = parse_month("2012-10")
    lines = read_log_dir(spark, logdir, oct_, oct_)
    out = str(tmp_path / "out")
    result = run_reports(spark, lines, _rules(spark), oct_, oct_, "month", "topDomains,doi,domainList,domain", out)
    assert result["written"] == [
        "domainList",
        "domainNameList",
        "fullDomainList",
        "domain-month",
        "doi-month",
        "topDomains-month",
    ]
    assert result["dropped"]["out_of_range"] == 2
    assert [json.loads(v) for v in _read_dir(spark, f"{out}/domain-month")] == [["google.com", "2012-10", 4]]
    assert [json.loads(v) for v in _read_dir(spark, f"{out}/domainList")] == ["google"]
    assert [json.loads(v) for v in _read_dir(spark, f"{out}/fullDomainList")] == [["www.google.com", "google"]]
    assert [json.loads(v) for v in _read_dir(spark, f"{out}/topDomains-month")] == [["2012-10", []]]
    assert len(_read_dir(spark, f"{out}/doi-month")) == 4
    again = run_reports(spark, lines, _rules(spark), oct_, oct_, "month", "domain", out)
    assert again["written"] == [] and again["skipped"] == ["domain-month"]


def test_unknown_task_fails_before_work(spark, tmp_path):
    lines = spark.createDataFrame([], "log_file string, value string")
    with pytest.raises(UnknownTask):
        run_reports(spark, lines, _rules(spark), parse_month("2012-10"), parse_month("2012-10"), "month", "Domain", str(tmp_path))
    assert not os.path.exists(str(tmp_path / "Domain-month"))


def test_restart_replaces_partial_report(spark, logdir, tmp_path):
    oct_ = parse_month("2012-10")
    lines = read_log_dir(spark, logdir, oct_, oct_)
    out = str(tmp_path / "out")
    partial = os.path.join(out, "doi-month")
    os.makedirs(partial)
    # A cut-off part file, as a killed job leaves it (made up for the test).
    _write(partial, "part-00000.txt", ['["10.1/oct-a","2012-1'])
    run_reports(spark, lines, _rules(spark), oct_, oct_, "month", "doi", out)
    assert is_complete(spark, partial)
    assert sorted(json.loads(v)[0] for v in _read_dir(spark, partial)) == [
        "10.1/from-nov",
        "10.1/from-sep",
        "10.1/oct-a",
        "10.1/oct-dot",
    ]


def test_export_sorted_positions(spark, tmp_path):
    values = ["b", "a", "é", "Z", "ab", "", "~"]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(3)
    path = str(tmp_path / "export")
    got = [(r.position, r.line) for r in export_sorted(df, path).orderBy("position").collect()]
    expected = sorted(values, key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(expected, start=1))
    one = str(tmp_path / "one")
    export_sorted(df, one, single_file=True)
    parts = [p for p in os.listdir(one) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(one, parts[0]), encoding="utf-8") as f:
        assert f.read().split("\n")[:-1] == expected


def test_command_line_job(spark, logdir, tmp_path):
    from resolog.__main__ import main

    rules = tmp_path / "rules.txt"
    rules.write_text("com\n// comment\nco.uk\n", encoding="utf-8")
    out = str(tmp_path / "cli")
    args = ["--inputdir", logdir, "--outputdir", out, "--startdate", "2012-10", "--enddate", "2012-10"]
    assert main(args + ["--tasks", "domain,status", "--rules", str(rules)]) == 0
    assert [json.loads(v) for v in _read_dir(spark, f"{out}/domain-month")] == [["google.com", "2012-10", 4]]
    assert [json.loads(v) for v in _read_dir(spark, f"{out}/status-month")] == [["200", "2012-10", 4]]
