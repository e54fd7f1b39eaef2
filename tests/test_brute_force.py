"""Spark results against the plain-Python reading of the rules, on the sample
tables and on the copy with nulls, repeats and repeated keys."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from brute_force import parse_time, resolutions, split_line
from resolog.functions.periods import parse_month
from resolog.operators import analytics as AN
from resolog.operators import reports as RP
from resolog.operators.parse import annotate_lines
from resolog.operators.resolutions import build_resolutions
from resolog.sources import logs
from resolog.sources.suffixes import suffix_set

FIRST, LAST = parse_month("2012-09"), parse_month("2015-05")
ACCESS = re.compile(r"^access.log.(\d{6})")


def _inputs(folder):
    lines = pq.read_table(os.path.join(folder, "log_lines.parquet")).to_pylist()
    rules = [r["value"] for r in pq.read_table(os.path.join(folder, "suffix_rules.parquet")).to_pylist()]
    return [(r["log_file"], r["value"]) for r in lines], rules


def _in_window(name):
    m = ACCESS.match(name or "")
    if not m:
        return False
    ym = int(m.group(1))
    y, mo = divmod(ym, 100)
    if not 1 <= mo <= 12:
        return False
    return dt.date(2012, 8, 1) <= dt.date(y, mo, 1) <= dt.date(2015, 6, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows, rules = _inputs(folder)
    rows = [(f, v) for f, v in rows if f is not None and v is not None]
    expected = resolutions([r for r in rows if _in_window(r[0])], [r for r in rules if r is not None], FIRST, dt.date(2015, 6, 1))
    lines = logs.window_lines(spark.read.parquet(os.path.join(folder, "log_lines.parquet")), FIRST, LAST)
    rules_df = spark.read.parquet(os.path.join(folder, "suffix_rules.parquet")).na.drop()
    res = build_resolutions(lines, suffix_set(rules_df), FIRST, LAST).persist()
    yield rows, expected, res
    res.unpersist()


def test_resolutions_match(case):
    _, expected, res = case
    got = collections.Counter(tuple(r) for r in res.collect())
    assert got == collections.Counter(expected)


def test_domain_month_counts_match(case):
    _, expected, res = case
    want = collections.Counter((r[6], f"{r[0].year}-{r[0].month}") for r in expected)
    got = {(r.domain, r.period): r["count"] for r in RP.period_counts(res, ["domain"], "month").collect()}
    assert got == dict(want)


def test_status_day_counts_match(case):
    _, expected, res = case
    want = collections.Counter(
        (r[2].split("/")[0].lower(), f"{r[0].year}-{r[0].month}-{r[0].day}") for r in expected
    )
    got = {(r.status, r.period): r["count"] for r in RP.status_counts(res, "day").collect()}
    assert got == dict(want)


def test_top_dois_per_domain_match(case):
    _, expected, res = case
    pairs = collections.Counter((r[6], r[1]) for r in expected)
    by_domain = collections.defaultdict(list)
    for (domain, doi), c in pairs.items():
        by_domain[domain].append((-c, doi))
    want = {(d, i + 1, doi, -c) for d, items in by_domain.items() for i, (c, doi) in enumerate(sorted(items)[:10])}
    got = {tuple(r) for r in AN.top_per_key(res, "domain", "doi", 10).collect()}
    assert got == want


def test_domain_monthly_change_match(case):
    _, expected, res = case
    monthly = collections.Counter((r[6], dt.date(r[0].year, r[0].month, 1)) for r in expected)
    want = set()
    for (d, m), c in monthly.items():
        prev = dt.date(m.year - (m.month == 1), 12 if m.month == 1 else m.month - 1, 1)
        p = monthly.get((d, prev), 0)
        want.add((d, m, c, p, c - p))
    got = {tuple(r) for r in AN.domain_monthly_change(res).collect()}
    assert got == want


def test_line_outcomes_match(spark, data_root):
    rows, _ = _inputs(os.path.join(data_root, "sf0.001"))
    df = spark.createDataFrame(rows, "log_file string, value string")
    got = collections.Counter(
        (r.value, r.layout_ok, r.epoch_ms) for r in annotate_lines(df).select("value", "layout_ok", "epoch_ms").collect()
    )
    want = collections.Counter()
    for _, v in rows:
        fields = split_line(v)
        want[(v, fields is not None, parse_time(fields[2]) if fields else None)] += 1
    assert got == want
