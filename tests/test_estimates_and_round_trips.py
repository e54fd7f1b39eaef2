"""Queries without reference SQL, checked by accuracy bounds and round trips."""

import collections
import datetime as dt
import json
import os
import zoneinfo

import duckdb
import pyarrow.parquet as pq
import pytest

from brute_force import resolutions as brute_resolutions
from resolog import queries as Q


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, mid_dir):
    return Q.resolutions(spark, mid_dir).collect()


def _label(d):
    return f"{d.year}-{d.month}"


def test_distinct_dois_by_month_within_five_percent(spark, mid_dir, exact):
    truth = collections.defaultdict(set)
    rows = collections.Counter()
    for r in exact:
        truth[_label(r.date)].add(r.doi)
        rows[_label(r.date)] += 1
    got = {r.period: (r.estimate, r.resolutions) for r in Q.approx_distinct_dois_by_month(spark, mid_dir).collect()}
    assert set(got) == set(truth)
    for p, (est, n) in got.items():
        assert n == rows[p]
        assert abs(est - len(truth[p])) <= 0.05 * len(truth[p])


def test_distinct_dois_by_domain_bounds(spark, mid_dir, exact):
    truth = collections.defaultdict(set)
    for r in exact:
        truth[r.domain].add(r.doi)
    for r in Q.approx_distinct_dois_by_domain(spark, mid_dir).collect():
        k = len(truth[r.domain])
        assert abs(r.estimate - k) <= (1 if k < 20 else 0.05 * k)


def test_heavy_hitters_bounds(spark, mid_dir, exact):
    counts = collections.Counter((_label(r.date), r.domain) for r in exact)
    totals = collections.Counter(_label(r.date) for r in exact)
    got = {(r.period, r.domain): r.est_count for r in Q.approx_top_domains_by_month(spark, mid_dir).collect()}
    for (p, d), c in counts.items():
        if c >= 0.01 * totals[p]:
            assert (p, d) in got
    for (p, d), est in got.items():
        assert counts[(p, d)] >= 0.005 * totals[p]
        assert abs(est - counts[(p, d)]) <= 0.001 * totals[p]


def test_quantiles_rank_bounds(spark, mid_dir, exact):
    per = collections.defaultdict(collections.Counter)
    for r in exact:
        per[_label(r.date)][r.doi] += 1
    for r in Q.approx_doi_count_quantiles(spark, mid_dir).collect():
        values = sorted(per[r.period].values())
        n = len(values)
        assert r.dois == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_new_york_days(spark, small_dir):
    rows = [(r["log_file"], r["value"]) for r in pq.read_table(f"{small_dir}/log_lines.parquet").to_pylist()]
    rules = [r["value"] for r in pq.read_table(f"{small_dir}/suffix_rules.parquet").to_pylist()]
    window = [r for r in rows if r[0][:6] == "access" and r[0][11:17].isdigit() and 201208 <= int(r[0][11:17]) <= 201506]
    local = brute_resolutions(
        window, rules, dt.date(2012, 9, 1), dt.date(2015, 6, 1), zone=zoneinfo.ZoneInfo("America/New_York")
    )
    want = collections.Counter((r[6], f"{r[0].year}-{r[0].month}-{r[0].day}") for r in local)
    got = {(r.domain, r.period): r["count"] for r in Q.domain_report_new_york(spark, small_dir).collect()}
    assert got == dict(want)
