"""Usage counts and run checks, against plain-Python readings of the same rows."""

import collections
import datetime as dt
import random

from pyspark.sql import Observation

from resolog import queries as Q
from resolog.operators import analytics as AN
from resolog.operators import quality as QL
from resolog.operators.parse import parse_log_lines


def test_repeats_match_a_plain_reading(spark):
    rng = random.Random(5)
    start = int(dt.datetime(2013, 1, 31, 23, 50, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for _ in range(600):
        at = start + rng.choice([rng.randrange(1_200_000), 30_000 * rng.randrange(40)])
        rows.append((rng.choice("ab"), rng.choice(["10.1/x", "10.1/X", ""]), at, dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc).date()))
    want = collections.defaultdict(lambda: [0, 0])
    instants = {r[:3] for r in rows}
    for _, doi, _, day in rows:
        want[doi, f"{day.year}-{day.month}"][0] += 1
    for client, doi, at in instants:
        if not any(c == client and d == doi and 0 < t - at <= 30_000 for c, d, t in instants):
            day = dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc)
            want[doi, f"{day.year}-{day.month}"][1] += 1
    res = spark.createDataFrame(rows, "client string, doi string, epoch_ms bigint, date date")
    got = {(r.doi, r.period): [r.resolutions, r["count"]] for r in AN.doi_counts_without_repeats(res).collect()}
    assert got == dict(want)


def test_spellings_are_merged(spark):
    dois = ["10.1/Ab", "10.1%2fab", "10.1%2Fab", "10.1/Ab", "10.1/É", "10.1/é", ""]
    got = AN.merge_doi_spellings(spark.createDataFrame([(d,) for d in dois], "doi string"))
    assert {tuple(r[c] for c in ("doi", "spellings", "main_spelling", "count")) for r in got.collect()} == {
        ("10.1/ab", 3, "10.1/Ab", 4), ("10.1/É", 1, "10.1/É", 1), ("10.1/é", 1, "10.1/é", 1), ("", 1, "", 1)
    }


def test_strict_check_names_the_cause(spark):
    # Lines made up for the test; the second has a timestamp that no layout reads.
    line = '192.0.2.1 HTTP "{}" 1 1 12ms 10.1/x 200 ""'
    lines = [("access.log.201301.a", line.format("2013-01-02 00:30:00.000+0200")), ("access_log_201303_b", line.format("yesterday"))]
    files = [(n,) for n in ("access.log.201301.a", "access_log_201302_a", "access_log_201303_b", "error_log_201304_a")]
    out = QL.strict_run_check(
        spark.createDataFrame(lines, "log_file string, value string"),
        spark.createDataFrame(files, "file_name string"),
        dt.date(2013, 1, 1),
        dt.date(2013, 4, 1),
    )
    bad = "access_log_201303_b"
    assert [tuple(r)[1:] for r in out.orderBy("month").collect()] == [
        (1, 0, None, "ok"), (1, 1, bad, "bad-timestamp"), (1, 1, bad, "bad-timestamp"), (0, 1, bad, "no-logs")
    ]


def test_runs_agree_with_the_plain_reports(spark, small_dir):
    total = Q.resolutions(spark, small_dir).count()
    merged = Q.merge_doi_spellings(spark, small_dir).collect()
    assert sum(r["count"] for r in merged) == total
    classes = Q.referrer_class_by_status(spark, small_dir).collect()
    assert sum(r["count"] for r in classes) == total
    shares = collections.Counter()
    for r in classes:
        shares[r.period, r["class"]] += r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    sums = collections.Counter()
    for r in Q.run_all_time_reports(spark, small_dir).collect():
        sums[r.report] += r["count"]
    assert len(sums) == 5 and len(set(sums.values())) == 1
    usage = Q.doi_report_without_repeats(spark, small_dir).collect()
    assert sum(r.resolutions for r in usage) == total
    assert len(Q.strict_run_check(spark, small_dir).collect()) == 33


def test_dropped_lines_are_counted(spark):
    # Lines made up for the test: one usable, one without its last fields, one empty.
    values = ['192.0.2.1 HTTP "2013-01-02 00:30:00.000+0200" 1 1 12ms 10.1/x 200 ""', "192.0.2.1 HTTP", ""]
    lines = spark.createDataFrame([("access.log.201301.a", v) for v in values], "log_file string, value string")
    observation = Observation("parsed")
    assert len(parse_log_lines(lines, observation).collect()) == 1
    assert observation.get == {"lines": 3, "bad_layout": 2}
