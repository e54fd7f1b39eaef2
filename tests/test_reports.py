import datetime as dt
import json

from pyspark.sql import functions as F

from resolog.functions import periods as P
from resolog.operators import reports as RP
from resolog.sinks.reports import COUNT, STRING, TOP, parse_lines, render

B = dt.date(2012, 10, 1)


def _counts(spark, pairs):
    return spark.createDataFrame([(d, B, c) for d, c in pairs], "domain string, _bucket date, count bigint")


def _top(spark, pairs, n=100, threshold=100):
    nested = RP.nest_top(_counts(spark, pairs), "domain", "month", n, threshold).collect()
    assert len(nested) == 1 and nested[0].period == "2012-10"
    return [(e.domain, e["count"]) for e in nested[0].top]


def test_threshold_is_strict(spark):
    assert _top(spark, [("a", 100), ("b", 101)]) == [("b", 101)]


def test_period_without_candidates_gets_empty_list(spark):
    assert _top(spark, [("a", 100), ("b", 3)]) == []


def test_cap_keeps_largest(spark):
    got = _top(spark, [(f"d{c}", c) for c in range(101, 251)])
    assert len(got) == 100 and got[0] == ("d250", 250) and got[-1] == ("d151", 151)


def test_ties_break_by_name(spark):
    got = _top(spark, [(f"d{i:03d}", 200) for i in range(101)])
    assert [d for d, _ in got] == [f"d{i:03d}" for i in range(100)]


def test_late_large_counts_are_not_lost(spark):
    pairs = [(f"d{i:02d}", 101) for i in range(99)] + [("big", 500), ("second", 300)]
    got = _top(spark, pairs)
    assert got[:2] == [("big", 500), ("second", 300)] and len(got) == 100


def test_code_point_order(spark):
    got = _top(spark, [("b", 150), ("B", 150), ("é", 150), ("a", 150)])
    assert [d for d, _ in got] == ["B", "a", "b", "é"]


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2012, 1, 5),), (dt.date(2013, 10, 31),)], "date date")
    cols = [P.label(P.bucket(F.col("date"), p), p).alias(p) for p in ("year", "month", "day")]
    rows = [tuple(r) for r in df.select(*cols).collect()]
    assert rows == [("2012", "2012-1", "2012-1-5"), ("2013", "2013-10", "2013-10-31")]


def test_status_normalisation(spark):
    df = spark.createDataFrame([(s,) for s in ["302/Found", "OK/Cached", "/", "404", "ok/cached", "500/"]], "status string")
    got = [r.status for r in RP.with_status(df).collect()]
    assert got == ["302", "ok", "", "404", "ok", "500"]


def test_json_lines_round_trip(spark):
    # Made-up keys with quotes, backslashes, control and non-ASCII characters.
    keys = ['plain.com', 'quo"te', "back\\slash", "tab\tbell\x07", "ünï.日本", ""]
    df = spark.createDataFrame([(k, "2013-1", i) for i, k in enumerate(keys)], "domain string, period string, count bigint")
    spec = [("domain", STRING), ("period", STRING), ("count", COUNT)]
    lines = render(df, spec)
    texts = [r.value for r in lines.collect()]
    assert [json.loads(t) for t in texts] == [[k, "2013-1", i] for i, k in enumerate(keys)]
    assert all(" " not in t.replace("tab\t", "") or '"' in t for t in texts)
    assert "日本" in texts[4]
    back = parse_lines(lines, spec).collect()
    assert [(r.domain, r.period, r["count"]) for r in back] == [(k, "2013-1", i) for i, k in enumerate(keys)]


def test_nested_top_json(spark):
    df = spark.createDataFrame(
        [("2012-10", [("google.com", 250), ("no-reffer.", 101)]), ("2012-11", [])],
        "period string, top array<struct<domain:string,count:bigint>>",
    )
    spec = [("period", STRING), ("top", TOP)]
    texts = [json.loads(r.value) for r in render(df, spec).collect()]
    assert texts == [["2012-10", [["google.com", 250], ["no-reffer.", 101]]], ["2012-11", []]]
    back = parse_lines(render(df, spec), spec).collect()
    assert [(r.period, [tuple(e) for e in r.top]) for r in back] == [
        ("2012-10", [("google.com", 250), ("no-reffer.", 101)]),
        ("2012-11", []),
    ]


def test_bare_string_list(spark):
    df = spark.createDataFrame([("google",), ('we"ird',)], "key string")
    lines = render(df, [("key", STRING)])
    assert [json.loads(r.value) for r in lines.collect()] == ["google", 'we"ird']
    assert [r.key for r in parse_lines(lines, [("key", STRING)]).collect()] == ["google", 'we"ird']


def test_domain_lists(spark):
    res = spark.createDataFrame(
        [("www.g.com", "g.com", "g"), ("g.com", "g.com", "g"), ("g.co.uk", "g.co.uk", "g"), ("no-reffer.", "no-reffer.", "no-reffer")],
        "full_domain string, domain string, domain_name string",
    )
    got = sorted(tuple(r) for r in RP.domain_lists(res).collect())
    assert got == sorted(
        [
            ("domainList", "g", "g"),
            ("domainList", "no-reffer", "no-reffer"),
            ("domainNameList", "g.com", "g"),
            ("domainNameList", "g.co.uk", "g"),
            ("domainNameList", "no-reffer.", "no-reffer"),
            ("fullDomainList", "www.g.com", "g"),
            ("fullDomainList", "g.com", "g"),
            ("fullDomainList", "g.co.uk", "g"),
            ("fullDomainList", "no-reffer.", "no-reffer"),
        ]
    )


def test_rank_within_groups(spark):
    counts = spark.createDataFrame(
        [("x", "a", 3), ("x", "b", 3), ("x", "c", 1), ("y", "a", 1)], "doi string, domain string, count bigint"
    )
    got = sorted((r.doi, r["rank"], r.domain) for r in RP.rank_within(counts, ["doi"], "domain", 2).collect())
    assert got == [("x", 1, "a"), ("x", 2, "b"), ("y", 1, "a")]
