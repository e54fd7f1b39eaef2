"""Plan shape: the fact table streams without a shuffle, filters reach the scan,
rankings prune before their shuffle, and no Python runs per row."""

import logging

from pyspark.sql import functions as F

from resolog import queries as Q
from resolog.functions.periods import parse_month
from resolog.operators import analytics as AN
from resolog.operators import hosts as HO
from resolog.operators import quality as QL
from resolog.operators import robots as RB
from resolog.operators.parse import parse_log_lines
from resolog.operators import reports as RP
from resolog.operators.resolutions import build_resolutions
from resolog.sources import logs
from resolog.sources.suffixes import suffix_set


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _res(spark, small_dir, splits=None):
    first, last = parse_month("2012-09"), parse_month("2015-05")
    raw = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    if splits:
        # Stand-in for a large input that arrives in many splits.
        raw = raw.repartition(splits)
    lines = logs.window_lines(raw, first, last)
    rules = suffix_set(spark.read.parquet(f"{small_dir}/suffix_rules.parquet"))
    return build_resolutions(lines, rules, first, last)


def test_resolutions_plan(spark, small_dir):
    plan = _plan(_res(spark, small_dir, splits=4 * spark.sparkContext.defaultParallelism))
    fact_side = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "StringStartsWith(log_file,access)" in plan
    assert "Exchange hashpartitioning" not in fact_side


def test_one_suffix_broadcast_serves_every_depth(spark, small_dir):
    df = _res(spark, small_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    built = final.count("+- BroadcastExchange")
    reused = final.count("+- ReusedExchange")
    assert built == 1 and reused >= 1


def test_count_is_partially_aggregated(spark, small_dir):
    plan = _plan(RP.period_counts(_res(spark, small_dir), ["domain"], "month"))
    assert plan.count("HashAggregate") >= 2


def test_top_n_prunes_before_shuffle(spark, small_dir):
    df = RP.top_ranked(_res(spark, small_dir), "domain", "month")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_line_regex_runs_once(spark, small_dir):
    df = parse_log_lines(logs.access_lines(spark.read.parquet(f"{small_dir}/log_lines.parquet")))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("regexp_replace(regexp_replace(value") == 1


def test_parsing_reports_dropped_lines(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, logger="resolog"):
        kept = Q.parse_log_lines(spark, small_dir).count()
    (message,) = [r.getMessage() for r in caplog.records if r.getMessage().startswith("lines read")]
    lines = logs.access_lines(spark.read.parquet(f"{small_dir}/log_lines.parquet")).count()
    assert f"'lines': {lines}" in message and f"'bad_layout': {lines - kept}" in message


def test_huge_suffix_set_never_shuffles_rows_on_frequent_keys(spark):
    hosts = ["www.a.com", "b.co.uk", "co.uk", "x.y.z.", "com", "a..com", "", None, "localhost"]
    rows = [(i, h) for i, h in enumerate(["busy.com"] * 3000 + [None] * 2000 + hosts * 2 + [f"h{i}.com" for i in range(500)])]
    df = spark.createDataFrame(rows, "n int, host string")
    rules = spark.createDataFrame([("com", 1), ("uk", 1), ("co.uk", 2), ("z", 1)], "suffix string, labels int")
    usual = HO.attach_suffix(df, F.col("host"), rules)
    spread = HO.attach_suffix(df, F.col("host"), rules, max_broadcast_rows=0)
    assert spread.columns == usual.columns
    assert sorted(spread.collect(), key=lambda r: r["n"]) == sorted(usual.collect(), key=lambda r: r["n"])


def test_frequent_keys_stay_in_place(spark, monkeypatch):
    monkeypatch.setattr(HO, "FREQUENT_SHARE", 0.1)
    left = spark.createDataFrame([("com",)] * 900 + [(None,)] * 500 + [(f"k{i}",) for i in range(100)], "k string")
    right = spark.createDataFrame([("com", 1), ("k7", 2)], "k string, v int")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = HO.join_frequent_apart(left, right, "k")
        lines = _plan(joined).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert joined.where("v = 1").count() == 900 and joined.where("v = 2").count() == 1 and joined.count() == 1500
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    depth = lines[union].index("Union")
    starts = [i for i in range(union + 1, len(lines)) if lines[i][depth : depth + 3] in (":- ", "+- ")]
    often, seldom, unkeyed = ("\n".join(lines[i:j]) for i, j in zip(starts, starts[1:] + [len(lines)]))
    assert "hashpartitioning" in seldom
    assert "hashpartitioning" not in often and "hashpartitioning" not in unkeyed


def test_distinct_counts_copy_each_row_twice(spark, small_dir):
    res = _res(spark, small_dir).cache()
    rows = res.count()
    df = AN.distinct_dois_by_month(res)
    assert df.agg(F.sum("resolutions")).first()[0] == rows
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    expands = [line for line in plan.splitlines() if "Expand [" in line]
    # The last one reads the rows: one copy for the DOI, one for the host columns.
    assert expands[-1].split("Expand [", 1)[1].split("]], [")[0].count("], [") == 1
    res.unpersist()


def test_repeated_lines_compare_only_suspects(spark):
    lines = spark.createDataFrame(
        [("f", "a"), ("f", "a"), ("g", "a"), ("f", ""), ("f", ""), ("f", "b"), (None, "c"), (None, "c"), ("f", None), ("f", None)],
        "log_file string, value string",
    )
    found = {tuple(r) for r in QL.repeated_lines_by_file(lines).collect()}
    assert found == {("f", "a", 2), ("f", "", 2), (None, "c", 2), ("f", None, 2)}


def test_robots_are_removed_from_one_parse(spark):
    start = 1_400_000_400_000  # a full hour
    rows = [("bot", start + i, "a.com") for i in range(5)] + [("bot", start + 3_600_000, "a.com"), ("person", start, "a.com"), ("person", start, "b.com")]
    res = spark.createDataFrame(rows, "client string, epoch_ms bigint, domain string").withColumn("date", F.to_date(F.timestamp_millis("epoch_ms")))
    found = {tuple(r) for r in RB.human_domain_counts(res, max_per_hour=4).collect()}
    assert found == {("a.com", "2014-5", 2), ("b.com", "2014-5", 1)}
    plain = RP.period_counts(RB.exclude_robots(res, 4), ["domain"], "month")
    assert {tuple(r) for r in plain.collect()} == found
