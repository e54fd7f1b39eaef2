from pyspark.sql import functions as F

from resolog.operators.parse import annotate_lines, parse_log_lines

T = '"2012-10-01 12:00:00.000Z"'


def _parse(spark, values):
    df = spark.createDataFrame([("access_log_201210_a", v) for v in values], "log_file string, value string")
    return parse_log_lines(df).collect()


def test_kept_fields_and_quotes(spark):
    rows = _parse(
        spark,
        [
            f'a b {T} c d e 10.5555/X 200 "http://example.com/"',
            f'a b {T} c d e "10.5555/a b" OK/Cached ""',
            f'a b {T} c d e 10.5555/a"b 200 -',
            f"a b {T} c d e 10.5555/x / -",
        ],
    )
    assert [(r.time_text, r.doi, r.status, r.referrer) for r in rows] == [
        ("2012-10-01 12:00:00.000Z", "10.5555/X", "200", "http://example.com/"),
        ("2012-10-01 12:00:00.000Z", "10.5555/a b", "OK/Cached", ""),
        ("2012-10-01 12:00:00.000Z", '10.5555/a"b', "200", "-"),
        ("2012-10-01 12:00:00.000Z", "10.5555/x", "/", "-"),
    ]


def test_dropped_lines(spark):
    # Deliberately broken lines, made up for this test.
    bad = [
        f"a b {T} c d e 10.5555/x 200",
        f"a b {T} c d e 10.5555/x 200 - extra",
        f'a b {T} c d e 10.5555/x 200 "http://example.com/"q"',
        "",
        f"a\tb {T} c d e 10.5555/x 200 -",
        f"a b {T} c d e 10.5555/x 200 -\nz b {T} c d e 10.5555/y 200 -",
        f"a b {T} c d e 10.5555/x 200 -\r\r",
    ]
    assert _parse(spark, bad) == []


def test_one_trailing_carriage_return_is_removed(spark):
    rows = _parse(spark, [f"a b {T} c d e 10.5555/x 200 -\r"])
    assert [(r.doi, r.referrer) for r in rows] == [("10.5555/x", "-")]


def test_doubled_space_is_absorbed_by_longer_reading(spark):
    # The fourth field may end in a space, so "c  d" still makes nine fields.
    rows = _parse(spark, [f"a b {T} cc  d e 10.5555/x 200 -"])
    assert [(r.doi, r.status) for r in rows] == [("10.5555/x", "200")]


def test_repeats_are_kept(spark):
    line = f"a b {T} c d e 10.5555/x 200 -"
    assert len(_parse(spark, [line, line, line])) == 3


def test_annotate_flags_every_row(spark):
    df = spark.createDataFrame(
        [("f", f"a b {T} c d e 10.5555/x 200 -"), ("f", "junk"), ("f", 'a b "yesterday" c d e x 200 -')],
        "log_file string, value string",
    )
    out = annotate_lines(df).select("value", "layout_ok", F.col("epoch_ms").isNotNull().alias("readable")).collect()
    assert [(r.layout_ok, r.readable) for r in out] == [(True, True), (False, False), (True, False)]
