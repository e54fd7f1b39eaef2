"""Line-quality views of the raw logs: what was dropped, where and why.

All of them classify each line once (see :func:`resolog.operators.parse.annotate_lines`)
and count with partial aggregation; per-file results are joined to the file
listing, which has one row per file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resolog.operators.parse import annotate_lines, reject_reason
from resolog.session import written
from resolog.sources.logs import access_lines, file_month, is_access_file, window_lines


def rejected_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """``log_file, value, reason`` for every access line the job cannot use.

    ``reason`` is ``layout`` when the nine-field layout fails (checked first)
    and ``timestamp`` when no timestamp layout reads field 3. No month filter.
    """
    ann = annotate_lines(access_lines(lines), zone)
    return ann.select("log_file", "value", reject_reason(ann).alias("reason")).filter(F.col("reason").isNotNull())


def line_quality_by_file(lines: DataFrame, files: DataFrame, zone: str = "UTC") -> DataFrame:
    """``log_file, lines, bad_layout, bad_timestamp, usable`` per listed access file."""
    ann = annotate_lines(access_lines(lines), zone)
    per_file = ann.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("layout_ok")).alias("bad_layout"),
        F.count_if(F.col("layout_ok") & F.col("epoch_ms").isNull()).alias("bad_timestamp"),
    )
    listed = files.filter(is_access_file(F.col("file_name"))).select(F.col("file_name").alias("log_file"))
    joined = listed.join(per_file, "log_file", "left")
    zero = F.lit(0).cast("bigint")
    n, bl, bt = (F.coalesce(F.col(c), zero) for c in ("lines", "bad_layout", "bad_timestamp"))
    return joined.select(
        "log_file", n.alias("lines"), bl.alias("bad_layout"), bt.alias("bad_timestamp"), (n - bl - bt).alias("usable")
    )


def spilled_rows_by_file(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """``log_file, file_month, earlier, same, later`` for month-named access files.

    Counts usable rows by whether their day falls before, in or after the
    month named by the file: the reason a run reads one month either side.
    """
    monthly = lines.filter(file_month(F.col("log_file")).isNotNull())
    ann = annotate_lines(monthly, zone).filter(F.col("layout_ok") & F.col("epoch_ms").isNotNull())
    fm = file_month(F.col("log_file"))
    row_month = F.trunc("day", "month")
    agg = ann.groupBy("log_file").agg(
        F.count_if(row_month < fm).alias("earlier"),
        F.count_if(row_month == fm).alias("same"),
        F.count_if(row_month > fm).alias("later"),
    )
    return agg.select("log_file", file_month(F.col("log_file")).alias("file_month"), "earlier", "same", "later")


def repeated_lines_by_file(lines: DataFrame) -> DataFrame:
    """``log_file, value, copies`` for lines written two or more times in one file.

    Most lines occur once. Hashes are counted first, and only lines whose hash
    occurs again are compared as text.
    """
    look = F.xxhash64("log_file", "value").alias("_look")
    again = written(lines.groupBy(look).count().where("count >= 2").select("_look"), "repeated-hashes")
    suspects = lines.select("log_file", "value", look).join(again, "_look", "left_semi")
    counted = suspects.groupBy("log_file", "value").agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def strict_run_check(lines: DataFrame, files: DataFrame, first_month: _dt.date, last_month: _dt.date) -> DataFrame:
    """``month, files, unreadable, bad_file, outcome``: would a run over each single month fail?

    Under the strict rule a month without a log file, or one unreadable
    timestamp in its files or those of the months beside it, stops the run.
    """
    span = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    months = files.sparkSession.range(1).select(F.explode(span).alias("month"))
    listed = files.groupBy(file_month(F.col("file_name")).alias("month")).agg(F.count(F.lit(1)).alias("files"))
    bad = annotate_lines(window_lines(lines, first_month, last_month)).where(F.col("layout_ok") & F.col("epoch_ms").isNull()).groupBy("log_file").count()
    own = file_month(F.col("log_file"))
    read_by = F.explode(F.array(*(F.add_months(own, k) for k in (-1, 0, 1))))
    unreadable = (
        bad.select("log_file", "count", read_by.alias("month"))
        .groupBy("month")
        .agg(F.sum("count").alias("unreadable"), F.min("log_file").alias("bad_file"))
    )
    checked = months.join(listed, "month", "left").join(unreadable, "month", "left").fillna(0, ["files", "unreadable"])
    outcome = F.when(F.col("files") == 0, "no-logs").when(F.col("unreadable") > 0, "bad-timestamp").otherwise("ok")
    return checked.select("month", "files", "unreadable", "bad_file", outcome.alias("outcome"))
