"""Line-level parsing: layout check, field extraction and timestamp reading.

Each expensive per-row step (the line regex, the timestamp regex, the integer
fields and the epoch arithmetic) sits behind its own one-element ``explode``.
A generator evaluates its input once and stops Catalyst from copying the
expression into every later use (each field read, each pushed-down filter),
so every step runs exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from resolog.functions import lines as L
from resolog.functions import timestamps as T

LAYOUT = "layout"
TIMESTAMP = "timestamp"


def _explode_once(expr, name: str):
    """``expr`` as a one-element generator: evaluated once per row, never copied."""
    return F.explode(F.array(expr)).alias(name)


def _once(df: DataFrame, expr, name: str) -> DataFrame:
    """Append ``expr`` as column ``name``, evaluated once per row."""
    return df.select("*", _explode_once(expr, name))


def annotate_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every input row with the outcome of the layout and timestamp checks.

    Columns: the input's ``log_file`` and ``value``, ``layout_ok``, the client
    address (field 1) and the four fields ``time_text, doi, status, referrer``
    (all empty when the layout fails), ``epoch_ms`` (the instant, null when
    unreadable) and ``day`` (its calendar date in ``zone``).
    """
    line = F.col("_line")
    fields = [
        "log_file",
        "value",
        L.parts_ok(line).alias("layout_ok"),
        L.client(line).alias("client"),
        L.time_text(line).alias("time_text"),
        L.doi(line).alias("doi"),
        L.status(line).alias("status"),
        L.referrer(line).alias("referrer"),
    ]
    names = ["log_file", "value", "layout_ok", "client", "time_text", "doi", "status", "referrer"]
    df = lines.select("log_file", "value", _explode_once(L.line_parts(F.col("value")), "_line"))
    df = df.select(*fields, _explode_once(T.timestamp_parts(L.time_text(line)), "_tp"))
    df = df.select(*names, _explode_once(T.numeric_parts(F.col("_tp")), "_ts"))
    epoch = F.when(F.col("layout_ok"), T.epoch_millis(F.col("_ts")))
    # The last barrier keeps the date arithmetic out of pushed-down filters.
    df = df.select(*names, _explode_once(epoch, "epoch_ms"))
    return df.select("*", T.day_in_zone(F.col("epoch_ms"), zone).alias("day"))


def reject_reason(annotated: DataFrame):
    """``layout``, ``timestamp`` or null for a row of :func:`annotate_lines`."""
    return (
        F.when(~F.col("layout_ok"), F.lit(LAYOUT))
        .when(F.col("epoch_ms").isNull(), F.lit(TIMESTAMP))
        .otherwise(F.lit(None))
    )


def parse_log_lines(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Rows that fit the nine-field layout: ``log_file, time_text, doi, status, referrer``.

    Lines are not deduplicated; repeats stay. With ``observation`` the first
    action also counts the ``lines`` read and those dropped for a ``bad_layout``.
    """
    df = _once(lines.select("log_file", "value"), L.line_parts(F.col("value")), "_line")
    line = F.col("_line")
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("lines"), F.count_if(~L.parts_ok(line)).alias("bad_layout"))
    return df.filter(L.parts_ok(line)).select(
        "log_file",
        L.time_text(line).alias("time_text"),
        L.doi(line).alias("doi"),
        L.status(line).alias("status"),
        L.referrer(line).alias("referrer"),
    )


def parse_timestamps(time_texts: DataFrame, column: str = "time_text", zone: str = "UTC") -> DataFrame:
    """``time_text, epoch_ms, day`` for each row of ``time_texts``."""
    texts = time_texts.select(F.col(column).alias("time_text"))
    df = _once(texts, T.timestamp_parts(F.col("time_text")), "_tp")
    df = _once(df, T.numeric_parts(F.col("_tp")), "_ts").drop("_tp")
    df = _once(df, T.epoch_millis(F.col("_ts")), "epoch_ms").drop("_ts")
    return df.select("time_text", "epoch_ms", T.day_in_zone(F.col("epoch_ms"), zone).alias("day"))
