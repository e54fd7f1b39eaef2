"""The resolutions fact table that every report reads.

One row per usable access-log line whose day falls in the month range:
``date, doi, status, subdomain, domain_name, suffix, domain, full_domain``
(optionally with the ``log_file`` it came from). Repeated lines give repeated
rows. Nothing is null: sentinel referrers become ``('', class, '')``.

Plan shape: scan -> filter (file window, pushed prefix) -> line regex ->
timestamp regex -> filter (layout, month range) -> referrer classification ->
one broadcast hash join per suffix depth. There is no shuffle, so the table
streams through one whole-stage-codegen pipeline per input split, and a key
that holds a third of all rows costs nothing extra here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from resolog.functions import referrers as R
from resolog.functions.periods import in_month_range
from resolog.operators.hosts import attach_suffix, domain_columns, split_at_suffix
from resolog.operators.parse import _once, annotate_lines

RESOLUTION_COLUMNS = ["date", "doi", "status", "subdomain", "domain_name", "suffix", "domain", "full_domain"]


def drop_counts(observation: Observation) -> dict:
    """Counts of a finished build: ``lines, bad_layout, bad_timestamp, out_of_range``."""
    return dict(observation.get)


def classify_referrer_column(df: DataFrame, referrer: str = "referrer") -> DataFrame:
    """Append ``_cls`` and ``_host`` (see :mod:`resolog.functions.referrers`)."""
    df = _once(df, R.host_port(F.col(referrer)), "_hp")
    df = _once(df, R.classify(F.col(referrer), F.col("_hp")), "_ref")
    ref = F.col("_ref")
    keep = [c for c in df.columns if c not in ("_hp", "_ref")]
    return df.select(*keep, ref["class"].alias("_cls"), R.host_of(ref).alias("_host"))


def resolve_referrers(df: DataFrame, suffixes: DataFrame, referrer: str = "referrer") -> DataFrame:
    """Replace ``referrer`` by ``subdomain, domain_name, suffix, domain, full_domain``."""
    keep = [c for c in df.columns if c != referrer]
    classified = classify_referrer_column(df, referrer)
    with_sfx = attach_suffix(classified, F.col("_host"), suffixes, out="_suffix")
    parts = split_at_suffix(F.col("_cls"), F.col("_h"), F.col("_suffix"))
    split = with_sfx.select(*keep, parts.alias("_p"))
    sub, name, sfx = F.col("_p.subdomain"), F.col("_p.domain_name"), F.col("_p.suffix")
    return split.select(
        *keep,
        sub.alias("subdomain"),
        name.alias("domain_name"),
        sfx.alias("suffix"),
        *domain_columns(sub, name, sfx),
    )


def build_resolutions(
    lines: DataFrame,
    suffixes: DataFrame,
    first_month: _dt.date,
    last_month: _dt.date,
    zone: str = "UTC",
    observation: Observation | None = None,
    keep_file: bool = False,
    extra: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    """Resolutions of ``lines`` (``log_file, value``) dated in the month range.

    ``extra`` carries further line columns to the output, e.g. ``client`` or
    ``epoch_ms``.

    ``lines`` should already be limited to the files of the padded month window
    (see :func:`resolog.sources.logs.window_lines`). With ``observation`` the
    first action also records how many lines were read and dropped, by reason.
    With ``strict`` a line whose timestamp can't be read stops the job, and the
    error names its file; otherwise such lines are dropped.
    """
    ann = annotate_lines(lines, zone)
    in_range = in_month_range(F.col("day"), first_month, last_month)
    if observation is not None:
        ok = F.col("layout_ok")
        readable = F.col("epoch_ms").isNotNull()
        ann = ann.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~ok).alias("bad_layout"),
            F.count_if(ok & ~readable).alias("bad_timestamp"),
            F.count_if(ok & readable & ~in_range).alias("out_of_range"),
        )
    wanted = F.col("layout_ok") & in_range
    if strict:
        message = F.concat(F.lit("unreadable timestamp in "), F.col("log_file"), F.lit(": "), F.col("time_text"))
        unreadable = F.col("layout_ok") & F.col("epoch_ms").isNull()
        wanted = F.when(unreadable, F.raise_error(message).cast("boolean")).otherwise(wanted)
    kept = ann.filter(wanted)
    front = (["log_file"] if keep_file else []) + list(extra)
    cols = front + [F.col("day").alias("date"), "doi", "status", "referrer"]
    resolved = resolve_referrers(kept.select(*cols), suffixes)
    return resolved.select(*front, *RESOLUTION_COLUMNS)
