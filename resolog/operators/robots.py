"""Excluding robot and crawler traffic before counting.

Access lines carry no user agent, so robots are recognised by behaviour: a
client address that makes more than ``max_per_hour`` resolutions within one
UTC hour is treated as automated for that hour, and all its resolutions of
that hour are removed. Bursts are measured per hour, so a busy proxy that
spreads its requests stays in.

Flagged ``(client, hour)`` pairs come from a partially aggregated count, so a
single client holding a third of all rows is reduced inside each map task.
Domain counts are taken per client and hour first, so the log is parsed once and
robots are removed from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resolog.operators import reports as RP
from resolog.session import written

MAX_PER_HOUR = 100


def with_hour(res: DataFrame) -> DataFrame:
    """Add ``_hour``: the UTC hour of ``epoch_ms``."""
    return res.withColumn("_hour", F.floor(F.col("epoch_ms") / F.lit(3_600_000)))


def robot_hours(res: DataFrame, max_per_hour: int = MAX_PER_HOUR) -> DataFrame:
    """``client, _hour, requests`` for client-hours above the limit."""
    counted = with_hour(res).groupBy("client", "_hour").agg(F.count(F.lit(1)).alias("requests"))
    return counted.filter(F.col("requests") > max_per_hour)


def exclude_robots(res: DataFrame, max_per_hour: int = MAX_PER_HOUR) -> DataFrame:
    """Resolutions (with ``client`` and ``epoch_ms``) minus robot client-hours."""
    flagged = robot_hours(res, max_per_hour).select("client", "_hour")
    return with_hour(res).join(flagged, ["client", "_hour"], "left_anti").drop("_hour")


def human_domain_counts(res: DataFrame, period: str = "month", max_per_hour: int = MAX_PER_HOUR) -> DataFrame:
    """``domain, period, count`` with robot client-hours removed."""
    counts = written(RP.count_by(RP.with_bucket(with_hour(res), period), "client", "_hour", "domain", "_bucket"), "client-hours")
    robots = RP.sum_counts(counts, "client", "_hour").where(F.col("count") > max_per_hour).select("client", "_hour")
    people = RP.sum_counts(counts.join(robots, ["client", "_hour"], "left_anti"), "domain", "_bucket")
    return people.select("domain", RP.labelled(people, period), "count")
