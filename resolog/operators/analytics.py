"""Further analyses of the resolutions table.

Design notes for large inputs:

* per-period totals are aggregated to one row per period and joined back; the
  number of periods is bounded by the month range, so that side stays small,
  instead of windowing every row of a period
  into one task;
* two-level aggregates (first per domain and month, then per domain) replace
  mixed distinct aggregates, keeping every phase partially aggregated;
* windows run only over already-aggregated rows whose partition size is
  bounded by the number of months in the range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resolog.functions import periods as P
from resolog.functions import referrers as R
from resolog.operators import reports as RP

def suffix_report(res: DataFrame, period: str = "month") -> DataFrame:
    """``suffix, period, count``; sentinels and unknown suffixes count under ''."""
    return RP.period_counts(res, ["suffix"], period)


def status_by_doi(res: DataFrame) -> DataFrame:
    """``doi, status, count`` over the range, status normalised."""
    return RP.count_by(RP.with_status(res), "doi", "status")


def status_by_domain(res: DataFrame, period: str = "month") -> DataFrame:
    """``domain, status, period, count``."""
    return RP.period_counts(RP.with_status(res), ["domain", "status"], period)


def first_seen_domains(res: DataFrame) -> DataFrame:
    """``domain, first_day, last_day, months, count`` per domain."""
    monthly = res.groupBy("domain", F.trunc("date", "month").alias("_m")).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    return monthly.groupBy("domain").agg(
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("_n").alias("count"),
    )


def domain_monthly_change(res: DataFrame) -> DataFrame:
    """``domain, month, count, previous, change`` with ``previous`` the calendar month before.

    The window partitions aggregated rows by domain; a partition holds at most
    one row per month of the range.
    """
    monthly = RP.count_by(res.withColumn("month", F.trunc("date", "month")), "domain", "month")
    w = Window.partitionBy("domain").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_count = F.lag("count").over(w)
    previous = F.when(prev_month == F.add_months(F.col("month"), -1), prev_count).otherwise(F.lit(0)).cast("bigint")
    out = monthly.select("domain", "month", "count", previous.alias("previous"))
    return out.withColumn("change", F.col("count") - F.col("previous"))


def status_share_by_month(
    res: DataFrame, first_month: _dt.date | None = None, last_month: _dt.date | None = None
) -> DataFrame:
    """``status, period, count, total, share`` per month."""
    counts = RP.count_by(RP.with_bucket(RP.with_status(res), "month"), "status", "_bucket")
    totals = RP.sum_counts(counts, "_bucket").withColumnRenamed("count", "total")
    joined = counts.join(totals, "_bucket")
    return joined.select(
        "status",
        RP.labelled(joined, "month"),
        "count",
        "total",
        (F.col("count") / F.col("total")).alias("share"),
    )


def domain_counts_all_periods(res: DataFrame) -> DataFrame:
    """``grain, domain, period, count`` for year, month and day in one table.

    Rows are counted once per domain and day; months and years roll up from
    that much smaller table, and Spark reuses its shuffle for all three.
    """
    daily = RP.count_by(res, "domain", "date")
    out = []
    for grain in ("year", "month", "day"):
        rolled = RP.sum_counts(daily.withColumn("_bucket", P.bucket(F.col("date"), grain)), "domain", "_bucket")
        out.append(rolled.select(F.lit(grain).alias("grain"), "domain", RP.labelled(rolled, grain), "count"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def distinct_dois_by_month(res: DataFrame) -> DataFrame:
    """``period, resolutions, dois, domains, full_domains, domain_names`` per month (exact).

    One pass counts rows by month and DOI and by month and domain columns; the
    distinct counts then read these much smaller groups.
    """
    month, doi, hosts = F.col("_bucket"), F.col("doi"), [F.col(c) for c in ("domain", "full_domain", "domain_name")]
    groups = (
        RP.with_bucket(res, "month")
        .groupingSets([[month, doi], [month, *hosts]], month, doi, *hosts)
        .agg(F.count(F.lit(1)).alias("count"), F.grouping("doi").alias("_by_host"))
    )
    agg = groups.groupBy("_bucket").agg(
        F.sum(F.when(F.col("_by_host") == 0, F.col("count"))).alias("resolutions"),
        F.count_if(F.col("_by_host") == 0).alias("dois"),
        F.countDistinct("domain").alias("domains"),
        F.countDistinct("full_domain").alias("full_domains"),
        F.countDistinct("domain_name").alias("domain_names"),
    )
    return agg.select(
        RP.labelled(agg, "month"), "resolutions", "dois", "domains", "full_domains", "domain_names"
    )


def referrer_classes_by_month(res: DataFrame) -> DataFrame:
    """``period, no_referrer, local_file, malformed, ip_address, hosts`` per month."""

    def sentinel(name: str):
        return F.count_if((F.col("domain_name") == name) & (F.col("suffix") == "")).alias(name.replace("-", "_"))

    agg = RP.with_bucket(res, "month").groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_all"), *[sentinel(s) for s in R.SENTINELS]
    )
    return agg.select(
        RP.labelled(agg, "month"),
        F.col("no_reffer").alias("no_referrer"),
        "local_file",
        "malformed",
        "ip_address",
        (F.col("_all") - F.col("no_reffer") - F.col("local_file") - F.col("malformed") - F.col("ip_address")).alias(
            "hosts"
        ),
    )


def top_items(res: DataFrame, item: str, n: int, threshold: int | None, period: str = "month") -> DataFrame:
    """``period, rank, item, count``: the top ``n`` items per period."""
    return RP.top_ranked(res, item, period, n, threshold)


def top_per_key(res: DataFrame, key: str, item: str, n: int) -> DataFrame:
    """``key, rank, item, count``: each key's ``n`` items with the most resolutions together."""
    ranked = RP.rank_within(RP.count_by(res, key, item), [key], item, n)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), item, "count")


def doi_prefix(doi):
    """The registrant prefix of a DOI: the text before its first ``/`` (whole when it has none)."""
    return F.substring_index(doi, "/", 1)


def doi_prefix_report(res: DataFrame, period: str = "month") -> DataFrame:
    """``prefix, period, count``: resolutions per DOI prefix, the publisher-level view."""
    return RP.period_counts(res.withColumn("prefix", doi_prefix(F.col("doi"))), ["prefix"], period)


def new_domains_by_month(res: DataFrame) -> DataFrame:
    """``domain, month, count``: each domain in the month of its first resolution.

    Counted once per domain and month, then the earliest month per domain is
    kept with a grouped ``min_by``, so no domain's rows are gathered together.
    """
    monthly = RP.count_by(res.withColumn("month", F.trunc("date", "month")), "domain", "month")
    first = monthly.groupBy("domain").agg(
        F.min("month").alias("month"), F.min_by("count", "month").alias("count")
    )
    return first


def merge_doi_spellings(res: DataFrame) -> DataFrame:
    """``doi, spellings, main_spelling, count``: DOIs that differ only in letter case or an escaped slash.

    ``doi`` is the common form; ``main_spelling`` is the most resolved one,
    ties going to the first in code-point order.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    common = F.translate(F.regexp_replace("doi", "%2[Ff]", "/"), upper, upper.lower())
    counts = RP.count_by(res, "doi").withColumn("_common", common)
    merged = counts.groupBy("_common").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct(-F.col("count"), F.col("doi").alias("doi")))["doi"].alias("main_spelling"),
        F.sum("count").alias("count"),
    )
    return merged.withColumnRenamed("_common", "doi")


def referrer_class_by_status(res: DataFrame) -> DataFrame:
    """``period, class, status, count, share``: how each referrer class splits over statuses per month."""
    is_sentinel = F.col("domain_name").isin(*R.SENTINELS) & (F.col("suffix") == "")
    classed = RP.with_status(res).withColumn("class", F.when(is_sentinel, F.col("domain_name")).otherwise(F.lit("host")))
    counts = RP.count_by(RP.with_bucket(classed, "month"), "_bucket", "class", "status")
    totals = RP.sum_counts(counts, "_bucket", "class").withColumnRenamed("count", "_total")
    joined = counts.join(totals, ["_bucket", "class"])
    return joined.select(
        RP.labelled(joined, "month"), "class", "status", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def doi_counts_without_repeats(res: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """``doi, period, resolutions, count`` per month; ``count`` leaves out a client's quick repeats.

    ``res`` also has ``client`` and ``epoch_ms``. A resolution is a repeat if the
    same client asks for the same DOI again within ``gap_ms``. Time is cut into
    slots of that length: only the last instant of a slot can count, and only
    the next slot can hold its repeat, so plain aggregates by slot suffice and
    no client's history is gathered in one task.
    """
    slot = F.floor(F.col("epoch_ms") / gap_ms)
    slots = res.groupBy("client", "doi", F.trunc("date", "month").alias("date"), slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("epoch_ms").alias("_first"), F.max("epoch_ms").alias("_last")
    )
    none = F.lit(None)
    own = F.struct("_slot", "date", "_n", "_last", none.cast("bigint").alias("_next"))
    before = F.struct(
        (F.col("_slot") - 1).alias("_slot"),
        none.cast("date").alias("date"),
        none.cast("bigint").alias("_n"),
        none.cast("bigint").alias("_last"),
        F.col("_first").alias("_next"),
    )
    paired = slots.select("client", "doi", F.explode(F.array(own, before)).alias("_s")).select("client", "doi", "_s.*")
    known = paired.groupBy("client", "doi", "_slot").agg(*(F.max(c).alias(c) for c in ("date", "_n", "_last", "_next")))
    counts = F.col("_next").isNull() | (F.col("_next") - F.col("_last") > gap_ms)
    monthly = RP.with_bucket(known.where("_n is not null"), "month").groupBy("doi", "_bucket").agg(
        F.sum("_n").alias("resolutions"), F.count_if(counts).alias("count")
    )
    return monthly.select("doi", RP.labelled(monthly, "month"), "resolutions", "count")
