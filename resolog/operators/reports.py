"""Count reports, rankings and lookup lists over the resolutions table.

Every count is an exact row count with a partial (map-side) and a final phase,
so a key holding a third of all rows is reduced inside each map task before
the shuffle. Keys with no rows are not emitted. Periods are grouped by their
first day and labelled after the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resolog.functions import periods as P
from resolog.functions.status import normalize_status

# Defaults of the top-domains task: the 100 largest counts strictly above 100.
TOP_N = 100
TOP_THRESHOLD = 100


def count_by(df: DataFrame, *keys) -> DataFrame:
    """Rows per key: ``keys..., count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def sum_counts(df: DataFrame, *keys) -> DataFrame:
    """Roll a count table up to fewer keys."""
    return df.groupBy(*keys).agg(F.sum("count").alias("count"))


def with_bucket(res: DataFrame, period: str, name: str = "_bucket") -> DataFrame:
    return res.withColumn(name, P.bucket(F.col("date"), period))


def labelled(df: DataFrame, period: str, bucket: str = "_bucket") -> Column:
    return P.label(F.col(bucket), period).alias("period")


def with_status(res: DataFrame) -> DataFrame:
    """Replace ``status`` by its normalised form."""
    return res.withColumn("status", normalize_status(F.col("status")))


def period_counts(res: DataFrame, keys: list[str], period: str) -> DataFrame:
    """``keys..., period, count`` for one period grain."""
    counted = count_by(with_bucket(res, period), *keys, "_bucket")
    return counted.select(*keys, labelled(counted, period), "count")


def status_counts(res: DataFrame, period: str) -> DataFrame:
    return period_counts(with_status(res), ["status"], period)


def all_time_counts(res: DataFrame, keys: list[str]) -> DataFrame:
    return count_by(res, *keys)


def rank_within(
    counts: DataFrame,
    group: list[str],
    item: str,
    n: int,
    threshold: int | None = None,
    count: str = "count",
) -> DataFrame:
    """Top ``n`` items per group: count descending, then item ascending.

    Items need a count strictly above ``threshold`` when one is given. Adds
    ``rank`` (1, 2, ...). The ``rank <= n`` filter over ``row_number`` lets
    Spark cut each map partition to its own top ``n`` before the shuffle
    (a partial window group limit), so a group's shuffle volume is bounded by
    ``n`` times the number of map partitions, however many items it has.
    """
    if threshold is not None:
        counts = counts.filter(F.col(count) > threshold)
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_ranked(
    res: DataFrame, item: str, period: str, n: int = TOP_N, threshold: int | None = TOP_THRESHOLD
) -> DataFrame:
    """``period, rank, item, count`` per period."""
    counted = count_by(with_bucket(res, period), item, "_bucket")
    ranked = rank_within(counted, ["_bucket"], item, n, threshold)
    return ranked.select(labelled(ranked, period), F.col("rank").cast("int").alias("rank"), item, "count")


def nest_top(
    period_counts_by_bucket: DataFrame,
    item: str,
    period: str,
    n: int = TOP_N,
    threshold: int | None = TOP_THRESHOLD,
) -> DataFrame:
    """``period, top`` with ``top`` an ordered ``array<struct<item, count>>``.

    The input holds ``item, _bucket, count``. Every period with at least one row
    is listed; one with no qualifying item gets an empty list. Each collected
    list holds at most ``n`` entries, so no group grows with the data.
    """
    # The threshold comes last: every period keeps its list, and the counts are read once.
    ranked = rank_within(period_counts_by_bucket, ["_bucket"], item, n)
    lists = ranked.groupBy("_bucket").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col(item), F.col("count")))).alias("_ranked")
    )
    above = F.col("_ranked") if threshold is None else F.filter("_ranked", lambda e: e["count"] > threshold)
    top = F.transform(above, lambda e: F.struct(e[item].alias(item), e["count"].alias("count")))
    return lists.select(labelled(lists, period), top.alias("top"))


def top_domains_nested(res: DataFrame, period: str, n: int = TOP_N, threshold: int = TOP_THRESHOLD) -> DataFrame:
    counted = count_by(with_bucket(res, period), "domain", "_bucket")
    return nest_top(counted, "domain", period, n, threshold)


def domain_lists(res: DataFrame) -> DataFrame:
    """``list, key, domain_name`` for the three lookup lists.

    ``domainList`` keys every domain name, ``domainNameList`` every domain and
    ``fullDomainList`` every full domain, each with its domain name. One
    distinct over the three columns feeds three small distincts.
    """
    triples = res.select("full_domain", "domain", "domain_name").distinct()
    names = triples.select(F.lit("domainList").alias("list"), F.col("domain_name").alias("key"), "domain_name")
    domains = triples.select(F.lit("domainNameList").alias("list"), F.col("domain").alias("key"), "domain_name")
    fulls = triples.select(F.lit("fullDomainList").alias("list"), F.col("full_domain").alias("key"), "domain_name")
    return names.union(domains).union(fulls).distinct()
