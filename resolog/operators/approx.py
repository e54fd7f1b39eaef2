"""Approximate analytics with bounded memory per group.

* Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each day's
  sketch is built once and months are unions of days, so a month re-count
  never rescans rows. ``lg_k = 14`` gives a relative standard error near 0.8%.
* Heavy hitters use the frequent-items sketch ``approx_top_k``: with ``M``
  tracked items its count error is at most ``3.5 / M`` of the group's rows, so
  ``M = 10000`` keeps every estimate within 0.035% of N while each partial
  aggregate holds at most ``M`` entries.
* Quantiles use ``percentile_approx`` whose rank error is at most ``n /
  accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resolog.operators import reports as RP

HLL_LG_K = 14
TOP_K_TRACKED = 10_000
QUANTILE_ACCURACY = 10_000


def approx_distinct_dois_by_month(res: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``period, estimate, resolutions``: distinct DOIs per month from daily sketches."""
    daily = res.groupBy("date").agg(
        F.hll_sketch_agg("doi", lg_k).alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    monthly = RP.with_bucket(daily, "month").groupBy("_bucket").agg(
        F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_n").alias("resolutions")
    )
    return monthly.select(
        RP.labelled(monthly, "month"), F.hll_sketch_estimate("_sketch").alias("estimate"), "resolutions"
    )


def approx_distinct_dois_by_domain(res: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``domain, estimate, count``: distinct DOIs each domain referred."""
    agg = res.groupBy("domain").agg(F.hll_sketch_agg("doi", lg_k).alias("_sketch"), F.count(F.lit(1)).alias("count"))
    return agg.select("domain", F.hll_sketch_estimate("_sketch").alias("estimate"), "count")


def approx_heavy_hitters(
    res: DataFrame,
    item: str = "domain",
    period: str = "month",
    support: float = 0.0075,
    k: int = 200,
    tracked: int = TOP_K_TRACKED,
) -> DataFrame:
    """``period, item, est_count`` for items holding at least ``support`` of a period.

    ``k`` must cover ``1 / support`` items; the sketch error ``3.5 / tracked``
    then decides how close to the cut an item may be and still be sorted right.
    """
    agg = RP.with_bucket(res, period).groupBy("_bucket").agg(
        F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    hits = agg.select("_bucket", "_n", F.explode("_top").alias("_e"))
    return hits.filter(F.col("_e.count") >= F.col("_n") * F.lit(support)).select(
        RP.labelled(hits, period), F.col("_e.item").alias(item), F.col("_e.count").alias("est_count")
    )


def approx_doi_count_quantiles(res: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``period, dois, p50, p90, p99`` of per-DOI resolution counts per month."""
    per_doi = RP.count_by(RP.with_bucket(res, "month"), "_bucket", "doi")
    agg = per_doi.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("dois"),
        F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        RP.labelled(agg, "month"),
        "dois",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
