"""Splitting host names at their longest public suffix.

The suffix set is closed under taking trailing parts, so the longest suffix of
a host is found by asking, for each label depth ``k``, whether the host's last
``k`` labels form a suffix; the deepest hit wins. Each depth is one left
equi-join against the (small) rows of that depth. When the suffix set is below
a row limit it is broadcast, so the fact table is never shuffled. Above the
limit each distinct host is matched once and the results are joined back; keys
that hold many rows, such as ``com`` or a busy host, are never shuffled on.

Results: ``suffix`` is the longest match (empty when the last label is not a
suffix); ``domain_name`` is the label left of it, or the last label whole when
there is no suffix; ``subdomain`` is everything further left. A host that is
itself a suffix (``co.uk``) is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resolog.functions.referrers import HOST, MALFORMED
from resolog.session import written

# Row limit for broadcasting the suffix set; a full public suffix list has
# about ten thousand rules, a few hundred kilobytes.
MAX_BROADCAST_SUFFIXES = 2_000_000

# A key is frequent if it holds more than this share of the rows, so at most
# ten thousand keys are.
FREQUENT_SHARE = 1 / 10_000


def suffix_depth_and_size(suffixes: DataFrame) -> tuple[int, int]:
    """Deepest suffix and an upper bound on the number of suffixes.

    Counted before deduplication, so the answer needs no shuffle; the bound is
    what the broadcast decision needs.
    """
    row = suffixes.agg(F.max("labels").alias("depth"), F.count(F.lit(1)).alias("n")).first()
    return int(row["depth"] or 0), int(row["n"] or 0)


def attach_suffix(
    df: DataFrame,
    host: Column,
    suffixes: DataFrame,
    out: str = "suffix",
    max_broadcast_rows: int = MAX_BROADCAST_SUFFIXES,
) -> DataFrame:
    """Add column ``out``: the longest suffix of ``host`` (one trailing dot removed)."""
    depth, size = suffix_depth_and_size(suffixes)
    bare = F.when(host.endswith("."), F.substring(host, F.lit(1), F.length(host) - 1)).otherwise(host)
    result = df.withColumn("_h", bare)
    # A key of k labels can only equal a suffix of k labels, so every depth
    # probes the same table and Spark builds and ships one broadcast.
    side = suffixes.select(F.col("suffix").alias("_sfx")).distinct()
    if size > max_broadcast_rows:
        return _attach_by_distinct_host(result, side, depth, out)
    side = F.broadcast(side)
    keep = [F.col(c) for c in result.columns]
    hits = []
    for k in range(depth, 0, -1):
        alias = f"_sfx{k}"
        result = result.join(side.alias(alias), F.substring_index(F.col("_h"), ".", -k) == F.col(f"{alias}._sfx"), "left")
        hits.append(F.col(f"{alias}._sfx"))
    longest = F.coalesce(*hits, F.lit("")) if hits else F.lit("")
    return result.select(*keep, longest.alias(out))


def join_frequent_apart(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, unique in ``right``, where a few keys may hold most rows of ``left``.

    Rows of frequent keys stay where they are and meet a broadcast of at most
    ``1 / FREQUENT_SHARE`` rows; rows without a key meet nothing; only the
    others are shuffled. ``left`` is read several times and should be a stored table.
    """
    keyed = left.where(F.col(key).isNotNull())
    least = keyed.count() * FREQUENT_SHARE
    frequent = written(keyed.groupBy(key).count().where(F.col("count") > least).select(key), "frequent-keys")
    met = F.broadcast(right.join(F.broadcast(frequent), key, "left_semi"))
    often = keyed.join(F.broadcast(frequent), key, "left_semi").join(met, key, "left")
    seldom = keyed.join(F.broadcast(frequent), key, "left_anti").join(right, key, "left")
    unkeyed = left.where(F.col(key).isNull())
    return often.unionByName(seldom).unionByName(unkeyed, allowMissingColumns=True)


def _attach_by_distinct_host(df: DataFrame, suffixes: DataFrame, depth: int, out: str) -> DataFrame:
    """:func:`attach_suffix` for a suffix set too large to broadcast."""
    rows = written(df, "classified-rows")
    hosts = rows.select("_h").where(F.col("_h").isNotNull()).distinct()
    tails = F.expr(f"transform(sequence(1, least({max(depth, 1)}, size(split(_h, '[.]')))), k -> substring_index(_h, '.', -k))")
    ends = written(hosts.select("_h", F.explode(tails).alias("_sfx")), "host-endings")
    known = join_frequent_apart(ends, suffixes.withColumn("_known", F.lit(True)), "_sfx").where("_known")
    longest = known.groupBy("_h").agg(F.max_by("_sfx", F.length("_sfx")).alias(out))
    joined = join_frequent_apart(rows, written(longest, "host-suffixes"), "_h")
    return joined.select(*df.columns, F.coalesce(out, F.lit("")).alias(out))


def split_at_suffix(cls: Column, bare_host: Column, suffix: Column) -> Column:
    """Struct ``(subdomain, domain_name, suffix)`` for a classified referrer.

    Sentinel classes give ``('', class, '')``; a host that is itself a suffix
    gives the malformed sentinel.
    """
    rest = F.when(suffix == "", bare_host).otherwise(
        F.substring(bare_host, F.lit(1), F.length(bare_host) - F.length(suffix) - 1)
    )
    name = F.substring_index(rest, ".", -1)
    sub = F.when(F.instr(rest, ".") > 0, F.substring(rest, F.lit(1), F.length(rest) - F.length(name) - 1)).otherwise(
        F.lit("")
    )
    whole = (cls == HOST) & (suffix != "") & (suffix == bare_host)
    sentinel_name = F.when(cls == HOST, F.lit(MALFORMED)).otherwise(cls)
    is_sentinel = (cls != HOST) | whole
    return F.struct(
        F.when(is_sentinel, F.lit("")).otherwise(sub).alias("subdomain"),
        F.when(is_sentinel, sentinel_name).otherwise(name).alias("domain_name"),
        F.when(is_sentinel, F.lit("")).otherwise(suffix).alias("suffix"),
    )


def domain_columns(subdomain: Column, domain_name: Column, suffix: Column) -> list[Column]:
    """``domain`` and ``full_domain`` as reports key them.

    ``domain`` is ``name.suffix`` even when the suffix is empty, so sentinels
    read ``no-reffer.``; ``full_domain`` prefixes a non-empty subdomain.
    """
    domain = F.concat(domain_name, F.lit("."), suffix)
    full = F.when(subdomain != "", F.concat(subdomain, F.lit("."), domain)).otherwise(domain)
    return [domain.alias("domain"), full.alias("full_domain")]


def split_hosts(hosts: DataFrame, suffixes: DataFrame, column: str = "host") -> DataFrame:
    """``host, subdomain, domain_name, suffix`` for each row of ``hosts``."""
    with_sfx = attach_suffix(hosts.select(F.col(column).alias("host")), F.col("host"), suffixes)
    parts = split_at_suffix(F.lit(HOST), F.col("_h"), F.col("suffix"))
    return with_sfx.select("host", parts.alias("p")).select("host", "p.*")
