"""Mixing document sources to target word budgets by subset-sum fitting.

Each source gets a target. Whole copies of the source fill it as far as they
go; the rest is fitted from counts of documents per exact length. A proportional
share of every length comes first, and a bounded-knapsack dynamic programme over
the lengths left closes the remaining gap. Which documents of a length are taken
follows a seeded hash of their id.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resolog.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Low bits of a draw that its slice leaves out: 1,024 slices.
SLICE_BITS = 54


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Share the total size among sources by weight, none above its cap.

    ``sizes`` holds ``source`` and ``source_size``. Sources in code-point order,
    null last, take ``weights`` in turn. What a capped source cannot take goes to
    the others by weight, so all uncapped targets are one level times the weight.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(everyone) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    cap = most_repeats * F.col("source_size").cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(whole)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    settled = ranked.withColumn("level", F.when(level <= F.col("cap") / F.col("weight"), level))
    lowest = F.first("level", ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least("cap", lowest * F.col("weight")), F.col("cap"))
    return settled.select("source", "source_size", target.alias("target"))


def fit_counts(lengths: list[int], counts: list[int], budget: int, seed: int = 0) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below.

    A proportional share of all documents is dealt along the ascending ``lengths``,
    so that a length held by one document has the same chance as others; ``seed``
    decides where the dealing starts. It stops short of the budget by at most
    twice the longest length, and the dynamic programme fills that gap. If no sum
    fits exactly, the gap is widened up to 64 times to find a better one.
    """
    total = sum(n * c for n, c in zip(lengths, counts, strict=True))
    if budget >= total:
        return list(counts)
    unreachable = budget % math.gcd(*lengths)
    for turn in range(4):
        share = max(0, budget - max(lengths) * 4**turn)
        taken = _fill_gap(lengths, counts, budget, share, total, seed)
        if not share or sum(n * t for n, t in zip(lengths, taken, strict=True)) == budget - unreachable:
            break
    return taken


def _fill_gap(lengths: list[int], counts: list[int], budget: int, share: int, total: int, seed: int) -> list[int]:
    """Deal out ``share`` of the ``total`` words in proportion, then fit documents into the rest of the budget."""
    dealt, taken = random.Random(seed).randrange(total), []
    for count in counts:
        taken.append((dealt + count * share) // total)
        dealt = (dealt + count * share) % total
    gap = budget - sum(n * c for n, c in zip(lengths, taken, strict=True))
    # For every sum, the packet of equal documents that reached it first.
    first, packets = np.full(gap + 1, -1, np.int32), []
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    order = [i for i in range(len(lengths)) if 0 < lengths[i] <= gap and taken[i] < counts[i]]
    random.Random(seed).shuffle(order)
    for i in order:
        spare, packet = min(counts[i] - taken[i], gap // lengths[i]), 1
        while spare > 0 and not reached[gap]:
            packet = min(packet, spare)
            words = packet * lengths[i]
            new = np.flatnonzero(reached[: gap + 1 - words] & ~reached[words:]) + words
            reached[new], first[new] = True, len(packets)
            packets.append((i, packet))
            spare, packet = spare - packet, packet * 2
        if reached[gap]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, packet = packets[first[at]]
        taken[i] += packet
        at -= packet * lengths[i]
    return taken


def _fit_source(seed: int, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    taken = fit_counts(rows["size"].tolist(), rows["n"].tolist(), int(rows["rest"].iloc[0]), seed)
    return rows.assign(picks=taken)[["source", "size", "picks"]]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: int = 3,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (all in words) to every row.

    ``taken`` is a multiple of ``size``, at most ``most_repeats`` times: the
    words that the mix takes from this document, repeats counted. Per source it
    sums up to the rounded target wherever lengths allow. A null source is a
    source of its own and comes last; null and empty texts have size 0 and take
    nothing. Equal ids stand or fall together. The same rows and seed give the
    same mix. Input columns with the names of added ones are replaced.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    keyed = docs.select(F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), id_col).alias("draw")).transform(saved)
    lengths = keyed.groupBy("source", "size").agg(F.count("*").alias("n")).transform(saved)
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")
    budgets = targets.withColumn("whole", whole).withColumn("rest", rest).transform(saved)

    fitted = (
        lengths.join(budgets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "size", "n", "rest")
        .groupBy("source")
        .applyInPandas(lambda rows: _fit_source(seed, rows), "source string, size bigint, picks bigint")
        .transform(saved)
    )
    last = _last_draws(keyed, fitted.where("picks > 0 and size > 0")).transform(saved)
    return _apply(docs, size, F.xxhash64(F.lit(seed), id_col), F.col(source_col), budgets, last)


def _last_draws(keyed: DataFrame, picks: DataFrame) -> DataFrame:
    """Per source and length, the draw of the last document taken.

    Documents are counted by slices of the draw first, so that only the slice
    that holds the last pick needs ranking.
    """
    picks = picks.select(F.col("source").alias("p_source"), F.col("size").alias("p_size"), "picks")
    same = F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size"))
    cut = keyed.withColumn("slice", F.shiftright("draw", SLICE_BITS))
    sliced = cut.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice"))
    edge = (
        sliced.withColumn("upto", upto)
        .join(picks, same)
        .where((F.col("upto") >= F.col("picks")) & (F.col("upto") - F.col("n") < F.col("picks")))
        .select("p_source", "p_size", F.col("slice").alias("p_slice"), (F.col("picks") - F.col("upto") + F.col("n")).alias("nth"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size").orderBy("draw"))
    return (
        cut.join(edge, same & (F.col("slice") == F.col("p_slice")))
        .withColumn("rank", rank)
        .where("rank = nth")
        .select(F.col("source").alias("last_source"), F.col("size").alias("last_size"), F.col("draw").alias("last_draw"))
    )


def _apply(docs: DataFrame, size: Column, draw: Column, source: Column, budgets: DataFrame, last: DataFrame) -> DataFrame:
    added = ["size", "source_size", "target", "taken"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.withColumns({"_size": size, "_draw": draw, "_source": source})
    budgets = budgets.withColumnsRenamed({"source": "_of", "source_size": "_all", "target": "_target", "whole": "_whole"})
    copies = F.col("_whole") + F.coalesce((F.col("_draw") <= F.col("last_draw")).cast("int"), F.lit(0))
    return (
        rows.join(budgets, F.col("_source").eqNullSafe(F.col("_of")))
        .join(last, F.col("_source").eqNullSafe(F.col("last_source")) & (F.col("_size") == F.col("last_size")), "left")
        .select(
            *kept,
            F.col("_size").alias("size"),
            F.col("_all").alias("source_size"),
            F.col("_target").alias("target"),
            (F.col("_size") * copies).cast("bigint").alias("taken"),
        )
    )
