"""One globally sorted export of a report, replacing a concatenate-and-sort step.

Lines are range-partitioned and sorted in parallel, then checkpointed so that
partition boundaries are fixed. Positions come from each partition's row
offset (a table with one row per partition) plus the row's index inside its
partition, so numbering needs no single-task window. Text is written as
sorted part files, or, on request, as one file streamed from the already
sorted partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above this bit.
_PARTITION_SHIFT = 33


def _sorted(lines: DataFrame, column: str) -> DataFrame:
    """Lines in ascending byte order, written once so that the partitions and their order are fixed."""
    return lines.select(F.col(column).alias("line")).orderBy("line").checkpoint(eager=True)


def sorted_with_positions(lines: DataFrame, column: str = "value") -> DataFrame:
    """``position, line`` numbered 1, 2, ... in ascending byte order of ``line``."""
    return _numbered(_sorted(lines, column))


def _numbered(ordered: DataFrame) -> DataFrame:
    tagged = ordered.select(
        "line", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_id")
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    index = F.col("_id") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    joined = tagged.join(F.broadcast(offsets), "_pid")
    return joined.select((F.col("_offset") + index + 1).alias("position"), "line")


def export_sorted(lines: DataFrame, path: str, column: str = "value", single_file: bool = False) -> DataFrame:
    """Write the sorted lines to ``path`` and return ``position, line``."""
    ordered = _sorted(lines, column)
    text = ordered.select(F.col("line").alias("value"))
    (text.coalesce(1) if single_file else text).write.mode("overwrite").text(path)
    return _numbered(ordered)
