"""The public-suffix set used to split host names.

Rules come one per line in the layout of a public suffix list. Values are taken
verbatim (no trimming, no case change); empty values and those starting with
``//`` or ``!`` are skipped, so exception rules add nothing and ``*`` is an
ordinary label. Every trailing part of a rule is a suffix too: ``a.b.c`` gives
``a.b.c``, ``b.c`` and ``c``. The resulting set is closed under taking trailing
parts, which is what lets :mod:`resolog.operators.hosts` find the longest
suffix with one equality lookup per label depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suffix_set(rules: DataFrame, column: str = "value") -> DataFrame:
    """``suffix string, labels int``, one row per distinct suffix."""
    rule = F.col(column)
    kept = rules.filter((rule != "") & ~rule.startswith("//") & ~rule.startswith("!"))
    labels = F.split(rule, "\\.", -1)
    trailing = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.struct(F.array_join(F.slice(labels, -k, k), ".").alias("suffix"), k.alias("labels")),
    )
    return kept.select(F.inline(trailing)).distinct()


def read_rule_file(spark, path: str) -> DataFrame:
    """Rule lines of a plain-text suffix list as a ``value`` column."""
    return spark.read.text(path)
