"""Writing reports as directories of one-line JSON arrays, and reading them back.

A report row ``(domain, period, count)`` is written as
``["quelvora.com","2013-1",123]``; nested top lists become
``["2013-1",[["quelvora.com",250],...]]`` and a ``domainList`` entry is a bare
JSON string. Each report is its own directory of part files, committed by
Spark's file output committer, which writes ``_SUCCESS`` only once every part is
in place; a directory without it is partial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resolog.functions.jsonlines import json_array, json_string, pairs_array

STRING, COUNT, TOP = "string", "count", "top"


def line_of(spec: list[tuple[str, str]]) -> Column:
    """A report row as JSON text; ``spec`` is ``[(column, kind), ...]``.

    A single string column renders as a bare JSON string.
    """
    if len(spec) == 1 and spec[0][1] == STRING:
        return json_string(F.col(spec[0][0]))
    return json_array(*(pairs_array(F.col(name), "domain", "count") if kind == TOP else F.col(name) for name, kind in spec))


def render(df: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """One ``value`` column of JSON text."""
    return df.select(line_of(spec).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column as text part files, replacing ``path``."""
    lines.write.mode("overwrite").text(path)


def write_report(df: DataFrame, spec: list[tuple[str, str]], path: str) -> None:
    write_lines(render(df, spec), path)


def parse_lines(lines: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Typed columns back from JSON report lines (the inverse of :func:`render`)."""
    if len(spec) == 1 and spec[0][1] == STRING:
        arr = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), "array<string>")
        return lines.select(arr[0].alias(spec[0][0]))
    arr = F.from_json(F.col("value"), "array<string>")
    out = []
    for i, (name, kind) in enumerate(spec):
        item = arr[i]
        if kind == COUNT:
            out.append(item.cast("bigint").alias(name))
        elif kind == TOP:
            pairs = F.from_json(item, "array<array<string>>")
            out.append(
                F.transform(
                    pairs, lambda p: F.struct(p[0].alias("domain"), p[1].cast("bigint").alias("count"))
                ).alias(name)
            )
        else:
            out.append(item.alias(name))
    return lines.select(*out)


def read_report(spark: SparkSession, path: str, spec: list[tuple[str, str]]) -> DataFrame:
    return parse_lines(spark.read.text(path), spec)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (``_SUCCESS`` present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a committed Spark output."""
    fs, hpath = _fs_and_path(spark, f"{pattern}/_SUCCESS")
    return [str(s.getPath().getParent().toString()) for s in fs.globStatus(hpath) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
