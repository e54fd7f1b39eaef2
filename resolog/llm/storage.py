"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from resolog.session import fresh_dir


def saved(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, with only the
    columns they need, and from a plan that knows nothing of earlier steps.
    """
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
