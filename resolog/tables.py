"""Loading the input tables of a data folder.

A data folder holds one Parquet table per input: ``log_lines`` (one row per
log line, with its file name), ``log_files`` (the directory listing),
``suffix_rules`` (the public-suffix rule file, one row per line) and
``job_options`` (submitted run settings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "log_lines")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "log_files")


def suffix_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "suffix_rules")


def job_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "job_options")
