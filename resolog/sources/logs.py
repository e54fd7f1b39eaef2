"""Access-log inputs: a table of lines or a directory of plain-text files.

Logs arrive as files named by month, ``access.log.YYYYMM.<tag>`` in older months
and ``access_log_YYYYMM_<tag>`` later. Servers log on their own clocks, so rows
near a month's end sit in the neighbouring month's file. A run therefore reads
the files of its months padded by one month on each side, then keeps rows by
their own date. Error logs (``error_log_...``) never match.

Two physical forms are supported:

* a table with columns ``log_file`` and ``value`` (one row per line), filtered
  by file name; the ``startswith('access')`` conjunct is implied by the name
  pattern and reaches the Parquet scan as a pushed filter;
* a directory of text files, read through one brace glob that lists only the
  wanted months, so other files are never opened.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resolog.functions.periods import add_months, month_ordinal, month_start

# ``access?log?YYYYMM*`` with each ``?`` exactly one character.
ACCESS_FILE_PATTERN = "^access.log.([0-9]{6})"
ACCESS_ANY_PATTERN = "^access.log."


class MissingLogMonth(RuntimeError):
    """A month inside the requested range has no log file."""


def is_access_file(name: Column) -> Column:
    """Name matches ``access?log?*``; the prefix test is pushed to the scan."""
    return name.startswith("access") & name.rlike(ACCESS_ANY_PATTERN)


def _name_yyyymm(name: Column) -> Column:
    """``YYYYMM`` of a month-named access file as an integer, else null.

    The pattern fixes its position: six characters ``access``, one, three
    ``log``, one, then the six digits.
    """
    yyyymm = F.substring(name, 12, 6).try_cast("int")
    month = yyyymm % 100
    named = name.startswith("access") & name.rlike(ACCESS_FILE_PATTERN) & (month >= 1) & (month <= 12)
    return F.when(named, yyyymm)


def file_month(name: Column) -> Column:
    """First day of the ``YYYYMM`` month in an access file name, else null."""
    yyyymm = _name_yyyymm(name)
    return F.make_date((yyyymm / 100).cast("int"), yyyymm % 100, F.lit(1))


def padded_window(first_month: _dt.date, last_month: _dt.date) -> tuple[_dt.date, _dt.date]:
    return add_months(first_month, -1), add_months(last_month, 1)


def in_file_months(name: Column, first_month: _dt.date, last_month: _dt.date) -> Column:
    """Access file named for a month of the range (integer compare)."""
    low, high = first_month.strftime("%Y%m"), last_month.strftime("%Y%m")
    # Implied by the exact test below, and simple enough for the scan to skip row groups by.
    usual = [(name >= f"access{mark}{low}") & (name < f"access{mark}{high}~") for mark in (".log.", "_log_")]
    other = ~name.startswith("access.log.") & ~name.startswith("access_log_")
    return name.startswith("access") & (usual[0] | usual[1] | other) & _name_yyyymm(name).between(int(low), int(high))


def in_file_window(name: Column, first_month: _dt.date, last_month: _dt.date) -> Column:
    """Access file whose name month lies in the padded window."""
    return in_file_months(name, *padded_window(first_month, last_month))


def access_lines(lines: DataFrame) -> DataFrame:
    """Rows of every access file, with no month restriction."""
    return lines.filter(is_access_file(F.col("log_file")))


def window_lines(lines: DataFrame, first_month: _dt.date, last_month: _dt.date) -> DataFrame:
    """Rows of the access files of the padded month window."""
    return lines.filter(in_file_window(F.col("log_file"), first_month, last_month))


def window_glob(inputdir: str, first_month: _dt.date, last_month: _dt.date) -> str:
    """One brace glob naming every month of the padded window.

    A single glob tolerates missing padding months, whereas a list of globs
    fails on the first one that matches nothing.
    """
    lo, hi = padded_window(first_month, last_month)
    months = [
        month_start(o).strftime("%Y%m")
        for o in range(month_ordinal(lo.year, lo.month), month_ordinal(hi.year, hi.month) + 1)
    ]
    base = inputdir if inputdir.endswith("/") else inputdir + "/"
    return f"{base}access?log?{{{','.join(months)}}}*"


def read_log_dir(
    spark: SparkSession, inputdir: str, first_month: _dt.date, last_month: _dt.date, check: bool = True
) -> DataFrame:
    """Lines of the window's text files as ``(log_file, value)``.

    With ``check`` the listing must hold a file for every month inside the
    range (blank files count); padding months may be missing.
    """
    df = spark.read.text(window_glob(inputdir, first_month, last_month)).select(
        F.col("_metadata.file_name").alias("log_file"), F.col("value")
    )
    if check:
        names = [p.rsplit("/", 1)[-1] for p in df.inputFiles()]
        listing = spark.createDataFrame([(n,) for n in names], "file_name string")
        require_months(listing, first_month, last_month)
    return df


def select_log_files(files: DataFrame, first_month: _dt.date, last_month: _dt.date) -> DataFrame:
    """Files a run must read: ``file_name, month, padding, size_bytes``.

    ``files`` is a directory listing with ``file_name`` and ``size_bytes``.
    Raises :class:`MissingLogMonth` when a month inside the range has no file.
    """
    selected = files.filter(in_file_window(F.col("file_name"), first_month, last_month)).select(
        "file_name",
        file_month(F.col("file_name")).alias("month"),
        (
            (file_month(F.col("file_name")) < F.lit(first_month))
            | (file_month(F.col("file_name")) > F.lit(last_month))
        ).alias("padding"),
        "size_bytes",
    )
    require_months(files, first_month, last_month)
    return selected


def named_months(files: DataFrame, column: str = "file_name") -> list[_dt.date]:
    """Months that access files are named for, in order (one row per month reaches the driver)."""
    months = files.filter(is_access_file(F.col(column))).select(file_month(F.col(column)).alias("month")).distinct()
    return sorted(row["month"] for row in months.collect() if row["month"])


def require_months(files: DataFrame, first_month: _dt.date, last_month: _dt.date) -> None:
    """Raise unless every month of the range has at least one access file."""
    present = set(named_months(files))
    wanted = [
        month_start(o)
        for o in range(
            month_ordinal(first_month.year, first_month.month), month_ordinal(last_month.year, last_month.month) + 1
        )
    ]
    missing = [m for m in wanted if m not in present]
    if missing:
        raise MissingLogMonth("no log file for month(s) " + ", ".join(m.strftime("%Y-%m") for m in missing))
