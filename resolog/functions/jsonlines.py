"""Rendering report rows as one-line JSON arrays.

A row becomes a positional array in column order: strings are JSON strings and
counts stay numbers, e.g. ``["quelvora.com","2013-1",123]``. Elements are cast to
``variant`` so that one array can mix strings, numbers and nested lists; the
output is compact, escapes only the quote, the backslash and control
characters, and keeps other characters (non-ASCII included) as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _variant(c: Column) -> Column:
    return c.cast("variant")


def json_array(*cols: Column) -> Column:
    """One compact JSON array built from the given columns."""
    return F.to_json(F.array(*[_variant(c) for c in cols]))


def json_string(col: Column) -> Column:
    """A bare JSON string."""
    return F.to_json(_variant(col))


def pairs_array(items: Column, first: str, second: str) -> Column:
    """``array<struct>`` as ``[[first, second], ...]`` for nested report rows."""
    return F.transform(items, lambda e: F.array(_variant(e[first]), _variant(e[second])))
