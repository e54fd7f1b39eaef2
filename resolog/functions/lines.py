"""Column expressions for the nine-field access-log line layout.

A line is exactly nine fields joined by single spaces. A field is one of

* a double-quoted string with no quote inside (spaces allowed, may be empty);
* one or two characters, none of them a double quote;
* three or more characters whose first and last are not a double quote and
  which hold no space except possibly as the first or last character.

When several splits fit, earlier fields take the longer reading. Fields 3, 7, 8
and 9 are the timestamp, DOI, status and referrer; a quoted field loses its
quotes and every other field is kept verbatim.

The whole check and the extraction run as one anchored Java regular expression
inside a single ``regexp_replace`` per row, so the work stays in generated JVM
code and is evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a field may never hold: the quote is structural and a line
# terminator means two requests were run together.
_NOT_QUOTE = '[^"\\r\\n]'
_NOT_SPACE = "[^ \\r\\n]"

# Bare (unquoted) field, longest reading first: three or more characters, then
# two, then one. Java tries alternatives in order and a greedy star from its
# longest match down, which gives "earlier fields take the longer reading".
_BARE = f"{_NOT_QUOTE}{_NOT_SPACE}*{_NOT_QUOTE}|{_NOT_QUOTE}{{1,2}}"
_QUOTED_INNER = f"{_NOT_QUOTE}*"


def _field(capture: bool) -> str:
    if capture:
        # Two groups: the inside of a quoted field, or a bare field.
        return f'(?:"({_QUOTED_INNER})"|({_BARE}))'
    return f'(?:"{_QUOTED_INNER}"|(?:{_BARE}))'


def _line_pattern() -> str:
    fields = []
    for position in range(1, 10):
        if position == 1:
            # Field 1 is captured whole; it is never empty, so an empty first
            # part marks a line that did not fit.
            fields.append(f'("{_QUOTED_INNER}"|{_BARE})')
        else:
            fields.append(_field(position in (3, 7, 8, 9)))
    body = " ".join(fields)
    # Either the whole line fits, or the fallback swallows it so that the
    # replacement below yields only empty parts.
    return f"^(?:{body}\\z|[\\s\\S]*)"


LINE_PATTERN = _line_pattern()

# Group numbers: 1 is field 1; fields 3, 7, 8, 9 each own two groups (quoted
# inside, bare) in that order.
_REPLACEMENT = "$1\n$2$3\n$4$5\n$6$7\n$8$9"


def strip_one_trailing_cr(value: Column) -> Column:
    """Drop one trailing carriage return, as left by files written on Windows."""
    return F.regexp_replace(value, "\\r\\z", "")


def line_parts(value: Column) -> Column:
    """Array of five strings: field 1, then fields 3, 7, 8 and 9 unquoted.

    Field 1 is empty exactly when the line does not fit the layout; use
    :func:`parts_ok` to test it.
    """
    return F.split(F.regexp_replace(strip_one_trailing_cr(value), LINE_PATTERN, _REPLACEMENT), "\n")


def client(parts: Column) -> Column:
    """Field 1, the client address, without enclosing quotes."""
    first = parts.getItem(0)
    return F.when(first.startswith('"'), F.substring(first, F.lit(2), F.length(first) - 2)).otherwise(first)


def parts_ok(parts: Column) -> Column:
    return parts.getItem(0) != F.lit("")


def time_text(parts: Column) -> Column:
    return parts.getItem(1)


def doi(parts: Column) -> Column:
    return parts.getItem(2)


def status(parts: Column) -> Column:
    return parts.getItem(3)


def referrer(parts: Column) -> Column:
    return parts.getItem(4)
