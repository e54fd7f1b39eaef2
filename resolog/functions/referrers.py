"""Column expressions that classify referrer URLs.

The first matching rule wins:

1. empty, or only spaces, tabs and other control characters: ``no-reffer``
   (the historical spelling is part of the report format);
2. starts with ``file:`` exactly: ``local-file``;
3. otherwise, with surrounding whitespace ignored, it must be ``scheme:rest``
   with scheme (any case) one of http, https, ftp, file, jar, mailto. Except for
   mailto, ``rest`` starts with ``//`` and the authority runs to the first
   ``/``, ``?`` or ``#``: optional ``userinfo@``, host, optional ``:port``.
   A non-numeric port, an empty host, mailto or anything else: ``malformed``;
4. a bracketed host, or one whose last dot-separated label is all digits:
   ``ip-address``;
5. otherwise the class is ``host`` and the host is kept lower-cased, with any
   trailing dot, to be split by public suffix later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_REFERRER = "no-reffer"
LOCAL_FILE = "local-file"
MALFORMED = "malformed"
IP_ADDRESS = "ip-address"
HOST = "host"

# The sentinel classes, which stand in for a domain name in every report.
SENTINELS = (NO_REFERRER, LOCAL_FILE, MALFORMED, IP_ADDRESS)

# Java's String.trim() notion of whitespace: every code point up to U+0020.
_EDGE_BLANKS = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
_ONLY_BLANKS = "^[\\x00-\\x20]*\\z"
# Schemes that carry an authority part.
_AUTHORITY = "^(?i:https?|ftp|file|jar)://([^/?#]*)"


def _trim_blanks(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def host_port(referrer: Column) -> Column:
    """``host[:port]`` of an authority-bearing URL, else the empty string.

    Surrounding blanks are ignored and userinfo ends at the last ``@`` of the
    authority. Empty means the referrer cannot name a host.
    """
    authority = F.regexp_extract(_trim_blanks(referrer), _AUTHORITY, 1)
    return F.regexp_replace(authority, "^[\\s\\S]*@", "")


def classify(referrer: Column, hostport: Column) -> Column:
    """Struct ``(class, host)`` from a referrer and its :func:`host_port`.

    ``host`` is the lower-cased candidate host; read it through
    :func:`host_of`, which keeps it only for class ``host``.
    """
    bracketed = hostport.startswith("[")
    bracket_host = F.regexp_extract(hostport, "^(\\[[^\\]]*\\])", 1)
    bracket_tail = F.substring(hostport, F.length(bracket_host) + 1, 1 << 30)
    bracket_ok = (bracket_host != "") & bracket_tail.rlike("^(:[0-9]*)?\\z")
    plain_host = F.substring_index(hostport, ":", 1)
    plain_port = F.substring(hostport, F.length(plain_host) + 2, 1 << 30)
    plain_ok = (plain_host != "") & plain_port.rlike("^[0-9]*\\z")
    numeric_last_label = F.substring_index(plain_host, ".", -1).rlike("^[0-9]+\\z")

    cls = (
        F.when(referrer.rlike(_ONLY_BLANKS), F.lit(NO_REFERRER))
        .when(referrer.startswith("file:"), F.lit(LOCAL_FILE))
        .when(hostport == "", F.lit(MALFORMED))
        .when(bracketed, F.when(bracket_ok, F.lit(IP_ADDRESS)).otherwise(F.lit(MALFORMED)))
        .when(~plain_ok, F.lit(MALFORMED))
        .when(numeric_last_label, F.lit(IP_ADDRESS))
        .otherwise(F.lit(HOST))
    )
    return F.struct(cls.alias("class"), F.lower(plain_host).alias("host"))


def host_of(classified: Column) -> Column:
    """The host of a :func:`classify` struct, null unless its class is ``host``."""
    return F.when(classified["class"] == HOST, classified["host"])


def referrer_class_and_host(referrer: Column) -> Column:
    """Struct ``(class, host)`` straight from a referrer column, host null unless class is host."""
    c = classify(referrer, host_port(referrer))
    return F.struct(c["class"].alias("class"), host_of(c).alias("host"))
