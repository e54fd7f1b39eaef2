"""A plain-Python reading of the log rules, written independently of the
Spark expressions, used as the expected answer on small tables."""

from __future__ import annotations

import datetime as dt

ZONES = {"EST": -300, "EDT": -240, "CST": -360, "CDT": -300, "MST": -420, "MDT": -360, "PST": -480, "PDT": -420, "GMT": 0, "UTC": 0}
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
SCHEMES = ("http", "https", "ftp", "file", "jar")


def _field_ends(s: str, p: int) -> list[int]:
    """End positions (exclusive) of every field reading at ``p``, longest first."""
    n = len(s)
    if p >= n:
        return []
    if s[p] == '"':
        q = s.find('"', p + 1)
        return [q + 1] if q != -1 else []
    ends = []
    # Three or more characters: no quote at the ends, no space inside.
    q = p + 1
    while q < n and s[q] != " ":
        q += 1
    # s[p+1:q] has no space; the last character may be s[q] (a space) or before.
    for last in range(min(q, n - 1), p + 1, -1):
        if last - p + 1 >= 3 and s[last] != '"' and " " not in s[p + 1 : last]:
            ends.append(last + 1)
    for length in (2, 1):
        if p + length <= n and '"' not in s[p : p + length]:
            ends.append(p + length)
    return sorted(set(ends), reverse=True)


def split_line(value: str) -> list[str] | None:
    if value.endswith("\r"):
        value = value[:-1]
    if "\n" in value or "\r" in value:
        return None

    def walk(p: int, k: int) -> list[str] | None:
        for end in _field_ends(value, p):
            field = value[p:end]
            if k == 9:
                if end == len(value):
                    return [field]
                continue
            if end < len(value) and value[end] == " ":
                rest = walk(end + 1, k + 1)
                if rest is not None:
                    return [field] + rest
        return None

    fields = walk(0, 1)
    if fields is None:
        return None
    return [f[1:-1] if f.startswith('"') else f for f in fields]


def _digits(s: str, n: int) -> int | None:
    return int(s) if len(s) == n and s.isascii() and s.isdigit() else None


def parse_time(text: str) -> int | None:
    """Epoch milliseconds, or None."""
    parts = text.split(" ")
    try:
        if len(parts) >= 6 and parts[0] in WEEKDAYS and parts[1] in MONTHS:
            day = _digits(parts[2], 2)
            hms = parts[3].split(":")
            zone = parts[4]
            year = _digits(parts[5][:4], 4)
            if len(hms) != 3 or None in (day, year) or any(_digits(x, 2) is None for x in hms):
                return None
            if zone in ZONES:
                offset = ZONES[zone]
            elif len(zone) == 5 and zone[0] in "+-" and _digits(zone[1:], 4) is not None:
                hh, mm = int(zone[1:3]), int(zone[3:5])
                if hh > 23 or mm > 59:
                    return None
                offset = (1 if zone[0] == "+" else -1) * (hh * 60 + mm)
            else:
                return None
            local = dt.datetime(year, MONTHS.index(parts[1]) + 1, day, *[int(x) for x in hms])
        else:
            head = text[:23]
            if len(head) < 23 or head[4] != "-" or head[7] != "-" or head[10] != " " or head[19] != ".":
                return None
            y, mo, d = _digits(head[0:4], 4), _digits(head[5:7], 2), _digits(head[8:10], 2)
            h, mi, se, ms = _digits(head[11:13], 2), _digits(head[14:16], 2), _digits(head[17:19], 2), _digits(head[20:23], 3)
            if head[13] != ":" or head[16] != ":" or None in (y, mo, d, h, mi, se, ms):
                return None
            zone = text[23:28]
            if zone[:1] == "Z":
                offset = 0
            elif len(zone) == 5 and zone[0] in "+-" and _digits(zone[1:], 4) is not None:
                hh, mm = int(zone[1:3]), int(zone[3:5])
                if hh > 23 or mm > 59:
                    return None
                offset = (1 if zone[0] == "+" else -1) * (hh * 60 + mm)
            else:
                return None
            local = dt.datetime(y, mo, d, h, mi, se, ms * 1000)
    except ValueError:
        return None
    return round((local - dt.timedelta(minutes=offset) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def _blank(c: str) -> bool:
    return ord(c) <= 0x20


def classify(ref: str) -> tuple[str, str | None]:
    if all(_blank(c) for c in ref):
        return "no-reffer", None
    if ref.startswith("file:"):
        return "local-file", None
    t = ref
    while t and _blank(t[0]):
        t = t[1:]
    while t and _blank(t[-1]):
        t = t[:-1]
    colon = t.find(":")
    scheme = t[:colon].lower() if colon > 0 else ""
    if scheme not in SCHEMES or not t[colon + 1 :].startswith("//"):
        return "malformed", None
    rest = t[colon + 3 :]
    cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i != -1], default=len(rest))
    authority = rest[:cut]
    hostport = authority.rpartition("@")[2]
    if hostport.startswith("["):
        close = hostport.find("]")
        if close == -1:
            return "malformed", None
        tail = hostport[close + 1 :]
        if tail and not (tail[0] == ":" and all(c in "0123456789" for c in tail[1:])):
            return "malformed", None
        return "ip-address", None
    host, _, port = hostport.partition(":")
    if host == "" or not all(c in "0123456789" for c in port):
        return "malformed", None
    last = host.split(".")[-1]
    if last and all(c in "0123456789" for c in last):
        return "ip-address", None
    return "host", host.lower()


def suffix_set(rules: list[str]) -> set[str]:
    out = set()
    for r in rules:
        if r == "" or r.startswith("//") or r.startswith("!"):
            continue
        labels = r.split(".")
        for k in range(1, len(labels) + 1):
            out.add(".".join(labels[-k:]))
    return out


def split_host(host: str, suffixes: set[str]) -> tuple[str, str, str]:
    h = host[:-1] if host.endswith(".") else host
    labels = h.split(".")
    suffix = ""
    for k in range(len(labels), 0, -1):
        cand = ".".join(labels[-k:])
        if cand in suffixes:
            suffix = cand
            break
    if suffix == h:
        return "", "malformed", ""
    rest = labels[: len(labels) - len(suffix.split("."))] if suffix else labels
    return ".".join(rest[:-1]), rest[-1], suffix


def resolutions(rows, rules, first: dt.date, last_exclusive: dt.date, with_file: bool = False, zone=None):
    """Rows of the rules' reading; days in UTC, or in ``zone`` (a tzinfo) when given."""
    sfx = suffix_set(rules)
    out = []
    for log_file, value in rows:
        fields = split_line(value)
        if fields is None:
            continue
        ms = parse_time(fields[2])
        if ms is None:
            continue
        if zone is None:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)
        else:
            instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
            day = instant.astimezone(zone).date()
        if not (first <= day < last_exclusive):
            continue
        cls, host = classify(fields[8])
        sub, name, suffix = split_host(host, sfx) if cls == "host" else ("", cls, "")
        domain = f"{name}.{suffix}"
        full = f"{sub}.{domain}" if sub else domain
        row = (day, fields[6], fields[7], sub, name, suffix, domain, full)
        out.append(((log_file,) + row) if with_file else row)
    return out
