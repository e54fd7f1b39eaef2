"""The report tasks, their fixed order, output directories and row layouts."""

from __future__ import annotations

from resolog.sinks.reports import COUNT, STRING, TOP

# Tasks in the order a run performs them, whatever order was asked for.
TASK_ORDER = ["domainList", "status", "fullDomain", "domain", "domainName", "doi", "doiDomain", "topDomains"]

# The three lookup lists written by the domainList task, in order.
LIST_DIRECTORIES = ["domainList", "domainNameList", "fullDomainList"]

# Row layout of each per-period report: (column, kind) in output order.
PERIOD_REPORTS = {
    "status": [("status", STRING), ("period", STRING), ("count", COUNT)],
    "fullDomain": [("full_domain", STRING), ("period", STRING), ("count", COUNT)],
    "domain": [("domain", STRING), ("period", STRING), ("count", COUNT)],
    "domainName": [("domain_name", STRING), ("period", STRING), ("count", COUNT)],
    "doi": [("doi", STRING), ("period", STRING), ("count", COUNT)],
    "doiDomain": [("doi", STRING), ("domain", STRING), ("period", STRING), ("count", COUNT)],
    "topDomains": [("period", STRING), ("top", TOP)],
}

LIST_REPORTS = {
    "domainList": [("key", STRING)],
    "domainNameList": [("key", STRING), ("domain_name", STRING)],
    "fullDomainList": [("key", STRING), ("domain_name", STRING)],
}

# All-time counts: directory and row layout.
ALL_TIME_REPORTS = {
    "fullDomainCount": [("full_domain", STRING), ("count", COUNT)],
    "domainCount": [("domain", STRING), ("count", COUNT)],
    "domainNameCount": [("domain_name", STRING), ("count", COUNT)],
    "doiCount": [("doi", STRING), ("count", COUNT)],
    "doiDomainCount": [("doi", STRING), ("domain", STRING), ("count", COUNT)],
}


class UnknownTask(ValueError):
    """A task name outside :data:`TASK_ORDER`."""


def parse_tasks(tasks: str | list[str]) -> list[str]:
    """Requested tasks in run order; unknown names raise before any work.

    Names are case-sensitive and not trimmed; repeats are allowed and run once.
    """
    items = tasks.split(",") if isinstance(tasks, str) else list(tasks)
    unknown = [t for t in items if t not in TASK_ORDER]
    if unknown:
        raise UnknownTask(f"unknown task(s): {', '.join(repr(t) for t in unknown)}")
    return [t for t in TASK_ORDER if t in items]


def directories(tasks: list[str], period: str) -> list[str]:
    """Report directories a run writes, in order."""
    out = []
    for task in tasks:
        if task == "domainList":
            out.extend(LIST_DIRECTORIES)
        else:
            out.append(f"{task}-{period}")
    return out


def spec_for(directory: str) -> list[tuple[str, str]]:
    if directory in LIST_REPORTS:
        return LIST_REPORTS[directory]
    if directory in ALL_TIME_REPORTS:
        return ALL_TIME_REPORTS[directory]
    return PERIOD_REPORTS[directory.rsplit("-", 1)[0]]
