"""Command-line entry for the report job.

    python -m resolog --inputdir hdfs:///logs/resolution/ --outputdir hdfs:///reports/run1/ \\
        --startdate 2012-10 --enddate 2012-10 --period month \\
        --tasks domainList,status,domain --rules hdfs:///config/public_suffix_list.dat

Each option may instead come from the Spark conf as ``spark.resolog.<name>``
(for example through ``spark-submit --conf``). ``period`` defaults to
``month`` and ``zone`` to ``UTC``. The log directory holds plain-text access
logs named by month; the rules file is a public-suffix list.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from resolog.functions.periods import parse_month
from resolog.plans.job import run_reports
from resolog.sources.logs import read_log_dir
from resolog.sources.suffixes import read_rule_file, suffix_set

PREFIX = "spark.resolog."
OPTIONS = ("inputdir", "outputdir", "startdate", "enddate", "period", "tasks", "rules", "zone")
DEFAULTS = {"period": "month", "zone": "UTC"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m resolog", description="Run the DOI resolution report job.")
    for name in OPTIONS:
        parser.add_argument(f"--{name}")
    args = vars(parser.parse_args(argv))
    spark = SparkSession.builder.appName("resolog-reports").getOrCreate()
    conf = spark.sparkContext.getConf()

    def opt(name: str) -> str:
        value = args.get(name) or conf.get(PREFIX + name, DEFAULTS.get(name))
        if value is None:
            raise SystemExit(f"missing option --{name} (or {PREFIX}{name})")
        return value

    first, last = parse_month(opt("startdate")), parse_month(opt("enddate"))
    lines = read_log_dir(spark, opt("inputdir"), first, last)
    rules = suffix_set(read_rule_file(spark, opt("rules")))
    result = run_reports(spark, lines, rules, first, last, opt("period"), opt("tasks"), opt("outputdir"), opt("zone"))
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
