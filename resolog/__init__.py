"""DOI resolution-log analytics on Spark.

Raw access-log lines become a typed table of resolutions (day, DOI, status and
the referring host split by public suffix); reports count them by DOI,
referring domain and status per day, month or year or over a whole range,
rank the top referrers, and list the domains seen. Every step is a DataFrame
transformation built from Spark's own expressions.
"""
