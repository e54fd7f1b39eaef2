-- Each distinct host of class host (from refclass) split at its longest
-- suffix of the suffix_rules table: host, subdomain, domain_name, suffix.
WITH suffixes AS (
    SELECT DISTINCT array_to_string(labels[k:], '.') AS suffix
    FROM (SELECT string_split(value, '.') AS labels
          FROM suffix_rules
          WHERE value <> '' AND NOT starts_with(value, '//') AND NOT starts_with(value, '!')) r,
         range(1, len(labels) + 1) t(k)
),
hosts AS (
    SELECT DISTINCT host, CASE WHEN ends_with(host, '.') THEN host[1:length(host) - 1] ELSE host END AS h
    FROM refclass WHERE class = 'host'
),
candidates AS (
    SELECT host, h, k, array_to_string(string_split(h, '.')[k:], '.') AS cand
    FROM hosts, range(1, len(string_split(h, '.')) + 1) t(k)
),
longest AS (
    SELECT host, h, coalesce(arg_min(c.cand, c.k) FILTER (WHERE s.suffix IS NOT NULL), '') AS suffix
    FROM candidates c LEFT JOIN suffixes s ON s.suffix = c.cand
    GROUP BY host, h
),
split AS (
    SELECT host,
           CASE WHEN suffix <> '' AND suffix = h THEN NULL
                ELSE CASE WHEN suffix = '' THEN h ELSE h[1:length(h) - length(suffix) - 1] END END AS rest,
           suffix
    FROM longest
)
SELECT host,
       CASE WHEN rest IS NULL THEN '' ELSE
           CASE WHEN strpos(rest, '.') > 0 THEN rest[1:length(rest) - length(string_split(rest, '.')[-1]) - 1] ELSE '' END
       END AS subdomain,
       CASE WHEN rest IS NULL THEN 'malformed' ELSE string_split(rest, '.')[-1] END AS domain_name,
       CASE WHEN rest IS NULL THEN '' ELSE suffix END AS suffix
FROM split
