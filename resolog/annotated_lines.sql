-- Every access-log line (files named access?log?...) with the outcome of the
-- layout and timestamp checks, computed in DuckDB from the log_lines table:
-- log_file, value, layout_ok, time_text, doi, status, referrer, epoch_ms, day (UTC).
WITH access AS (
    SELECT log_file, value,
           CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v
    FROM log_lines
    WHERE regexp_matches(log_file, '^access.log.')
),
fields AS (
    SELECT log_file, value, regexp_extract(
               v,
               '^("[^"\r\n]*"|[^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2}) (?:"[^"\r\n]*"|[^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2}) (?:"([^"\r\n]*)"|([^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2})) (?:"[^"\r\n]*"|[^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2}) (?:"[^"\r\n]*"|[^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2}) (?:"[^"\r\n]*"|[^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2}) (?:"([^"\r\n]*)"|([^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2})) (?:"([^"\r\n]*)"|([^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2})) (?:"([^"\r\n]*)"|([^"\r\n][^ \r\n]*[^"\r\n]|[^"\r\n]{1,2}))\z',
               ['f1', 'tq', 'tb', 'dq', 'db', 'sq', 'sb', 'rq', 'rb']
           ) AS m
    FROM access
),
kept AS (
    SELECT log_file, value, m.f1 <> '' AS layout_ok,
           m.tq || m.tb AS time_text, m.dq || m.db AS doi, m.sq || m.sb AS status, m.rq || m.rb AS referrer
    FROM fields
),
stamp_parts AS (
    SELECT time_text,
           regexp_extract(time_text,
               '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (EST|EDT|CST|CDT|MST|MDT|PST|PDT|GMT|UTC|[+-][0-9]{4}) ([0-9]{4})',
               ['mon', 'd', 'h', 'mi', 's', 'z', 'y']) AS a,
           regexp_extract(time_text,
               '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})(Z|[+-][0-9]{4})',
               ['y', 'm', 'd', 'h', 'mi', 's', 'ms', 'z']) AS b
    FROM (SELECT DISTINCT time_text FROM kept WHERE layout_ok)
),
stamp_fields AS (
    SELECT time_text,
           CASE WHEN a.y <> '' THEN a.y ELSE b.y END AS y,
           CASE WHEN a.y <> '' THEN lpad(CAST((strpos('JanFebMarAprMayJunJulAugSepOctNovDec', a.mon) + 2) // 3 AS VARCHAR), 2, '0') ELSE b.m END AS m,
           CASE WHEN a.y <> '' THEN a.d ELSE b.d END AS d,
           CASE WHEN a.y <> '' THEN a.h ELSE b.h END AS h,
           CASE WHEN a.y <> '' THEN a.mi ELSE b.mi END AS mi,
           CASE WHEN a.y <> '' THEN a.s ELSE b.s END AS s,
           CASE WHEN a.y <> '' THEN '000' ELSE b.ms END AS ms,
           CASE WHEN a.y <> '' THEN a.z ELSE b.z END AS z
    FROM stamp_parts
    WHERE a.y <> '' OR b.y <> ''
),
stamped AS (
    SELECT time_text,
           try_strptime(y || '-' || m || '-' || d, '%Y-%m-%d') AS civil,
           CAST(h AS INTEGER) AS h, CAST(mi AS INTEGER) AS mi, CAST(s AS INTEGER) AS s, CAST(ms AS INTEGER) AS ms,
           CASE z
               WHEN 'Z' THEN 0 WHEN 'EST' THEN -300 WHEN 'EDT' THEN -240 WHEN 'CST' THEN -360 WHEN 'CDT' THEN -300
               WHEN 'MST' THEN -420 WHEN 'MDT' THEN -360 WHEN 'PST' THEN -480 WHEN 'PDT' THEN -420
               WHEN 'GMT' THEN 0 WHEN 'UTC' THEN 0
               ELSE CASE WHEN CAST(substr(z, 2, 2) AS INTEGER) <= 23 AND CAST(substr(z, 4, 2) AS INTEGER) <= 59
                         THEN (CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(z, 2, 2) AS INTEGER) * 60 + CAST(substr(z, 4, 2) AS INTEGER)) END
           END AS offset_minutes
    FROM stamp_fields
),
epochs AS (
    SELECT time_text,
           (CAST(civil AS DATE) - DATE '1970-01-01') * 86400000
               + h * 3600000 + mi * 60000 + s * 1000 + ms - offset_minutes * 60000 AS epoch_ms
    FROM stamped
    WHERE civil IS NOT NULL AND h <= 23 AND mi <= 59 AND s <= 59 AND offset_minutes IS NOT NULL
)
SELECT k.log_file, k.value, k.layout_ok, k.time_text, k.doi, k.status, k.referrer,
       CASE WHEN k.layout_ok THEN t.epoch_ms END AS epoch_ms,
       CASE WHEN k.layout_ok THEN DATE '1970-01-01' + CAST(floor(t.epoch_ms / 86400000) AS INTEGER) END AS day
FROM kept k LEFT JOIN epochs t ON k.layout_ok AND t.time_text = k.time_text
