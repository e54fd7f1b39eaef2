-- Each distinct referrer of the usable access lines (from ann) with its class
-- (no-reffer, local-file, malformed, ip-address or host) and, for class host,
-- the lower-cased host.
WITH refs AS (
    SELECT DISTINCT referrer FROM ann WHERE layout_ok
),
classified AS (
    SELECT referrer,
           regexp_replace(
               regexp_extract(regexp_replace(referrer, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
                              '^(?i:https?|ftp|file|jar)://([^/?#]*)', 1),
               '^[\s\S]*@', '') AS hostport
    FROM refs
),
labelled AS (
    SELECT referrer,
           CASE
               WHEN regexp_full_match(referrer, '[\x00-\x20]*') THEN 'no-reffer'
               WHEN starts_with(referrer, 'file:') THEN 'local-file'
               WHEN hostport = '' THEN 'malformed'
               WHEN starts_with(hostport, '[') THEN
                   CASE WHEN regexp_full_match(hostport, '\[[^\]]*\](:[0-9]*)?') THEN 'ip-address' ELSE 'malformed' END
               WHEN split_part(hostport, ':', 1) = '' THEN 'malformed'
               WHEN strpos(hostport, ':') > 0
                    AND NOT regexp_full_match(substr(hostport, strpos(hostport, ':') + 1), '[0-9]*') THEN 'malformed'
               WHEN regexp_full_match(string_split(split_part(hostport, ':', 1), '.')[-1], '[0-9]+') THEN 'ip-address'
               ELSE 'host'
           END AS class,
           lower(split_part(hostport, ':', 1)) AS candidate
    FROM classified
)
SELECT referrer, class, CASE WHEN class = 'host' THEN candidate END AS host FROM labelled
