-- Distinct clock texts that do not parse, per table, with their counts.
SELECT 'host_metrics' AS table_name, ts AS ts_text, count(*) AS rows FROM host_metrics WHERE ts IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL GROUP BY ts
UNION ALL
SELECT 'cpu_landed' AS table_name, ts AS ts_text, count(*) AS rows FROM cpu_landed WHERE ts IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL GROUP BY ts
UNION ALL
SELECT 'mem_landed' AS table_name, ts AS ts_text, count(*) AS rows FROM mem_landed WHERE ts IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL GROUP BY ts
UNION ALL
SELECT 'net_landed' AS table_name, ts AS ts_text, count(*) AS rows FROM net_landed WHERE ts IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL GROUP BY ts
UNION ALL
SELECT 'disk_landed' AS table_name, ts AS ts_text, count(*) AS rows FROM disk_landed WHERE ts IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL GROUP BY ts
