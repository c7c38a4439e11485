-- Sample keys (parsed time, host) held by more than one kept row, per table.
SELECT 'host_metrics' AS table_name, t AS ts, server_id, count(*) AS rows, count(DISTINCT (ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io)) AS distinct_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io FROM host_metrics) WHERE t IS NOT NULL AND server_id IS NOT NULL
GROUP BY t, server_id HAVING count(*) > 1
UNION ALL
SELECT 'cpu_landed' AS table_name, t AS ts, server_id, count(*) AS rows, count(DISTINCT (ts, server_id, cpu_pct)) AS distinct_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, ts, server_id, cpu_pct FROM cpu_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL
GROUP BY t, server_id HAVING count(*) > 1
UNION ALL
SELECT 'mem_landed' AS table_name, t AS ts, server_id, count(*) AS rows, count(DISTINCT (ts, server_id, mem_pct)) AS distinct_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, ts, server_id, mem_pct FROM mem_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL
GROUP BY t, server_id HAVING count(*) > 1
UNION ALL
SELECT 'net_landed' AS table_name, t AS ts, server_id, count(*) AS rows, count(DISTINCT (ts, server_id, net_in, net_out)) AS distinct_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, ts, server_id, net_in, net_out FROM net_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL
GROUP BY t, server_id HAVING count(*) > 1
UNION ALL
SELECT 'disk_landed' AS table_name, t AS ts, server_id, count(*) AS rows, count(DISTINCT (ts, server_id, disk_io)) AS distinct_rows
FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, ts, server_id, disk_io FROM disk_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL
GROUP BY t, server_id HAVING count(*) > 1
