-- Per family and host: kept rows whose (time, host) key is absent from the partner family.
WITH c AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id FROM cpu_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL), m AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id FROM mem_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL), n AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id FROM net_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL), d AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id FROM disk_landed) WHERE t IS NOT NULL AND server_id IS NOT NULL)
SELECT 'cpu' AS family, server_id, count(*) AS unmatched FROM c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.t = c.t AND m.server_id = c.server_id) GROUP BY server_id
UNION ALL SELECT 'mem', server_id, count(*) FROM m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.t = m.t AND c.server_id = m.server_id) GROUP BY server_id
UNION ALL SELECT 'net', server_id, count(*) FROM n WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.t = n.t AND d.server_id = n.server_id) GROUP BY server_id
UNION ALL SELECT 'disk', server_id, count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.t = d.t AND n.server_id = d.server_id) GROUP BY server_id
