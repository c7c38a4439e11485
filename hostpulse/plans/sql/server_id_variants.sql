-- Raw host names sharing their trimmed, lower-cased form with another raw name.
WITH per AS (
  SELECT server_id, lower(trim(server_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS normal_id, count(*) AS rows
  FROM host_metrics WHERE server_id IS NOT NULL GROUP BY server_id
)
SELECT normal_id, server_id, rows FROM per
WHERE normal_id IN (SELECT normal_id FROM per GROUP BY normal_id HAVING count(*) > 1)
