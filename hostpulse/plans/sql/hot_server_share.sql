-- The 20 hosts with the most wide rows (null host as one group) and their share.
WITH per AS (SELECT server_id, count(*) AS rows FROM host_metrics GROUP BY server_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, server_id ASC NULLS LAST) AS INTEGER) AS rank,
       server_id, rows, rows / (SELECT sum(rows) FROM per) AS share
FROM per
ORDER BY rows DESC, server_id ASC NULLS LAST
LIMIT 20
