-- Stretches of more than 60 seconds between consecutive distinct instants of a host.
WITH inst AS (
  SELECT server_id, t, count(*) AS rows
  FROM (SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id FROM host_metrics)
  WHERE t IS NOT NULL AND server_id IS NOT NULL
  GROUP BY server_id, t
), steps AS (
  SELECT server_id, t, rows, lag(t) OVER (PARTITION BY server_id ORDER BY t) AS prev_t FROM inst
)
SELECT server_id, prev_t AS gap_start, t AS gap_end, (epoch_us(t) - epoch_us(prev_t)) / 1000000.0 AS gap_seconds
FROM steps WHERE epoch_us(t) - epoch_us(prev_t) > 60000000
