-- Per hour of the kept wide rows: distinct hosts, samples, exact means and peaks of four measures.
WITH k AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS cpu_pct, CASE WHEN regexp_full_match(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS mem_pct, CASE WHEN regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS net_in, CASE WHEN regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS disk_io
  FROM host_metrics
)
SELECT strftime(date_trunc('hour', t), '%H:%M:%S') AS hour_start, count(DISTINCT server_id) AS servers, count(*) AS samples,
       CAST(CASE WHEN count(cpu_pct) > 0 THEN CAST(sign(sum(CAST(cpu_pct * 1000000 AS HUGEINT))) * ((2 * abs(sum(CAST(cpu_pct * 1000000 AS HUGEINT))) + count(cpu_pct) * 10000) // (2 * count(cpu_pct) * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS cpu_avg, CAST(max(cpu_pct) AS DECIMAL(18,6)) AS cpu_max,
       CAST(CASE WHEN count(mem_pct) > 0 THEN CAST(sign(sum(CAST(mem_pct * 1000000 AS HUGEINT))) * ((2 * abs(sum(CAST(mem_pct * 1000000 AS HUGEINT))) + count(mem_pct) * 10000) // (2 * count(mem_pct) * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS mem_avg, CAST(max(mem_pct) AS DECIMAL(18,6)) AS mem_max,
       CAST(CASE WHEN count(net_in) > 0 THEN CAST(sign(sum(CAST(net_in * 1000000 AS HUGEINT))) * ((2 * abs(sum(CAST(net_in * 1000000 AS HUGEINT))) + count(net_in) * 10000) // (2 * count(net_in) * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS net_in_avg, CAST(max(net_in) AS DECIMAL(18,6)) AS net_in_max,
       CAST(CASE WHEN count(disk_io) > 0 THEN CAST(sign(sum(CAST(disk_io * 1000000 AS HUGEINT))) * ((2 * abs(sum(CAST(disk_io * 1000000 AS HUGEINT))) + count(disk_io) * 10000) // (2 * count(disk_io) * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS disk_avg, CAST(max(disk_io) AS DECIMAL(18,6)) AS disk_max
FROM k WHERE t IS NOT NULL AND server_id IS NOT NULL
GROUP BY date_trunc('hour', t)
