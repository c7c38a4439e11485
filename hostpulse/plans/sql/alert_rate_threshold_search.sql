-- Built on the two alert reports (see cpu_mem_alert_report.sql and net_disk_alert_report.sql).
WITH cpu AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS cpu_pct
  FROM cpu_landed
), mem AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS mem_pct
  FROM mem_landed
), cm_pairs AS (
  SELECT c.t, c.server_id, c.cpu_pct AS cpu, m.mem_pct AS mem
  FROM cpu c JOIN mem m ON c.t = m.t AND c.server_id = m.server_id
), cm_sums AS (
  SELECT server_id, ws,
         sum(CAST(cpu * 1000000 AS HUGEINT)) AS cu, count(cpu) AS cn,
         sum(CAST(mem * 1000000 AS HUGEINT)) AS mu, count(mem) AS mn
  FROM (SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS ws, cpu, mem
        FROM cm_pairs, range(3) r(i))
  WHERE ws >= (SELECT min(t) FROM cm_pairs)
  GROUP BY server_id, ws
), cm_means AS (
  SELECT server_id, ws, CAST(CASE WHEN cn > 0 THEN CAST(sign(cu) * ((2 * abs(cu) + cn * 10000) // (2 * cn * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS avg_cpu, CAST(CASE WHEN mn > 0 THEN CAST(sign(mu) * ((2 * abs(mu) + mn * 10000) // (2 * mn * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS avg_mem
  FROM cm_sums
), cm AS (
  SELECT server_id, ws, avg_cpu, avg_mem, CASE WHEN avg_cpu > 90.73 AND avg_mem > 77.73 THEN 'High CPU + Memory stress'
            WHEN avg_cpu > 90.73 AND avg_mem <= 77.73 THEN 'CPU spike suspected'
            WHEN avg_cpu <= 90.73 AND avg_mem > 77.73 THEN 'Memory saturation suspected'
            ELSE '' END AS alert FROM cm_means
), net AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS net_in
  FROM net_landed
), disk AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS disk_io
  FROM disk_landed
), nd_pairs AS (
  SELECT n.t, n.server_id, n.net_in, d.disk_io
  FROM net n JOIN disk d ON n.t = d.t AND n.server_id = d.server_id
), nd_peaks AS (
  SELECT server_id, ws, CAST(round(max(net_in), 2) AS DECIMAL(18,2)) AS max_net_in,
         CAST(round(max(disk_io), 2) AS DECIMAL(18,2)) AS max_disk_io
  FROM (SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS ws, net_in, disk_io
        FROM nd_pairs, range(3) r(i))
  WHERE strftime(ws, '%H:%M:%S') >= '20:54:00'
  GROUP BY server_id, ws
), nd AS (
  SELECT server_id, ws, max_net_in, max_disk_io, CASE WHEN max_net_in > 4672.74 AND max_disk_io > 4519.4 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 4672.74 AND max_disk_io <= 4519.4 THEN 'Possible DDoS'
            WHEN max_net_in <= 4672.74 AND max_disk_io > 4519.4 THEN 'Disk thrash suspected'
            ELSE '' END AS alert FROM nd_peaks
), v AS (
  SELECT 'avg_cpu' AS measure, avg_cpu AS v FROM cm UNION ALL SELECT 'avg_mem', avg_mem FROM cm
  UNION ALL SELECT 'max_net_in', max_net_in FROM nd UNION ALL SELECT 'max_disk_io', max_disk_io FROM nd
), r AS (
  SELECT measure, v, row_number() OVER (PARTITION BY measure ORDER BY v DESC) AS rk, count(*) OVER (PARTITION BY measure) AS n
  FROM v WHERE v IS NOT NULL
), pick AS (
  SELECT measure, v AS threshold, n AS windows FROM r WHERE rk = CAST(floor(n * 0.05) AS BIGINT) + 1
)
SELECT pick.measure, CAST(threshold AS DECIMAL(18,2)) AS threshold, windows,
       (SELECT count(*) FROM v WHERE v.measure = pick.measure AND v.v > pick.threshold) AS breaching
FROM pick
