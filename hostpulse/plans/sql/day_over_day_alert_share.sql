-- Share of alerting windows per server and day of the multi-day report, and its change from the day before.
WITH w AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id,
         CASE WHEN regexp_full_match(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS cpu,
         CASE WHEN regexp_full_match(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS mem,
         CASE WHEN regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS net,
         CASE WHEN regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS disk
  FROM dated_metrics
), kept AS (
  SELECT * FROM w WHERE t IS NOT NULL AND server_id IS NOT NULL
), pairs AS (
  SELECT a.t, a.server_id, a.cpu, b.mem, a.net, b.disk
  FROM kept a JOIN kept b ON a.t = b.t AND a.server_id = b.server_id
), windowed AS (
  SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS ws, cpu, mem, net, disk
  FROM pairs, range(3) r(i)
), sums AS (
  SELECT server_id, ws,
         sum(CAST(cpu * 1000000 AS HUGEINT)) AS cu, count(cpu) AS cn,
         sum(CAST(mem * 1000000 AS HUGEINT)) AS mu, count(mem) AS mn,
         CAST(round(max(net), 2) AS DECIMAL(18,2)) AS max_net_in,
         CAST(round(max(disk), 2) AS DECIMAL(18,2)) AS max_disk_io
  FROM windowed
  WHERE ws >= (SELECT min(t) FROM kept)
  GROUP BY server_id, ws
), vals AS (
  SELECT *, CAST(CASE WHEN cn > 0 THEN CAST(sign(cu) * ((2 * abs(cu) + cn * 10000) // (2 * cn * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS avg_cpu, CAST(CASE WHEN mn > 0 THEN CAST(sign(mu) * ((2 * abs(mu) + mn * 10000) // (2 * mn * 10000)) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(18,2)) AS avg_mem
  FROM sums
), report AS (
  SELECT server_id, CAST(ws AS DATE) AS day,
         strftime(ws, '%H:%M:%S') AS window_start,
         strftime(ws + INTERVAL 30 SECOND, '%H:%M:%S') AS window_end,
         avg_cpu, avg_mem,
         CASE WHEN avg_cpu > 90.73 AND avg_mem > 77.73 THEN 'High CPU + Memory stress'
              WHEN avg_cpu > 90.73 AND avg_mem <= 77.73 THEN 'CPU spike suspected'
              WHEN avg_cpu <= 90.73 AND avg_mem > 77.73 THEN 'Memory saturation suspected'
              ELSE '' END AS cpu_mem_alert,
         max_net_in, max_disk_io,
         CASE WHEN max_net_in > 4672.74 AND max_disk_io > 4519.4 THEN 'Network flood + Disk thrash suspected'
              WHEN max_net_in > 4672.74 AND max_disk_io <= 4519.4 THEN 'Possible DDoS'
              WHEN max_net_in <= 4672.74 AND max_disk_io > 4519.4 THEN 'Disk thrash suspected'
              ELSE '' END AS net_disk_alert
  FROM vals
), shares AS (
  SELECT server_id, day, count(*) AS windows,
         count(*) FILTER (WHERE cpu_mem_alert <> '' OR net_disk_alert <> '') AS alerting
  FROM report GROUP BY server_id, day
)
SELECT a.server_id, a.day, a.windows, a.alerting, a.alerting / a.windows AS alert_share,
       b.alerting / b.windows AS previous_share,
       a.alerting / a.windows - b.alerting / b.windows AS share_change
FROM shares a LEFT JOIN shares b ON a.server_id = b.server_id AND b.day = a.day - 1
