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
), marked AS (
  SELECT *, CASE WHEN lag(ws) OVER w = ws - INTERVAL 10 SECOND AND lag(alert) OVER w = alert THEN 0 ELSE 1 END AS new_run
  FROM cm WINDOW w AS (PARTITION BY server_id ORDER BY ws)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY server_id ORDER BY ws ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT server_id, alert, strftime(min(ws), '%H:%M:%S') AS first_start, strftime(max(ws) + INTERVAL 30 SECOND, '%H:%M:%S') AS last_end,
       count(*) AS windows, max(avg_cpu) AS peak_cpu, max(avg_mem) AS peak_mem
FROM runs WHERE alert <> '' GROUP BY server_id, run, alert
