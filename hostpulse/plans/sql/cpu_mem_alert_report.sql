-- CPU/memory alert report: every cpu/mem pair with equal parsed time and
-- server, windows of 30 s every 10 s, exact means rounded half-up to cents,
-- windows from the first pair time on, labelled against 90.73 / 77.73.
WITH cpu AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS cpu_pct
  FROM cpu_landed
), mem AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS mem_pct
  FROM mem_landed
), pairs AS (
  SELECT c.t, c.server_id, c.cpu_pct AS cpu, m.mem_pct AS mem
  FROM cpu c JOIN mem m ON c.t = m.t AND c.server_id = m.server_id
), windowed AS (
  SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS ws, cpu, mem
  FROM pairs, range(3) r(i)
), sums AS (
  SELECT server_id, ws,
         sum(CAST(cpu * 1000000 AS HUGEINT)) AS cu, count(cpu) AS cn,
         sum(CAST(mem * 1000000 AS HUGEINT)) AS mu, count(mem) AS mn
  FROM windowed
  WHERE ws >= (SELECT min(t) FROM pairs)
  GROUP BY server_id, ws
), means AS (
  SELECT server_id, ws, CASE WHEN cn > 0 THEN CAST(sign(cu) * ((2 * abs(cu) + cn * 10000) // (2 * cn * 10000)) AS DECIMAL(20,0)) * 0.01 END AS avg_cpu, CASE WHEN mn > 0 THEN CAST(sign(mu) * ((2 * abs(mu) + mn * 10000) // (2 * mn * 10000)) AS DECIMAL(20,0)) * 0.01 END AS avg_mem
  FROM sums
)
SELECT server_id,
       strftime(ws, '%H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 SECOND, '%H:%M:%S') AS window_end,
       CAST(avg_cpu AS DECIMAL(18,2)) AS avg_cpu,
       CAST(avg_mem AS DECIMAL(18,2)) AS avg_mem,
       CASE WHEN avg_cpu > 90.73 AND avg_mem > 77.73 THEN 'High CPU + Memory stress'
            WHEN avg_cpu > 90.73 AND avg_mem <= 77.73 THEN 'CPU spike suspected'
            WHEN avg_cpu <= 90.73 AND avg_mem > 77.73 THEN 'Memory saturation suspected'
            ELSE '' END AS alert
FROM means
