-- Network/disk alert report over the wide export: window peaks of the kept rows.
WITH w AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS net_in, CASE WHEN regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(28,6)) END AS disk_io
  FROM host_metrics
), kept AS (
  SELECT * FROM w WHERE t IS NOT NULL AND server_id IS NOT NULL
), windowed AS (
  SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS ws, net_in, disk_io
  FROM kept, range(3) r(i)
), peaks AS (
  SELECT server_id, ws, CAST(round(max(net_in), 2) AS DECIMAL(18,2)) AS max_net_in,
         CAST(round(max(disk_io), 2) AS DECIMAL(18,2)) AS max_disk_io
  FROM windowed
  WHERE strftime(ws, '%H:%M:%S') >= '20:54:00'
  GROUP BY server_id, ws
)
SELECT server_id,
       strftime(ws, '%H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 SECOND, '%H:%M:%S') AS window_end,
       max_net_in, max_disk_io,
       CASE WHEN max_net_in > 4672.74 AND max_disk_io > 4519.4 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 4672.74 AND max_disk_io <= 4519.4 THEN 'Possible DDoS'
            WHEN max_net_in <= 4672.74 AND max_disk_io > 4519.4 THEN 'Disk thrash suspected'
            ELSE '' END AS alert
FROM peaks
