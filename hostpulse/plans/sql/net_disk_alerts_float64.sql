-- Network/disk report of an archived day with 64-bit peaks; a peak of 100,000,000 or more is null.
-- The peaks' shortest decimal text is rounded, not their binary value.
WITH net AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id,
         CASE WHEN regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS net_in
  FROM net_archive
), disk AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id,
         CASE WHEN regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS disk_io
  FROM disk_archive
), pairs AS (
  SELECT n.t, n.server_id, n.net_in, d.disk_io
  FROM net n JOIN disk d ON n.t = d.t AND n.server_id = d.server_id
), windowed AS (
  SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS ws, net_in, disk_io
  FROM pairs, range(3) r(i)
), peaks AS (
  SELECT server_id, ws,
         CAST(round(CAST(CAST(max(net_in) AS VARCHAR) AS DECIMAL(38,16)), 2) AS DECIMAL(38,2)) AS net,
         CAST(round(CAST(CAST(max(disk_io) AS VARCHAR) AS DECIMAL(38,16)), 2) AS DECIMAL(38,2)) AS disk
  FROM windowed
  WHERE strftime(ws, '%H:%M:%S') >= '20:54:00'
  GROUP BY server_id, ws
), fitting AS (
  SELECT server_id, ws, TRY_CAST(net AS DECIMAL(10,2)) AS max_net_in, TRY_CAST(disk AS DECIMAL(10,2)) AS max_disk_io
  FROM peaks
)
SELECT server_id,
       strftime(ws, '%H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 SECOND, '%H:%M:%S') AS window_end,
       max_net_in, max_disk_io,
       CASE WHEN max_net_in > 4672.74 AND max_disk_io > 4519.4 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 4672.74 AND max_disk_io <= 4519.4 THEN 'Possible DDoS'
            WHEN max_net_in <= 4672.74 AND max_disk_io > 4519.4 THEN 'Disk thrash suspected'
            ELSE '' END AS alert
FROM fitting
