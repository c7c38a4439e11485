-- Every net/disk pair with equal parsed time and host; net_out carried along.
WITH n AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS net_in, CASE WHEN regexp_full_match(trim(net_out, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(net_out, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(net_out, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS net_out
  FROM net_landed
), d AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS disk_io
  FROM disk_landed
)
SELECT n.t AS ts, n.server_id, n.net_in, n.net_out, d.disk_io
FROM n JOIN d ON n.t = d.t AND n.server_id = d.server_id
