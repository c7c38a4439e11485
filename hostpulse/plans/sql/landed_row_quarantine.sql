-- Landed rows failing validation, with the first failing check.
SELECT * FROM (SELECT 'cpu' AS family, ts, server_id, cpu_pct, NULL::VARCHAR AS mem_pct, NULL::VARCHAR AS net_in, NULL::VARCHAR AS net_out, NULL::VARCHAR AS disk_io,
  CASE WHEN coalesce(ts = 'ts', false) AND coalesce(server_id = 'server_id', false) AND coalesce(cpu_pct = 'cpu_pct', false) THEN 'header' WHEN (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL THEN 'bad_ts' WHEN server_id IS NULL THEN 'null_server'
       WHEN NOT ((cpu_pct IS NULL OR coalesce(regexp_full_match(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))) THEN 'bad_measure' END AS reason FROM cpu_landed) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT 'mem' AS family, ts, server_id, NULL::VARCHAR AS cpu_pct, mem_pct, NULL::VARCHAR AS net_in, NULL::VARCHAR AS net_out, NULL::VARCHAR AS disk_io,
  CASE WHEN coalesce(ts = 'ts', false) AND coalesce(server_id = 'server_id', false) AND coalesce(mem_pct = 'mem_pct', false) THEN 'header' WHEN (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL THEN 'bad_ts' WHEN server_id IS NULL THEN 'null_server'
       WHEN NOT ((mem_pct IS NULL OR coalesce(regexp_full_match(trim(mem_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))) THEN 'bad_measure' END AS reason FROM mem_landed) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT 'net' AS family, ts, server_id, NULL::VARCHAR AS cpu_pct, NULL::VARCHAR AS mem_pct, net_in, net_out, NULL::VARCHAR AS disk_io,
  CASE WHEN coalesce(ts = 'ts', false) AND coalesce(server_id = 'server_id', false) AND coalesce(net_in = 'net_in', false) AND coalesce(net_out = 'net_out', false) THEN 'header' WHEN (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL THEN 'bad_ts' WHEN server_id IS NULL THEN 'null_server'
       WHEN NOT ((net_in IS NULL OR coalesce(regexp_full_match(trim(net_in, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AND (net_out IS NULL OR coalesce(regexp_full_match(trim(net_out, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))) THEN 'bad_measure' END AS reason FROM net_landed) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT 'disk' AS family, ts, server_id, NULL::VARCHAR AS cpu_pct, NULL::VARCHAR AS mem_pct, NULL::VARCHAR AS net_in, NULL::VARCHAR AS net_out, disk_io,
  CASE WHEN coalesce(ts = 'ts', false) AND coalesce(server_id = 'server_id', false) AND coalesce(disk_io = 'disk_io', false) THEN 'header' WHEN (CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END) IS NULL THEN 'bad_ts' WHEN server_id IS NULL THEN 'null_server'
       WHEN NOT ((disk_io IS NULL OR coalesce(regexp_full_match(trim(disk_io, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))) THEN 'bad_measure' END AS reason FROM disk_landed) WHERE reason IS NOT NULL
